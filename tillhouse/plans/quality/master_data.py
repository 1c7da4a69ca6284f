"""Validation of sales against the product catalogue and the store list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, trim, when

from tillhouse.functions.money import to_cents, from_cents, line_cents, percent_of
from tillhouse.operators.fuzzy import fuzzy_match_names
from tillhouse.registry import job
from tillhouse.sources.datasets import ARCHIVE, CATALOGUE, RAW_EXPORT, STORE_LIST


def find_master_data_violations(
    sales: DataFrame, catalogue: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one row per sale and violated rule. A rule is skipped when a value that it needs is null."""
    products = catalogue.select("producto", col("categoria").alias("categoria_listada"))
    known_stores = stores.select("pais", col("nombre").alias("sucursal"), "codigo")
    invalid_values = {
        "unknown_product": when(col("categoria_listada").isNull(), col("producto")),
        "wrong_category": when(
            col("categoria") != col("categoria_listada"), col("categoria")
        ),
        "unknown_store": when(
            col("codigo").isNull() & col("pais").isNotNull(), col("sucursal")
        ),
    }
    return (
        sales.join(products, "producto", "left")
        .join(known_stores, ["pais", "sucursal"], "left")
        .withColumns(invalid_values | {"importe_gtq": from_cents(line_cents())})
        .unpivot(
            ["id_transaccion", "importe_gtq"], list(invalid_values), "regla", "valor"
        )
        .where(col("valor").isNotNull())
        .select("id_transaccion", "regla", "valor", "importe_gtq")
    )


@job
def reference_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived sales with an unknown product, the wrong category or an unknown store."""
    return find_master_data_violations(
        *(dataset.read(spark, data_dir) for dataset in (ARCHIVE, CATALOGUE, STORE_LIST))
    )


def classify_price_deviation(tolerance_percent: int) -> Column:
    """Return ``too_low`` or ``too_high`` for a price outside the list price's tolerance band, else null."""
    price = to_cents("precio_unitario_gtq")
    list_price = to_cents("precio_base_gtq")
    lower = percent_of(list_price, 100 - tolerance_percent)
    upper = percent_of(list_price, 100 + tolerance_percent)
    return when(price < lower, "too_low").when(price > upper, "too_high")


def find_mispriced_sales(
    sales: DataFrame, catalogue: DataFrame, tolerance_percent: int = 15
) -> DataFrame:
    """Return sales of catalogue products priced outside the tolerance band, with their revenue impact."""
    price = to_cents("precio_unitario_gtq")
    list_price = to_cents("precio_base_gtq")
    return (
        sales.join(catalogue.select("producto", "precio_base_gtq"), "producto")
        .where(classify_price_deviation(tolerance_percent).isNotNull())
        .select(
            "id_transaccion",
            "producto",
            "precio_unitario_gtq",
            "precio_base_gtq",
            (price / list_price - 1).alias("desviacion"),
            from_cents(col("unidades") * (price - list_price)).alias("impacto_gtq"),
        )
    )


@job
def price_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived sales priced more than 15% away from the list price."""
    return find_mispriced_sales(
        ARCHIVE.read(spark, data_dir), CATALOGUE.read(spark, data_dir)
    )


def suggest_products(
    raw_df: DataFrame, catalogue: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unknown product name, its row count and its closest catalogue match, if close enough."""
    unmatched_df = (
        raw_df.groupBy(trim("producto").alias("name"))
        .agg(count("*").alias("filas"))
        .where(col("name") != "")
        .join(catalogue.select(col("producto").alias("name")), "name", "left_anti")
    )
    matches = fuzzy_match_names(
        unmatched_df, catalogue.select(col("producto").alias("entry")), max_distance
    )
    return unmatched_df.join(matches, "name", "left").withColumnsRenamed(
        {"name": "producto", "entry": "sugerido", "distance": "distancia"}
    )


@job
def product_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue product for each misspelt name in the raw export."""
    return suggest_products(
        RAW_EXPORT.read(spark, data_dir), CATALOGUE.read(spark, data_dir)
    )
