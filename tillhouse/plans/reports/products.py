"""Product rankings by country and store. Windows run over per-product aggregates, never individual sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from tillhouse.functions.clock import quarter_columns
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans.reports.revenue import revenue, aggregate_sales
from tillhouse.plans.reports.stores import STORE_KEYS
from tillhouse.registry import job
from tillhouse.sources.datasets import ARCHIVE


def quarterly_bestsellers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per country and quarter, with their previous calendar quarter's rank."""
    product_sales = filter_not_null(sales, "producto").withColumns(quarter_columns())
    rank_window = Window.partitionBy("pais", "anio", "trimestre").orderBy(
        desc("centavos"), "producto"
    )
    quarter_window = Window.partitionBy("pais", "producto").orderBy(
        col("anio") * 4 + col("trimestre")
    )
    return (
        aggregate_sales(product_sales, "pais", "anio", "trimestre", "producto")
        .withColumn("puesto", row_number().over(rank_window))
        .withColumn(
            "puesto_anterior", F.max("puesto").over(quarter_window.rangeBetween(-1, -1))
        )
        .where(col("puesto") <= top_n)
        .select(
            "pais",
            "anio",
            "trimestre",
            "puesto",
            "producto",
            revenue(),
            "unidades_vendidas",
            "puesto_anterior",
        )
    )


@job
def top_products_per_country_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling products of every country and quarter."""
    return quarterly_bestsellers(ARCHIVE.read(spark, data_dir))


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each store's products an ABC class by the cumulative revenue share of higher-ranked products."""
    store_window = Window.partitionBy(*STORE_KEYS)
    running_total = F.sum("centavos").over(
        store_window.orderBy(desc("centavos"), "producto")
    )
    store_total = F.sum("centavos").over(store_window)
    preceding_total_x100 = (running_total - col("centavos")) * 100
    return aggregate_sales(
        filter_not_null(sales, *STORE_KEYS, "producto"), *STORE_KEYS, "producto"
    ).select(
        *STORE_KEYS,
        "producto",
        revenue(),
        (running_total / store_total).alias("cuota_acumulada"),
        when(preceding_total_x100 < store_total * a_percent, "A")
        .when(preceding_total_x100 < store_total * b_percent, "B")
        .otherwise("C")
        .alias("clase"),
    )


@job
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's products as A, B or C to prioritize stock control."""
    return abc_classes(ARCHIVE.read(spark, data_dir))
