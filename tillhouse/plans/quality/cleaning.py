"""Data quality reports for silver: dropped rows, rejection reasons and issues that cleaning cannot fix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    lit,
    regexp_replace,
    when,
)

from tillhouse.functions.money import AmountTotal, line_total
from tillhouse.operators.frames import null_safe_join, filter_not_null
from tillhouse.plans.lakehouse.silver import (
    clean_sales,
    first_failed_rule,
    build_duplicate_id_filter,
    normalise,
    get_rejected_rows,
    silver_table,
    build_silver_warehouse,
)
from tillhouse.registry import job
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.compaction import MAX_OPEN_WRITERS, unsorted_writes
from tillhouse.sources.datasets import RAW_EXPORT
from tillhouse.sources.tables import Warehouse

_REJECTION_COUNT_COLUMNS = {
    "fecha_mala": "bad_date",
    "unidades_malas": "bad_units",
    "precio_malo": "bad_price",
}
_DIMENSIONS = ("pais", "categoria", "canal_venta", "metodo_pago")


@job
def silver_rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw export rows that fail silver validation, each with its rejection reason."""
    quarantine = Warehouse(spark, out_dir).table("quarantine/ventas_rechazadas")
    quarantine.replace(get_rejected_rows(RAW_EXPORT.read(spark, data_dir)))
    return quarantine.read()


def reconcile_load_counts(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the raw rows per country that were rejected (by reason), dropped as duplicates or loaded."""
    raw_counts = (
        normalise(raw)
        .groupBy("pais")
        .agg(
            count("*").alias("leidas"),
            count_if(first_failed_rule().isNull()).alias("validas"),
            *(
                count_if(first_failed_rule() == reason).alias(name)
                for name, reason in _REJECTION_COUNT_COLUMNS.items()
            ),
        )
    )
    loaded_count = coalesce("count", lit(0))
    return null_safe_join(
        raw_counts, silver.groupBy("pais").count(), ["pais"], "left"
    ).select(
        "pais",
        "leidas",
        *_REJECTION_COUNT_COLUMNS,
        (col("validas") - loaded_count).alias("duplicadas"),
        loaded_count.alias("conservadas"),
    )


@job
def silver_load_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load silver, then reconcile raw row counts against the stored table."""
    with unsorted_writes(spark, MAX_OPEN_WRITERS):
        silver = silver_table(
            build_silver_warehouse(spark, data_dir, out_dir, screen_ids=True)
        ).read()
    return reconcile_load_counts(RAW_EXPORT.read(spark, data_dir), silver)


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Find transaction ids whose valid duplicates differ after normalisation, with their min and max line totals.

    Unique ids cannot conflict, so ids are counted first to filter out most such rows before cleaning and shuffling.
    """
    candidate_duplicates = normalise(raw).where(
        col("id_transaccion").isNotNull() & build_duplicate_id_filter(raw)
    )
    versions = candidate_duplicates.groupBy(*SALE_COLUMNS).count()
    is_valid = first_failed_rule().isNull()
    return (
        versions.withColumn("total", when(is_valid, line_total()))
        .groupBy("id_transaccion")
        .agg(
            F.sum("count").alias("copias"),
            F.sum(when(is_valid, col("count"))).alias("validas"),
            count_if(is_valid).alias("versiones"),
            F.min("total").alias("total_min_gtq"),
            F.max("total").alias("total_max_gtq"),
        )
        .where(col("versiones") > 1)
    )


@job
def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transaction ids for which deduplication discards conflicting data."""
    return find_conflicting_duplicates(RAW_EXPORT.read(spark, data_dir))


def find_spelling_variants(sales: DataFrame) -> DataFrame:
    """Find dimension values that differ from a more frequent value only in case, accents or whitespace."""
    value_stats = (
        sales.unpivot("total_gtq", list(_DIMENSIONS), "columna", "valor")
        .groupBy("columna", "valor")
        .agg(
            count("*").alias("ventas"),
            AmountTotal.of("total_gtq").amount().alias("ingresos_gtq"),
        )
    )
    match_key = collate(regexp_replace("valor", r"[\s\p{Z}]", ""), "UNICODE_CI_AI")
    canonical_value = first("valor").over(
        Window.partitionBy("columna", match_key).orderBy(desc("ventas"), "valor")
    )
    return (
        filter_not_null(value_stats, "valor")
        .select(
            "columna",
            "valor",
            canonical_value.alias("habitual"),
            "ventas",
            "ingresos_gtq",
        )
        .where(col("valor") != col("habitual"))
    )


@job
def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants that still split groups in the gold tables, and the revenue affected."""
    return find_spelling_variants(clean_sales(RAW_EXPORT.read(spark, data_dir)))
