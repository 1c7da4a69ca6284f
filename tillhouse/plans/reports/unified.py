"""Unified sales report across the archive, the latest export and the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.functions.clock import utc_date
from tillhouse.functions.money import AmountTotal, line_total
from tillhouse.functions.text import title_case
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import keep_first
from tillhouse.plans.lakehouse.silver import clean_sales
from tillhouse.plans.reports.revenue import sale_month
from tillhouse.registry import job
from tillhouse.sources.datasets import ARCHIVE, RAW_EXPORT, TILL_EVENTS

_ARCHIVED, _EXPORTED, _LIVE = range(3)


def unified_monthly_sales(
    archive_df: DataFrame, export_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Aggregate sales and revenue by month and category, deduplicating transactions across sources.

    The archive takes precedence, then the cleaned export, then the live feed. Live sales use the first valid
    event per transaction id. Revenue is recomputed rather than taken from the till's reported total.
    """
    is_valid = (
        col("evento_ts").isNotNull()
        & (col("unidades") > 0)
        & (col("precio_unitario_gtq") > 0)
    )
    normalized_cols = {"categoria": title_case("categoria")}
    sources = {
        _ARCHIVED: archive_df.withColumns(normalized_cols),
        _EXPORTED: export_df,
        _LIVE: events_df.where(is_valid).withColumns(
            normalized_cols | {"fecha_compra": utc_date("evento_ts")}
        ),
    }
    combined_df = union_all(
        df.withColumn("fuente", lit(source)) for source, df in sources.items()
    )
    with_id_df = combined_df.where(col("id_transaccion").isNotNull())
    return (
        keep_first(with_id_df, ["id_transaccion"], ["fuente", "id_envio"])
        .withColumn("total_gtq", line_total())
        .groupBy(sale_month(), "categoria")
        .agg(
            count("*").alias("transacciones"),
            count_if(col("fuente") == _LIVE).alias("en_vivo"),
            AmountTotal.of("total_gtq").amount().alias("ingresos_gtq"),
        )
    )


@job
def unified_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplicated sales by month and category, including live events."""
    return unified_monthly_sales(
        ARCHIVE.read(spark, data_dir),
        clean_sales(RAW_EXPORT.read(spark, data_dir)),
        TILL_EVENTS.read(spark, data_dir),
    )
