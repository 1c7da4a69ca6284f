"""Data quality checks on till totals and prices. Each check accepts streaming or batch events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from tillhouse.functions.money import to_cents, cents_differ, from_cents, line_cents
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans.quality.master_data import classify_price_deviation
from tillhouse.registry import job
from tillhouse.sources.datasets import CATALOGUE, TILL_EVENTS
from tillhouse.streaming.runner import StreamRunner


def find_invalid_totals(events: DataFrame) -> DataFrame:
    """Return events whose total is missing or differs from units times price, compared in whole cents."""
    reported = to_cents("total_gtq")
    expected = line_cents()
    return (
        filter_not_null(events, "unidades", "precio_unitario_gtq")
        .where(reported.isNull() | cents_differ(reported, expected))
        .select(
            "id_envio",
            "id_transaccion",
            "sucursal",
            "total_gtq",
            from_cents(expected).alias("total_esperado_gtq"),
            from_cents(reported - expected).alias("diferencia_gtq"),
        )
    )


@job
def stream_total_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag streaming events with an invalid total, which the streaming KPIs use without validation."""
    invalid_totals = find_invalid_totals(TILL_EVENTS.stream(spark, data_dir))
    return (
        StreamRunner.once(spark, out_dir)
        .append("totales_erroneos", invalid_totals)
        .result()
    )


def find_price_alerts(
    events: DataFrame, catalogue: DataFrame, tolerance_percent: int = 12
) -> DataFrame:
    """Return events with an unknown product, a missing price, or a price outside the list price tolerance."""
    alert = (
        when(col("precio_base_gtq").isNull(), "unknown_product")
        .when(col("precio_unitario_gtq").isNull(), "no_price")
        .otherwise(classify_price_deviation(tolerance_percent))
    )
    return (
        filter_not_null(events, "producto")
        .withColumn("producto", trim("producto"))
        .join(catalogue.select("producto", "precio_base_gtq"), "producto", "left")
        .select(
            "id_envio",
            "producto",
            "precio_unitario_gtq",
            "precio_base_gtq",
            alert.alias("alerta"),
        )
        .where(col("alerta").isNotNull())
    )


@job
def stream_price_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check streaming events against the catalogue, flagging unknown products and price deviations over 12%."""
    alerts = find_price_alerts(
        TILL_EVENTS.stream(spark, data_dir), CATALOGUE.read(spark, data_dir)
    )
    return StreamRunner.once(spark, out_dir).append("alertas_precio", alerts).result()
