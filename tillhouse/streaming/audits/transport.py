"""Message delivery audits: topic offset gaps and till-to-server latency."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    trim,
    when,
)

from tillhouse.functions.clock import (
    to_micros,
    micros_between,
    period_index,
    period_start,
)
from tillhouse.functions.money import to_cents, from_cents
from tillhouse.operators.frames import null_safe_join, union_all, filter_not_null
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.quantiles import exact_percentiles
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import TILL_EVENTS, TOPIC_MESSAGES
from tillhouse.streaming.runner import REFRESH_INTERVAL
from tillhouse.streaming.windows import LATENESS_LIMIT, SLIDING_WINDOWS


def audit_partitions(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Report message volume, offset gaps and out-of-order timestamps per topic partition.

    Topics have few partitions, so sorting each in one task would not scale. Messages are first aggregated
    within blocks of ``2^block_bits`` offsets, then the blocks are merged per partition.
    """
    offset_ranges = messages.select(
        "particion",
        shiftright("posicion", block_bits).alias("bloque"),
        lit(1).alias("mensajes"),
        col("posicion").alias("primera_posicion"),
        col("posicion").alias("ultima_posicion"),
        col("kafka_ts").alias("primer_sello"),
        col("kafka_ts").alias("ultimo_sello"),
        lit(0).alias("huecos"),
        lit(0).alias("retrocesos"),
        coalesce(octet_length("valor"), lit(0)).alias("bytes"),
    )
    partition_stats = _merge_offset_ranges(
        _merge_offset_ranges(offset_ranges, ["particion", "bloque"]), ["particion"]
    )
    missing_count = (
        col("ultima_posicion") - col("primera_posicion") + 1 - col("mensajes")
    )
    return partition_stats.withColumn("faltantes", missing_count).select(
        "particion",
        "mensajes",
        "primera_posicion",
        "ultima_posicion",
        "huecos",
        "faltantes",
        "retrocesos",
        "bytes",
    )


def _merge_offset_ranges(offset_ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's offset ranges, counting gaps and out-of-order timestamps at range boundaries."""
    offset_window = Window.partitionBy(*keys).orderBy("primera_posicion")
    previous_end = lag("ultima_posicion").over(offset_window)
    flagged = offset_ranges.withColumns(
        {
            "salta": col("primera_posicion") > previous_end + 1,
            "retrocede": col("primer_sello") < lag("ultimo_sello").over(offset_window),
        }
    )
    return flagged.groupBy(*keys).agg(
        F.sum("mensajes").alias("mensajes"),
        F.min("primera_posicion").alias("primera_posicion"),
        F.max("ultima_posicion").alias("ultima_posicion"),
        min_by("primer_sello", "primera_posicion").alias("primer_sello"),
        max_by("ultimo_sello", "ultima_posicion").alias("ultimo_sello"),
        (F.sum("huecos") + count_if("salta")).alias("huecos"),
        (F.sum("retrocesos") + count_if("retrocede")).alias("retrocesos"),
        F.sum("bytes").alias("bytes"),
    )


@job
def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the sales topic for missing offsets, out-of-order timestamps and skew."""
    return audit_partitions(TOPIC_MESSAGES.read(spark, data_dir))


def profile_delays(
    events: DataFrame, lateness_limit: timedelta = LATENESS_LIMIT
) -> DataFrame:
    """Compute exact delay percentiles in microseconds and counts of late and early events per store."""
    delays = filter_not_null(events, "evento_ts").select(
        trim("sucursal").alias("sucursal"),
        micros_between("evento_ts", "recibido_ts").alias("retraso"),
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99}
    counts = delays.groupBy("sucursal").agg(
        count("*").alias("envios"),
        F.max("retraso").alias("max_us"),
        count_if(col("retraso") > to_micros(lateness_limit)).alias("tardios"),
        count_if(col("retraso") < 0).alias("adelantados"),
    )
    profile = null_safe_join(
        counts,
        exact_percentiles(delays, ["sucursal"], "retraso", percentiles),
        ["sucursal"],
    )
    return profile.select(
        "sucursal", "envios", *percentiles, "max_us", "tardios", "adelantados"
    )


@job
def event_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays per store to check whether the lateness limit is appropriate."""
    return profile_delays(TILL_EVENTS.read(spark, data_dir))


def evaluate_lateness_limits(
    events: DataFrame, limits_seconds: Sequence[int] = (0, 10, 20, 60, 300, 900, 3600)
) -> DataFrame:
    """Count the events that each candidate lateness limit would drop from some or all of their sliding windows.

    Assumes a ten-second trigger interval. Spark drops late events using the previous micro-batch's watermark,
    which is derived from the maximum event time of the batches before that one. Events are pre-aggregated to
    one row per micro-batch and window slide.
    """
    panes = materialize(
        filter_not_null(events, "evento_ts")
        .groupBy(
            period_index("recibido_ts", REFRESH_INTERVAL).alias("lote"),
            period_start("evento_ts", SLIDING_WINDOWS.slide).alias("inicio"),
        )
        .agg(
            count("*").alias("eventos"),
            F.sum(to_cents("total_gtq")).alias("centavos"),
            F.max("evento_ts").alias("ultimo"),
        )
    )
    watermarks = panes.select((col("lote") + 1).alias("lote"), "ultimo")
    batches = (
        union_all([watermarks, panes.select("lote")])
        .groupBy("lote")
        .agg(F.max("ultimo").alias("ultimo"))
    )
    max_event_times = (
        OrderedGroups.of(batches, [], ["lote"])
        .max_before("visto", col("ultimo"))
        .rows()
    )
    watermark_lag_us = (
        micros_between("inicio", "visto") - col("limite_s").cast("long") * 1_000_000
    )

    def sum_dropped(measure: str, window_end: timedelta) -> Column:
        return coalesce(
            F.sum(when(watermark_lag_us >= to_micros(window_end), col(measure))), lit(0)
        )

    return (
        panes.join(max_event_times, "lote")
        .withColumn("limite_s", explode(lit(list(limits_seconds))))
        .groupBy("limite_s")
        .agg(
            F.sum("eventos").alias("eventos"),
            sum_dropped("eventos", SLIDING_WINDOWS.slide).alias("afectados"),
            sum_dropped("eventos", SLIDING_WINDOWS.size).alias("perdidos"),
            from_cents(sum_dropped("centavos", SLIDING_WINDOWS.size)).alias(
                "ingresos_perdidos_gtq"
            ),
        )
    )


@job
def lateness_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and revenue that each candidate lateness limit would drop from the streaming KPIs."""
    return evaluate_lateness_limits(TILL_EVENTS.read(spark, data_dir))
