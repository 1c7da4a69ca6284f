"""Streaming store monitoring: per-minute revenue, revenue spike alerts and inactivity alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lead,
    lit,
    timestamp_micros,
    trim,
    unix_micros,
)

from tillhouse.functions.clock import (
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
)
from tillhouse.functions.money import to_cents, from_cents
from tillhouse.registry import job
from tillhouse.scratch import materialize_with_metrics
from tillhouse.sources.datasets import STORE_LIST, TILL_EVENTS
from tillhouse.sources.keyed import MergeOnReadTable
from tillhouse.sources.tables import partition_by_day, single_partition
from tillhouse.streaming.runner import LiveTable, StreamRunner
from tillhouse.streaming.windows import Windowing, window_kpis

_MINUTE = timedelta(minutes=1)


def store_kpis_per_minute(
    events: DataFrame, stores: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Compute KPIs per store code in one-minute tumbling windows.

    Country and name come from the store list, not the event. They are joined after the aggregation, so
    renaming a store does not split its running totals.
    """
    trimmed = events.withColumn("sucursal", trim("sucursal"))
    minute_kpis = window_kpis(
        trimmed, ["sucursal"], Windowing.tumbling(_MINUTE, lateness)
    )
    return (
        minute_kpis.join(
            stores.withColumnRenamed("codigo", "sucursal"), "sucursal", "left"
        )
        .withColumnRenamed("ventana_inicio", "minuto")
        .select(
            "minuto",
            "sucursal",
            "pais",
            "nombre",
            "transacciones",
            "ingresos_gtq",
            "unidades_vendidas",
        )
    )


@job
def stream_store_minute_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert revenue per store and minute. The windows do not overlap, so their totals can be summed."""
    minute_kpis = store_kpis_per_minute(
        TILL_EVENTS.stream(spark, data_dir), STORE_LIST.read(spark, data_dir)
    )
    runner = StreamRunner.once(spark, out_dir)
    return runner.upsert(
        "minutos_por_sucursal",
        minute_kpis,
        ["minuto", "sucursal"],
        partition_by_day("minuto"),
    ).result()


def flag_revenue_spikes(
    revenue: DataFrame, lookback: int = 10, factor: int = 2
) -> DataFrame:
    """Flag revenue spikes per country and minute.

    ``normal`` is false when revenue exceeds ``factor`` times the mean of the previous ``lookback`` minutes,
    provided that mean is positive.
    """
    lookback_window = (
        Window.partitionBy("pais")
        .orderBy(period_index("minuto", _MINUTE))
        .rangeBetween(-lookback, -1)
    )
    is_spike = (col("previos") > 0) & (
        col("centavos") * lookback > col("previos") * factor
    )
    return revenue.withColumn(
        "previos", F.sum("centavos").over(lookback_window)
    ).select(
        "pais",
        "minuto",
        from_cents("centavos").alias("ingresos_gtq"),
        (col("previos") / (100 * lookback)).alias("base_gtq"),
        (~is_spike.eqNullSafe(True)).alias("normal"),
    )


def monitor_revenue_spikes(
    events: DataFrame,
    stores: DataFrame,
    runner: StreamRunner,
    lateness: timedelta | None = None,
    lookback: int = 10,
    factor: int = 2,
) -> LiveTable:
    """Start a streaming query that maintains revenue spike alerts.

    The query aggregates revenue per country and minute. A late event can raise or retract an alert, so each
    trigger re-evaluates the updated minutes and those whose ``lookback`` window includes them.
    """
    enriched_events = (
        events.drop("pais")
        .withColumn("codigo", trim("sucursal"))
        .join(stores, "codigo")
    )
    revenue = (
        Windowing.tumbling(_MINUTE, lateness)
        .aggregate(
            enriched_events, ["pais"], F.sum(to_cents("total_gtq")).alias("centavos")
        )
        .select("pais", col("ventana_inicio").alias("minuto"), "centavos")
    )
    keys = ["minuto", "pais"]
    alerts = runner.keyed_table("alertas_pico", keys, partition_by_day("minuto"))
    alerts.create_if_missing(flag_revenue_spikes(revenue).drop("normal"))

    def update_alerts(revenue_table: MergeOnReadTable, revision: int) -> None:
        def expand_changed_keys(start_offset: int) -> DataFrame:
            timestamps = [
                shift_timestamp("minuto", offset * _MINUTE)
                for offset in range(start_offset, lookback + 1)
            ]
            return revenue_table.changes(revision).select(
                explode(array(*timestamps)).alias("minuto"), "pais"
            )

        flagged = flag_revenue_spikes(
            revenue_table.matching(expand_changed_keys(-lookback), keys),
            lookback,
            factor,
        )
        alerts.upsert(
            flagged.join(expand_changed_keys(0), keys, "left_semi"),
            revision,
            deleted="normal",
        )

    return LiveTable(
        runner.upsert(
            "minutos_por_pais", revenue, keys, partition_by_day("minuto"), update_alerts
        ).query,
        alerts,
    )


@job
def stream_revenue_spike_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a country's revenue in one minute is more than twice its average over the previous ten minutes."""
    runner = StreamRunner.once(spark, out_dir)
    return monitor_revenue_spikes(
        TILL_EVENTS.stream(spark, data_dir), STORE_LIST.read(spark, data_dir), runner
    ).result()


def monitor_store_inactivity(
    events: DataFrame,
    stores: DataFrame,
    runner: StreamRunner,
    max_gap: timedelta = timedelta(minutes=15),
) -> LiveTable:
    """Start a streaming query that alerts on gaps longer than ``max_gap`` in arrivals from a listed store.

    The current time is the latest arrival time across all stores, and micro-batches must be in arrival order.
    Every trigger checks all listed stores, so those that stopped sending or never sent are also reported.
    Their alerts stay open (``en_curso``) and extend to the current time until the store's next event arrives.
    """
    store_code = col("sucursal").alias("codigo")
    received_at = col("recibido_ts")
    last_seen = runner.table("ultima_senal", single_partition())
    last_seen.create_if_missing(events.select(store_code, received_at.alias("ultima")))
    alerts = runner.keyed_table(
        "alertas_silencio", ["desde", "codigo"], partition_by_day("desde")
    ).create_if_missing(
        events.select(
            store_code,
            received_at.alias("desde"),
            received_at.alias("hasta"),
            lit(True).alias("en_curso"),
        )
    )

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        # No gap within a period of length max_gap can exceed it, so only its first and last arrivals are needed.
        active_periods, (batch_start_micros, batch_end_micros) = (
            materialize_with_metrics(
                batch.groupBy(
                    trim("sucursal").alias("codigo"),
                    period_index("recibido_ts", max_gap),
                )
                .agg(
                    F.min(received_at).alias("primera"),
                    F.max(received_at).alias("ultima"),
                )
                .select("codigo", "primera", "ultima"),
                F.min(unix_micros("primera")),
                F.max(unix_micros("ultima")),
            )
        )
        if batch_end_micros is None:
            return
        inactive_since = coalesce("ultima", timestamp_micros(lit(batch_start_micros)))
        timeline = (
            stores.join(last_seen.read(), "codigo", "left")
            .select(
                "codigo",
                inactive_since.alias("primera"),
                inactive_since.alias("ultima"),
            )
            .unionByName(active_periods.join(stores, "codigo", "left_semi"))
        )
        next_arrival = lead("primera").over(
            Window.partitionBy("codigo").orderBy("primera", "ultima")
        )
        gaps = timeline.select(
            "codigo",
            col("ultima").alias("desde"),
            coalesce(next_arrival, timestamp_micros(lit(batch_end_micros))).alias(
                "hasta"
            ),
            next_arrival.isNull().alias("en_curso"),
        )
        alerts.upsert(
            gaps.where(micros_between("desde", "hasta") > to_micros(max_gap)), batch_id
        )
        last_seen.rewrite(
            timeline.groupBy("codigo").agg(F.max("ultima").alias("ultima"))
        )

    return LiveTable(
        runner.each_batch(
            "alertas_silencio", events.select("sucursal", "recibido_ts"), update_alerts
        ),
        alerts,
    )


@job
def stream_store_silence_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when nothing has been received from a listed store for more than fifteen minutes."""
    runner = StreamRunner.once(spark, out_dir)
    return monitor_store_inactivity(
        TILL_EVENTS.stream(spark, data_dir), STORE_LIST.read(spark, data_dir), runner
    ).result()
