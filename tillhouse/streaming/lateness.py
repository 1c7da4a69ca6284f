"""Watermarked jobs that keep state bounded by dropping events and state older than the lateness limit."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit

from tillhouse.functions.clock import period_start, shift_timestamp
from tillhouse.operators.frames import filter_not_null
from tillhouse.registry import job
from tillhouse.schemas import EVENT_COLUMNS
from tillhouse.sources.datasets import TILL_EVENTS
from tillhouse.sources.replay import Replay
from tillhouse.streaming.runner import (
    LiveTable,
    StreamRunner,
    batch_id_column,
    count_dropped_late_rows,
)
from tillhouse.streaming.windows import (
    LATENESS_LIMIT,
    KPI_INPUT_COLUMNS,
    Windowing,
    window_kpis,
    with_watermark,
)

log = logging.getLogger(__name__)

WATERMARKED_WINDOWS = Windowing(lateness=LATENESS_LIMIT)


def deduplicate_retries(
    events: DataFrame, runner: StreamRunner, lateness: timedelta = LATENESS_LIMIT
) -> LiveTable:
    """Start a query that stores timestamped events, deduplicated on all columns because ids get reused.

    On a stream, ``dropDuplicates`` shuffles every copy to one task, so a till stuck in a retry loop would
    cause skew. An aggregation combines duplicates before the shuffle. Its state holds each event's first-seen
    time, which identifies new events because ``current_timestamp`` is fixed per micro-batch, even on replay.
    """
    table = runner.table("eventos_unicos", ["lote"]).create_if_missing(
        events.select("*", batch_id_column(0))
    )
    new_events = (
        with_watermark(events, lateness)
        .withColumn("visto", current_timestamp())
        .groupBy("reloj", *events.columns)
        .agg(F.min("visto").alias("visto"))
        .where(col("visto") == current_timestamp())
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_partitions(
            batch_df.select(*events.columns, batch_id_column(batch_id))
        )

    return LiveTable(
        runner.each_batch("eventos_unicos", new_events, write_batch), table
    )


def deduplicate_by_transaction_id(
    events: DataFrame, lateness: timedelta = LATENESS_LIMIT
) -> DataFrame:
    """Deduplicate by transaction id within the watermark, for tills that give each retry a new timestamp."""
    watermarked = with_watermark(filter_not_null(events, "id_transaccion"), lateness)
    return watermarked.dropDuplicatesWithinWatermark(["id_transaccion"]).drop("reloj")


@job
def stream_dedup_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate retried events in the stream, keeping distinct sales that share an id."""
    events = TILL_EVENTS.stream(spark, data_dir).select(*EVENT_COLUMNS)
    return (
        deduplicate_retries(events, StreamRunner.once(spark, out_dir))
        .result()
        .drop("lote")
    )


def record_closed_windows(
    name: str,
    events: DataFrame,
    runner: StreamRunner,
    keys: tuple[str, ...] = (),
    windowing: Windowing = WATERMARKED_WINDOWS,
) -> LiveTable:
    """Start a query that appends each window's transactions and revenue once the watermark passes its end."""
    kpis = window_kpis(events, keys, windowing)
    return runner.append(
        name,
        kpis.select(
            "ventana_inicio", "ventana_fin", *keys, "transacciones", "ingresos_gtq"
        ),
    )


@job
def stream_closed_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append final sliding-window KPIs per country; windows that are still open emit no rows."""
    events = TILL_EVENTS.stream(spark, data_dir)
    runner = StreamRunner.once(spark, out_dir)
    return record_closed_windows(
        "ventanas_cerradas_pais", events, runner, ("pais",)
    ).result()


@dataclass
class LateDataReport:
    """Counts of late events that missed a window and of state updates dropped by the watermark."""

    events: int = 0
    updates: int = 0


def backfill_closed_windows(
    replay: Replay, runner: StreamRunner
) -> tuple[DataFrame, LateDataReport]:
    """Backfill closed windows one replay batch at a time, counting late events and dropped updates."""
    report, watermark = LateDataReport(), None
    first_window_end = shift_timestamp(
        period_start("evento_ts", WATERMARKED_WINDOWS.slide),
        WATERMARKED_WINDOWS.slide + WATERMARKED_WINDOWS.lead,
    )
    for _ in replay:
        is_late = first_window_end <= lit(watermark).cast("timestamp")
        events = replay.stream.observe("late", count_if(is_late).alias("events"))
        live_table = record_closed_windows("ventanas_cerradas", events, runner)
        closed_windows = live_table.result()
        report.updates += count_dropped_late_rows(live_table.query)
        for progress in live_table.query.recentProgress:
            report.events += (
                progress.observedMetrics["late"].events if progress.numInputRows else 0
            )
            watermark = progress.eventTime.get("watermark", watermark)
    return closed_windows, report


@job
def stream_late_event_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay events in hourly batches through watermarked windows, and log how much late data was dropped."""
    events = TILL_EVENTS.read(spark, data_dir).select(
        "recibido_ts", "evento_ts", *KPI_INPUT_COLUMNS
    )
    runner = StreamRunner.once(spark, out_dir)
    replay = Replay.hourly(events, runner.replay_home("ventanas_cerradas"))
    closed_windows, report = backfill_closed_windows(replay, runner)
    level = logging.WARNING if report.events else logging.INFO
    log.log(
        level,
        "%d events missed a window; %d window updates were dropped",
        report.events,
        report.updates,
    )
    return closed_windows.drop("ventana_fin")
