"""Streaming consumer that maintains global, country and category KPIs, with an optional console monitor."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import cached, run_concurrently, union_all
from tillhouse.operators.ranking import top_n_overall
from tillhouse.plans.lakehouse.silver import normalise_text_columns
from tillhouse.registry import job
from tillhouse.sources.datasets import TOPIC_MESSAGES
from tillhouse.sources.keyed import MergeOnReadTable
from tillhouse.sources.tables import Warehouse, partition_by_day, since_filter
from tillhouse.streaming.kpis import (
    KPI_VIEWS,
    WINDOW_START_COLUMN,
    KpiView,
    parse_kpi_events,
)
from tillhouse.streaming.runner import REFRESH_INTERVAL, StreamRunner
from tillhouse.streaming.windows import SLIDING_WINDOWS, Windowing, window_kpis


def _label(view: KpiView) -> str:
    return view.keys[0] if view.keys else "global"


def _stacked_columns(view: KpiView) -> list[Column]:
    """Return the ``kpi`` and ``grupo`` columns that identify rows in the union of the three KPI tables."""
    group = col(view.keys[0]) if view.keys else lit(None).cast("string")
    return [lit(_label(view)).alias("kpi"), group.alias("grupo")]


class KpiConsumer:
    """Maintains the KPI_Global, KPI_Pais and KPI_Categoria tables from a single streaming query.

    Three separate queries would each read and parse every message, and fall out of sync. One aggregation
    covers all three groupings instead, so the tables are consistent after every trigger, and a failed write
    to any of them fails the job.

    If ``tidy`` is set, country and category names are normalised to match the gold tables.
    """

    def __init__(
        self,
        runner: StreamRunner,
        windowing: Windowing = SLIDING_WINDOWS,
        tidy: bool = False,
    ) -> None:
        self.runner = runner
        self.windowing = windowing
        self.tidy = tidy
        self._oldest_shown: dict[str, int] = {}

    def table(self, view: KpiView) -> MergeOnReadTable:
        return self.runner.keyed_table(
            f"consumidor/{view.name}",
            [WINDOW_START_COLUMN, *view.keys],
            partition_by_day(WINDOW_START_COLUMN),
        )

    def start(
        self, messages: DataFrame, on_refresh: Callable[[], None] | None = None
    ) -> StreamingQuery:
        """Start the query. ``on_refresh`` is called after each trigger, once all three tables are updated."""
        groupings = inline(
            array(*(struct(*_stacked_columns(view)) for view in KPI_VIEWS))
        )
        keys = [key for view in KPI_VIEWS for key in view.keys]
        events = parse_kpi_events(messages, *keys)
        if self.tidy:
            events = normalise_text_columns(events)
        combined_kpis = window_kpis(
            events.select("*", groupings), ["kpi", "grupo"], self.windowing
        )

        def select_view_rows(view: KpiView, kpis: DataFrame) -> DataFrame:
            view_rows = kpis.where(col("kpi") == _label(view))
            return view_rows.withColumnRenamed("grupo", _label(view)).select(
                *view.columns
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # Populate the cache so state is updated once and the three writers reuse the result.
                batch_df.count()
                run_concurrently(
                    batch_df.sparkSession,
                    lambda view: self.table(view).upsert(
                        select_view_rows(view, batch_df), batch_id
                    ),
                    KPI_VIEWS,
                )
            if on_refresh:
                on_refresh()

        for view in KPI_VIEWS:
            self.table(view).create_if_missing(select_view_rows(view, combined_kpis))
        return self.runner.each_batch("consumidor", combined_kpis, process_batch)

    def run(self, messages: DataFrame, monitor: bool = False) -> None:
        """Consume until the query ends, fails or is interrupted; ``monitor`` prints KPIs after each trigger."""
        self.runner.supervise([self.start(messages, self.show if monitor else None)])

    def stacked(self) -> DataFrame:
        """Return transactions and revenue from the union of all three KPI tables."""
        kpis = union_all(
            self.table(view).read().select("*", *_stacked_columns(view))
            for view in KPI_VIEWS
        )
        return kpis.select(
            "kpi", WINDOW_START_COLUMN, "grupo", "transacciones", "ingresos_gtq"
        )

    def board(self, view: KpiView) -> DataFrame:
        """Return the rows to display for a KPI table: the latest windows, which are still being updated.

        Once the row limit is reached, the oldest displayed window can only advance, so older ones are not read.
        """
        min_start_us = self._oldest_shown.get(view.name)
        recent = self.table(view).read(
            None
            if min_start_us is None
            else since_filter(WINDOW_START_COLUMN, min_start_us)
        )
        return top_n_overall(
            recent, view.order(newest_first=True), view.console_rows, "puesto"
        )

    def show(self) -> None:
        """Print the latest rows of each KPI table without truncation."""
        for view in KPI_VIEWS:
            with cached(self.board(view)) as latest_kpis:
                row_count, min_start_us = latest_kpis.agg(
                    count("*"), F.min(unix_micros(WINDOW_START_COLUMN))
                ).first()
                print(view.name)
                latest_kpis.show(view.console_rows, truncate=False)
            if row_count == view.console_rows:
                self._oldest_shown[view.name] = min_start_us


def watch(
    view: KpiView,
    messages: DataFrame,
    runner: StreamRunner,
    windowing: Windowing = SLIDING_WINDOWS,
) -> StreamingQuery:
    """Stream one KPI view to Spark's console sink without storing it, for quick inspection of a topic.

    Uses complete output mode, which reprocesses every window on each trigger; use ``KpiConsumer`` for long runs.
    """
    kpis = view.compute(parse_kpi_events(messages, *view.keys), windowing)
    latest_kpis = kpis.orderBy(*view.order(newest_first=True)).limit(view.console_rows)
    return runner.console(f"{view.name}_consola", latest_kpis, view.console_rows)


def _consumer(
    spark: SparkSession, out_dir: str | None, continuous: bool
) -> KpiConsumer:
    return KpiConsumer(
        StreamRunner(
            Warehouse(spark, out_dir), REFRESH_INTERVAL if continuous else None
        )
    )


@job
def stream_kpi_consumer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Update the global, country and category KPIs in one pass over the topic, and return their union.

    Stops after processing all available data or, if ``continuous``, triggers every ten seconds until interrupted.
    """
    consumer = _consumer(spark, out_dir, continuous)
    consumer.run(TOPIC_MESSAGES.stream(spark, data_dir))
    return consumer.stacked()


@job
def stream_console_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Print the latest rows of the three KPI tables after each trigger, and return the last rows displayed.

    Stops after processing all available data or, if ``continuous``, triggers every ten seconds until interrupted.
    """
    consumer = _consumer(spark, out_dir, continuous)
    consumer.run(TOPIC_MESSAGES.stream(spark, data_dir), monitor=True)
    return union_all(
        consumer.board(view).select(lit(view.name).alias("tabla"), "*")
        for view in KPI_VIEWS
    )
