"""Streaming KPI tables over sliding windows, including late and duplicate events.

Aggregations run in update mode and are upserted into tables, so the cost of a trigger scales with the
number of changed windows rather than the age of the job. Sorting is done at read time.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit

from tillhouse.functions.clock import period_start
from tillhouse.functions.money import AmountTotal
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.ranking import keep_first, top_n_overall
from tillhouse.registry import job
from tillhouse.sources.datasets import TILL_EVENTS, TOPIC_MESSAGES
from tillhouse.sources.keyed import MergeOnReadTable
from tillhouse.sources.replay import Replay
from tillhouse.sources.tables import partition_by_day, single_partition
from tillhouse.streaming.messages import (
    get_midpoint_timestamp,
    parse_events,
    relay,
    sales_topic,
)
from tillhouse.streaming.runner import LiveTable, StreamRunner
from tillhouse.streaming.windows import (
    KPI_INPUT_COLUMNS,
    SLIDING_WINDOWS,
    Windowing,
    window_kpis,
)

WINDOW_START_COLUMN = "ventana_inicio"


@dataclass(frozen=True)
class KpiView:
    """A KPI table definition: name, grouping keys besides the window, output columns and console row limit."""

    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    console_rows: int

    def compute(
        self, events: DataFrame, windowing: Windowing = SLIDING_WINDOWS
    ) -> DataFrame:
        """Compute the KPIs from a batch or streaming DataFrame of events."""
        return window_kpis(events, self.keys, windowing).select(*self.columns)

    def order(self, newest_first: bool = False) -> list[Column]:
        """Return the sort order: window start, then revenue descending, then the grouping keys."""
        return [
            desc(WINDOW_START_COLUMN) if newest_first else asc(WINDOW_START_COLUMN),
            desc("ingresos_gtq"),
            *map(asc, self.keys),
        ]

    def maintain(
        self,
        messages: DataFrame,
        runner: StreamRunner,
        windowing: Windowing = SLIDING_WINDOWS,
    ) -> LiveTable:
        """Start a query that upserts KPIs from a message stream into the table."""
        kpis = self.compute(parse_kpi_events(messages, *self.keys), windowing)
        return runner.upsert(
            self.name,
            kpis,
            [WINDOW_START_COLUMN, *self.keys],
            partition_by_day(WINDOW_START_COLUMN),
        )


KPI_GLOBAL = KpiView(
    "KPI_Global",
    keys=(),
    columns=(
        WINDOW_START_COLUMN,
        "ventana_fin",
        "transacciones",
        "ingresos_gtq",
        "ticket_promedio_gtq",
        "unidades_vendidas",
    ),
    console_rows=5,
)
KPI_COUNTRY = KpiView(
    "KPI_Pais",
    ("pais",),
    (WINDOW_START_COLUMN, "pais", "transacciones", "ingresos_gtq"),
    console_rows=10,
)
KPI_CATEGORY = KpiView(
    "KPI_Categoria",
    ("categoria",),
    (WINDOW_START_COLUMN, "categoria", "transacciones", "ingresos_gtq"),
    console_rows=10,
)
KPI_VIEWS = (KPI_GLOBAL, KPI_COUNTRY, KPI_CATEGORY)


def parse_kpi_events(messages: DataFrame, *keys: str) -> DataFrame:
    """Parse only the message fields needed to compute KPIs by the given keys."""
    return parse_events(messages, [*KPI_INPUT_COLUMNS, *keys])


def _backfill_kpi_view(
    view: KpiView, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    live_table = view.maintain(
        TOPIC_MESSAGES.stream(spark, data_dir), StreamRunner.once(spark, out_dir)
    )
    return live_table.result().orderBy(*view.order())


@job
def stream_kpi_global(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain transaction count, revenue, average ticket and units sold per sliding window."""
    return _backfill_kpi_view(KPI_GLOBAL, spark, data_dir, out_dir)


@job
def stream_kpi_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain transaction count and revenue per sliding window and country, without normalising names."""
    return _backfill_kpi_view(KPI_COUNTRY, spark, data_dir, out_dir)


@job
def stream_kpi_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain transaction count and revenue per sliding window and category, without normalising names."""
    return _backfill_kpi_view(KPI_CATEGORY, spark, data_dir, out_dir)


@job
def stream_publish_and_consume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the streaming pipeline end to end: subscribe, publish the till events, and compute the KPIs."""
    runner = StreamRunner.once(spark, out_dir)
    topic = sales_topic(runner.warehouse)
    messages = topic.subscribe(runner.warehouse)
    runner.supervise([relay(TILL_EVENTS.stream(spark, data_dir), topic, runner)])
    return KPI_GLOBAL.maintain(messages, runner).result().orderBy(*KPI_GLOBAL.order())


@job
def stream_restart_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate an outage: stop the global KPI query halfway through the topic, then resume from the checkpoint.

    Returns each window's final KPIs along with its transaction count before the restart.
    """
    messages = TOPIC_MESSAGES.read(spark, data_dir)
    runner = StreamRunner.once(spark, out_dir)
    replay = Replay(
        messages,
        col("kafka_ts") >= get_midpoint_timestamp(messages),
        runner.replay_home(KPI_GLOBAL.name),
    )
    snapshot_table = runner.table("KPI_Global_antes")

    if not snapshot_table.exists():
        replay.deliver(0)
        kpis_before = KPI_GLOBAL.maintain(replay.stream, runner).result()
        snapshot_table.replace(
            kpis_before.select(WINDOW_START_COLUMN, col("transacciones").alias("antes"))
        )
    replay.deliver(1)
    kpis_after = KPI_GLOBAL.maintain(replay.stream, runner).result()
    return kpis_after.join(snapshot_table.read(), WINDOW_START_COLUMN, "left").select(
        WINDOW_START_COLUMN,
        "transacciones",
        coalesce("antes", lit(0)).alias("transacciones_antes"),
        "ingresos_gtq",
    )


def top_category_per_window(category_kpis: DataFrame) -> DataFrame:
    """Return the non-null category with the highest revenue per window, breaking ties by name ascending."""
    return keep_first(
        filter_not_null(category_kpis, "categoria"),
        [WINDOW_START_COLUMN],
        KPI_CATEGORY.order(),
    )


def maintain_top_categories(
    messages: DataFrame, runner: StreamRunner, windowing: Windowing = SLIDING_WINDOWS
) -> LiveTable:
    """Start a query that maintains the top category by revenue for each window.

    A refund can move a category with no new events into first place, so the top category is recomputed
    from the stored KPIs of each changed window.
    """
    kpis = KPI_CATEGORY.compute(parse_kpi_events(messages, "categoria"), windowing)
    top_categories = runner.keyed_table(
        "categoria_lider", [WINDOW_START_COLUMN], partition_by_day(WINDOW_START_COLUMN)
    ).create_if_missing(kpis)

    def refresh_top_categories(candidates: MergeOnReadTable, revision: int) -> None:
        top_categories.upsert(
            top_category_per_window(
                candidates.affected_by(revision, [WINDOW_START_COLUMN])
            ),
            revision,
        )

    live_table = runner.upsert(
        "categoria_lider_candidatas",
        kpis,
        [WINDOW_START_COLUMN, "categoria"],
        partition_by_day(WINDOW_START_COLUMN),
        refresh_top_categories,
    )
    return LiveTable(live_table.query, top_categories)


@job
def stream_top_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the top category by revenue for each sliding window."""
    return maintain_top_categories(
        TOPIC_MESSAGES.stream(spark, data_dir), StreamRunner.once(spark, out_dir)
    ).result()


def maintain_latest_windows(
    messages: DataFrame,
    runner: StreamRunner,
    num_windows: int = 5,
    windowing: Windowing = SLIDING_WINDOWS,
) -> LiveTable:
    """Start a query that maintains a ranked table of the most recent windows.

    An evicted window never re-enters the ranking, so a refresh needs only the stored and changed rows.
    """
    kpis = KPI_GLOBAL.compute(parse_kpi_events(messages), windowing).drop(
        "ticket_promedio_gtq"
    )
    table = runner.table("ultimas_ventanas", single_partition())
    table.create_if_missing(kpis.select(lit(0).alias("puesto"), "*"))

    def refresh_latest_windows(updates: DataFrame, _: int) -> None:
        # Updated rows have a null rank and nulls sort first, so deduplication keeps them over stale versions.
        merged = keep_first(
            table.read().unionByName(updates, allowMissingColumns=True),
            [WINDOW_START_COLUMN],
            ["puesto"],
        )
        table.rewrite(
            top_n_overall(
                merged.drop("puesto"),
                [desc(WINDOW_START_COLUMN)],
                num_windows,
                "puesto",
            )
        )

    return LiveTable(
        runner.each_batch("ultimas_ventanas", kpis, refresh_latest_windows), table
    )


@job
def stream_latest_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the five most recent sliding windows, including incomplete ones."""
    return maintain_latest_windows(
        TOPIC_MESSAGES.stream(spark, data_dir), StreamRunner.once(spark, out_dir)
    ).result()


def maintain_category_dashboard(
    sendings: DataFrame, runner: StreamRunner, windowing: Windowing = SLIDING_WINDOWS
) -> LiveTable:
    """Start a query that maintains category KPIs, with each row's arrival-hour count and latest arrival hour.

    The stream computes partial aggregates per arrival hour, which limits its state to a few numbers per
    row. The dashboard re-aggregates these hourly totals for the rows that changed.
    """
    events = sendings.withColumn(
        "entrega", period_start("recibido_ts", timedelta(hours=1))
    )
    hourly_totals = window_kpis(events, ["categoria", "entrega"], windowing).select(
        *KPI_CATEGORY.columns, "entrega"
    )
    keys = [WINDOW_START_COLUMN, "categoria"]
    dashboard = runner.keyed_table(
        "tablero_categorias", keys, partition_by_day(WINDOW_START_COLUMN)
    )
    dashboard.create_if_missing(_aggregate_hourly_totals(hourly_totals))

    def refresh_dashboard(hourly_table: MergeOnReadTable, revision: int) -> None:
        dashboard.upsert(
            _aggregate_hourly_totals(hourly_table.affected_by(revision, keys)), revision
        )

    live_table = runner.upsert(
        "tablero_categorias_por_hora",
        hourly_totals,
        [*keys, "entrega"],
        partition_by_day(WINDOW_START_COLUMN),
        refresh_dashboard,
    )
    return LiveTable(live_table.query, dashboard)


def _aggregate_hourly_totals(hourly_totals: DataFrame) -> DataFrame:
    return hourly_totals.groupBy(WINDOW_START_COLUMN, "categoria").agg(
        F.sum("transacciones").alias("transacciones"),
        AmountTotal.of("ingresos_gtq").amount().alias("ingresos_gtq"),
        count("*").alias("revisiones"),
        F.max("entrega").alias("ultima_entrega"),
    )


@job
def stream_kpi_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay events into the category dashboard in hourly batches, upserting only the affected windows."""
    events = TILL_EVENTS.read(spark, data_dir).select(
        "recibido_ts", "evento_ts", "categoria", *KPI_INPUT_COLUMNS
    )
    runner = StreamRunner.once(spark, out_dir)
    replay = Replay.hourly(events, runner.replay_home("tablero_categorias"))
    for _ in replay:
        dashboard = maintain_category_dashboard(replay.stream, runner).result()
    return dashboard
