"""Streaming customer analytics. Every job spreads hot keys, such as the walk-in card, across tasks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    hll_sketch_estimate,
    lit,
    unix_micros,
)

from tillhouse.functions.clock import to_micros, micros_between, period_index
from tillhouse.functions.money import AmountTotal, to_cents, from_cents
from tillhouse.functions.sketches import customer_sketch
from tillhouse.functions.text import title_case
from tillhouse.operators.frames import cached, filter_not_null
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.ranking import keep_first
from tillhouse.registry import job
from tillhouse.scratch import materialize_with_metrics
from tillhouse.sources.datasets import TILL_EVENTS
from tillhouse.sources.tables import (
    partition_by_day,
    partition_by_id_range,
    since_filter,
)
from tillhouse.streaming.runner import LiveTable, StreamRunner, batch_id_column
from tillhouse.streaming.windows import Windowing

SESSION_GAP = timedelta(minutes=5)
AUDIENCE_WINDOWS = Windowing(size=timedelta(minutes=5), slide=timedelta(minutes=1))


def aggregate_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate each customer's events into partial sessions, one per tumbling window of length ``gap``.

    A customer's events in one window always share a session, so this is a plain aggregation that combines
    map-side before the shuffle. ``merge_sessions`` turns the result into full sessions.
    """
    return (
        filter_not_null(events, "id_cliente", "evento_ts")
        .groupBy("id_cliente", period_index("evento_ts", gap).alias("periodo"))
        .agg(
            F.min("evento_ts").alias("inicio"),
            F.max("evento_ts").alias("fin"),
            count("*").alias("eventos"),
            count("id_transaccion").alias("transacciones"),
            AmountTotal.of("total_gtq").amount().alias("ingresos_gtq"),
        )
        .drop("periodo")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each customer's partial or full sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("id_cliente").orderBy("inicio")
    idle_us = micros_between(
        F.max("fin").over(window.rowsBetween(Window.unboundedPreceding, -1)), "inicio"
    )
    return (
        sessions.withColumn("corta", idle_us > to_micros(gap))
        .withColumn("sesion", count_if("corta").over(window))
        .groupBy("id_cliente", "sesion")
        .agg(
            F.min("inicio").alias("inicio"),
            F.max("fin").alias("fin"),
            F.sum("eventos").alias("eventos"),
            F.sum("transacciones").alias("transacciones"),
            AmountTotal.of("ingresos_gtq").amount().alias("ingresos_gtq"),
        )
        .drop("sesion")
    )


def track_sessions(
    events: DataFrame, runner: StreamRunner, gap: timedelta = SESSION_GAP
) -> LiveTable:
    """Start a query that maintains a sessions table as its only state, accepting arbitrarily late events.

    Each micro-batch is merged with its customers' stored sessions that end recently enough to be affected. If
    a late event moves a session's start earlier or merges it into the previous one, its old row is deleted.
    """
    keys = ["id_cliente", "inicio"]
    sessions = runner.keyed_table(
        "sesiones", keys, partition_by_day("fin")
    ).create_if_missing(aggregate_partial_sessions(events, gap))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials, (min_start_us,) = materialize_with_metrics(
            aggregate_partial_sessions(batch_df, gap), F.min(unix_micros("inicio"))
        )
        can_merge = (
            lit(False)
            if min_start_us is None
            else since_filter("fin", min_start_us - to_micros(gap))
        )
        existing = sessions.matching(
            partials, ["id_cliente"], before=batch_id, where=can_merge
        )
        merged = merge_sessions(existing.unionByName(partials), gap).withColumn(
            "absorbida", lit(False)
        )
        changes = merged.unionByName(existing.withColumn("absorbida", lit(True)))
        sessions.upsert(
            keep_first(changes, keys, ["absorbida"]), batch_id, deleted="absorbida"
        )

    session_events = events.select(
        "id_cliente", "evento_ts", "id_transaccion", "total_gtq"
    )
    return LiveTable(
        runner.each_batch("sesiones", session_events, process_batch), sessions
    )


@job
def stream_customer_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each customer's streaming events into shopping sessions with a five-minute inactivity gap."""
    return track_sessions(
        TILL_EVENTS.stream(spark, data_dir), StreamRunner.once(spark, out_dir)
    ).result()


def estimate_active_customers(
    events: DataFrame, windowing: Windowing = AUDIENCE_WINDOWS
) -> DataFrame:
    """Count transactions and estimate distinct customers, keeping one HLL sketch per window and country."""
    active_customers = windowing.aggregate(
        events.withColumn("pais", title_case("pais")),
        ["pais"],
        count("id_transaccion").alias("transacciones"),
        hll_sketch_estimate(customer_sketch()).alias("clientes_aprox"),
    )
    return active_customers.drop("ventana_fin")


@job
def stream_unique_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an approximate distinct customer count per country and five-minute window."""
    active_customers = estimate_active_customers(TILL_EVENTS.stream(spark, data_dir))
    runner = StreamRunner.once(spark, out_dir)
    return runner.upsert(
        "clientes_en_vivo",
        active_customers,
        ["ventana_inicio", "pais"],
        partition_by_day("ventana_inicio"),
    ).result()


def announce_milestones(
    sendings: DataFrame, runner: StreamRunner, step_cents: int = 50_000
) -> LiveTable:
    """Start a query that records events where a customer's running spend first reaches a multiple of ``step_cents``.

    Micro-batches must be in arrival order. Each customer's running and peak spend are stored in a table rather
    than in per-key state, so the running sum for a hot key can be distributed across tasks.
    """
    spending = filter_not_null(sendings, "id_cliente", "total_gtq").select(
        "id_envio", "id_cliente", "recibido_ts", to_cents("total_gtq").alias("centavos")
    )
    balances = runner.keyed_table(
        "saldos", ["id_cliente"], partition_by_id_range("id_cliente")
    )
    balances.create_if_missing("id_cliente long, centavos double, maximo double")
    milestones = runner.table("hitos", ["lote"]).create_if_missing(
        "id_envio long, id_cliente long, recibido_ts timestamp, nivel long, acumulado_gtq double, lote long"
    )

    def milestone_level(spend_cents: Column | str) -> Column:
        return floor(greatest(spend_cents, lit(0)) / step_cents)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        opening_balances = balances.matching(batch_df, ["id_cliente"], before=batch_id)
        with cached(_with_running_spend(batch_df, opening_balances)) as running_spend:
            new_milestones = filter_not_null(running_spend, "id_envio").where(
                milestone_level("gastado") > milestone_level("pico")
            )
            milestones.replace_partitions(
                new_milestones.select(
                    "id_envio",
                    "id_cliente",
                    "recibido_ts",
                    milestone_level("gastado").alias("nivel"),
                    from_cents("gastado").alias("acumulado_gtq"),
                    batch_id_column(batch_id),
                )
            )
            closing_balances = running_spend.groupBy("id_cliente").agg(
                F.sum("centavos").alias("centavos"),
                F.max(greatest("gastado", "pico", "maximo")).alias("maximo"),
            )
            balances.upsert(closing_balances, batch_id)

    return LiveTable(runner.each_batch("hitos", spending, process_batch), milestones)


def _with_running_spend(spending: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Add the customer's running spend (``gastado``) and its previous peak (``pico``) to each event.

    The opening balance is included as an extra row with a null timestamp, so it sorts first.
    """
    entries = spending.unionByName(opening_balances, allowMissingColumns=True)
    return (
        OrderedGroups.of(entries, ["id_cliente"], ["recibido_ts", "id_envio"])
        .running_sum("gastado", col("centavos"))
        .max_before("pico", greatest("gastado", "maximo"))
        .rows()
    )


@job
def stream_spend_milestones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record a milestone each time a customer's running spend reaches a new multiple of 500 GTQ."""
    live_table = announce_milestones(
        TILL_EVENTS.stream(spark, data_dir), StreamRunner.once(spark, out_dir)
    )
    return live_table.result().drop("lote")
