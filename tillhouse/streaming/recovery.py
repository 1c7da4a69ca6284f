"""Reprocess well-formed dead letters that have a missing or invalid timestamp, and correct the stored KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from tillhouse.functions.money import AMOUNT_PARTS, AmountTotal, split_amount
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import TOPIC_MESSAGES
from tillhouse.sources.tables import partition_by_day
from tillhouse.streaming.kpis import WINDOW_START_COLUMN, parse_kpi_events
from tillhouse.streaming.messages import dead_letters
from tillhouse.streaming.runner import StreamRunner
from tillhouse.streaming.windows import SLIDING_WINDOWS

_RECOVERABLE_REASONS = ("no_timestamp", "bad_timestamp")
_DEAD_LETTER_KEYS = ("kafka_ts", "particion", "posicion")


class CorrectableKpis:
    """Global window KPIs that can be corrected by replaying dead letters.

    Rounded values cannot be corrected, so each window stores exact sums: one row from the stream and one from
    its recovered dead letters. The latter is recomputed from all of the window's recoverable dead letters,
    never incremented, so a repeated or interrupted replay does not double-count messages.
    """

    def __init__(self, runner: StreamRunner) -> None:
        self.runner = runner
        self.streamed = runner.keyed_table(
            "sumas_recibidas",
            [WINDOW_START_COLUMN],
            partition_by_day(WINDOW_START_COLUMN),
        )
        self.recovered = runner.keyed_table(
            "sumas_recuperadas",
            [WINDOW_START_COLUMN],
            partition_by_day(WINDOW_START_COLUMN),
        )
        self.letters = runner.table("mensajes_ilegibles")
        self.marks = runner.table("mensajes_recuperados", partition_by_day("kafka_ts"))

    def consume(self, messages: DataFrame) -> None:
        """Write a message stream's window sums and dead letters, blocking until the queries terminate."""
        window_sums = _window_sums(parse_kpi_events(messages))
        self.recovered.create_if_missing(window_sums)
        self.marks.create_if_missing(messages.select(*_DEAD_LETTER_KEYS))
        live_tables = [
            self.runner.upsert(
                "sumas_recibidas",
                window_sums,
                [WINDOW_START_COLUMN],
                partition_by_day(WINDOW_START_COLUMN),
            ),
            self.runner.append("mensajes_ilegibles", dead_letters(messages)),
        ]
        self.runner.supervise([live_table.query for live_table in live_tables])

    def dead_letters(self) -> DataFrame:
        """Return all stored dead letters, with a ``recuperado`` flag marking those already recovered."""
        recovered_keys = self.marks.read().withColumn("recuperado", lit(True))
        return (
            self.letters.read()
            .join(recovered_keys, list(_DEAD_LETTER_KEYS), "left")
            .fillna(False, "recuperado")
        )

    def replay(self) -> None:
        """Recover pending dead letters using ``kafka_ts`` as event time, upserting only the affected windows."""
        is_recoverable = col("motivo").isin(*_RECOVERABLE_REASONS)
        pending_keys = materialize(
            self.dead_letters()
            .where(is_recoverable & ~col("recuperado"))
            .select(*_DEAD_LETTER_KEYS)
        )
        if pending_keys.isEmpty():
            return
        time_bounds = pending_keys.agg(
            struct(
                F.min("kafka_ts") - SLIDING_WINDOWS.size,
                F.max("kafka_ts") + SLIDING_WINDOWS.size,
            )
        ).scalar()
        candidates = self.letters.read().where(
            is_recoverable
            & col("kafka_ts").between(time_bounds["col1"], time_bounds["col2"])
        )
        events = parse_kpi_events(
            candidates.withColumnRenamed("mensaje", "valor")
        ).withColumn("evento_ts", col("kafka_ts"))
        affected_windows = SLIDING_WINDOWS.aggregate(
            pending_keys.withColumnRenamed("kafka_ts", "evento_ts"), [], count("*")
        )
        self.recovered.upsert(
            _window_sums(events).join(
                affected_windows, WINDOW_START_COLUMN, "left_semi"
            )
        )
        self.marks.append(pending_keys)

    def read(self) -> DataFrame:
        """Return the KPIs for each window, combining streamed and recovered events."""
        recovered_sums = self.recovered.read().withColumn(
            "recuperados", col("mensajes")
        )
        revenue = AmountTotal.of_parts()
        return (
            self.streamed.read()
            .unionByName(recovered_sums, allowMissingColumns=True)
            .groupBy(WINDOW_START_COLUMN, "ventana_fin")
            .agg(
                F.sum("transacciones").alias("transacciones"),
                revenue.amount().alias("ingresos_gtq"),
                revenue.mean(F.sum("con_total")).alias("ticket_promedio_gtq"),
                F.sum("unidades").alias("unidades_vendidas"),
                zeroifnull(F.sum("recuperados")).alias("recuperados"),
            )
        )


def _window_sums(events: DataFrame) -> DataFrame:
    return SLIDING_WINDOWS.aggregate(
        events.withColumns(split_amount("total_gtq")),
        [],
        count("*").alias("mensajes"),
        count("id_transaccion").alias("transacciones"),
        count("total_gtq").alias("con_total"),
        *(F.sum(name).alias(name) for name in ("unidades", *AMOUNT_PARTS)),
    )


@job
def dead_letter_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fall back to the Kafka timestamp for sales with no valid event time, and correct the window KPIs."""
    kpis = CorrectableKpis(StreamRunner.once(spark, out_dir))
    kpis.consume(TOPIC_MESSAGES.stream(spark, data_dir))
    kpis.replay()
    return kpis.read()
