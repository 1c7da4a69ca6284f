"""Sales KPIs over event-time windows, for both streaming and batch DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.clock import to_interval_string, shift_timestamp
from tillhouse.functions.money import AmountTotal, split_amount
from tillhouse.operators.frames import filter_not_null

# Allowed lateness relative to the latest event time, for jobs that set a limit.
LATENESS_LIMIT = timedelta(seconds=20)

# Spark's watermarks start at the epoch and drop earlier events, such as those from a till whose clock was
# reset. The watermark is therefore set on a copy of the event time shifted forward by two thousand years.
WATERMARK_LEAD = timedelta(days=730_485)

# Event columns required to compute the KPIs.
KPI_INPUT_COLUMNS = ("id_transaccion", "unidades", "total_gtq")


def with_watermark(
    events: DataFrame, lateness: timedelta, lead: timedelta = WATERMARK_LEAD
) -> DataFrame:
    """Drop events with a null ``evento_ts`` and set a watermark on ``reloj``, a copy shifted by ``lead``."""
    timestamped_events = filter_not_null(events, "evento_ts").withColumn(
        "reloj", shift_timestamp("evento_ts", lead)
    )
    return timestamped_events.withWatermark("reloj", to_interval_string(lateness))


@dataclass(frozen=True)
class Windowing:
    """Half-open windows of ``size`` that start every ``slide`` from the epoch.

    Without ``lateness``, all late events are included and a stream keeps one small state row per window and
    group. With it, the watermark closes windows and their state is evicted.
    """

    size: timedelta = timedelta(seconds=30)
    slide: timedelta = timedelta(seconds=10)
    lateness: timedelta | None = None

    @classmethod
    def tumbling(
        cls, size: timedelta, lateness: timedelta | None = None
    ) -> "Windowing":
        """Define non-overlapping windows of ``size``."""
        return cls(size, size, lateness)

    @property
    def lead(self) -> timedelta:
        """Offset of the watermark column from event time, a multiple of ``slide`` to preserve window alignment."""
        return (
            timedelta(0)
            if self.lateness is None
            else WATERMARK_LEAD // self.slide * self.slide
        )

    def aggregate(
        self, events: DataFrame, keys: Sequence[str], *agg_exprs: Column
    ) -> DataFrame:
        """Aggregate events by window and ``keys``, excluding those with a null ``evento_ts``."""
        if self.lateness is None:
            timestamped_events = filter_not_null(events, "evento_ts").withColumn(
                "reloj", col("evento_ts")
            )
        else:
            timestamped_events = with_watermark(events, self.lateness, self.lead)
        window = F.window(
            "reloj", to_interval_string(self.size), to_interval_string(self.slide)
        )
        start, end = (
            shift_timestamp(f"window.{bound}", -self.lead) for bound in ("start", "end")
        )
        return (
            timestamped_events.groupBy(window, *keys)
            .agg(*agg_exprs)
            .select(start.alias("ventana_inicio"), end.alias("ventana_fin"), "*")
            .drop("window")
        )


SLIDING_WINDOWS = Windowing()


def window_kpis(
    events: DataFrame,
    keys: Sequence[str] = (),
    windowing: Windowing = SLIDING_WINDOWS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute transaction count, revenue, average ticket and units sold per window and group.

    Revenue uses the totals reported by the tills. Sliding windows overlap, so their metrics must not be summed
    across windows.
    """
    revenue = AmountTotal.of_parts()
    return windowing.aggregate(
        events.withColumns(split_amount("total_gtq")),
        keys,
        count("id_transaccion").alias("transacciones"),
        revenue.amount().alias("ingresos_gtq"),
        revenue.mean(count("total_gtq")).alias("ticket_promedio_gtq"),
        F.sum("unidades").alias("unidades_vendidas"),
        *extra_aggs,
    )
