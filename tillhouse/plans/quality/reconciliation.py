"""Transaction-level reconciliation of the batch export against the event stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    trim,
    when,
)

from tillhouse.functions.clock import utc_date
from tillhouse.functions.money import AmountTotal
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.ranking import keep_first
from tillhouse.plans.lakehouse.silver import clean_sales
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import RAW_EXPORT, TILL_EVENTS


def reconcile(sales: DataFrame, events: DataFrame) -> DataFrame:
    """For each date in both sources, summarize the ids that match, differ in amount or are in one source only.

    The stream is deduplicated to the first event per id that has a timestamp and a total. Deduplication leaves
    both sides partitioned by id, so using the id as the only join key avoids another shuffle. An id whose date
    differs between the sources is then split into a batch-only row and a stream-only row.
    """
    batch_df = filter_not_null(sales, "id_transaccion").select(
        "id_transaccion",
        col("fecha_compra").alias("dia_lote"),
        col("total_gtq").alias("lote"),
    )
    valid_events = filter_not_null(events, "id_transaccion", "evento_ts", "total_gtq")
    stream_df = keep_first(valid_events, ["id_transaccion"], ["id_envio"]).select(
        "id_transaccion",
        utc_date("evento_ts").alias("dia_flujo"),
        col("total_gtq").alias("flujo"),
    )
    dates = array_distinct(array("dia_lote", "dia_flujo"))
    joined_df = (
        batch_df.join(stream_df, "id_transaccion", "full")
        .withColumn("fecha", explode(dates))
        .where(col("fecha").isNotNull())
        .withColumns(
            {
                side: when(col(f"dia_{side}") == col("fecha"), col(side))
                for side in ("lote", "flujo")
            }
        )
    )
    status = (
        when(col("flujo").isNull(), "batch_only")
        .when(col("lote").isNull(), "stream_only")
        .when(col("lote") == col("flujo"), "match")
        .otherwise("amount_differs")
    )
    summary = joined_df.groupBy("fecha", status.alias("estado")).agg(
        count("*").alias("ventas"),
        *(
            coalesce(AmountTotal.of(side).amount(), lit(0.0)).alias(f"total_{side}_gtq")
            for side in ("lote", "flujo")
        ),
    )
    date_window = Window.partitionBy("fecha")
    covered_by_both = col("estado").isin("match", "amount_differs") | (
        count("*").over(date_window) > 1
    )
    return (
        summary.withColumn("cubierto", covered_by_both)
        .where("cubierto")
        .drop("cubierto")
    )


def get_sales_for_live_dates(raw_df: DataFrame, events: DataFrame) -> DataFrame:
    """Return cleaned sales for the ids that have any raw export row on a date covered by the stream.

    The export may span years, so it is filtered before it is parsed or shuffled. All rows of a matching id are
    cleaned, because the row kept by deduplication may have a different date.
    """
    event_dates = materialize(
        events.select(utc_date("evento_ts").cast("string").alias("dia")).distinct()
    )
    matched_df = raw_df.join(
        event_dates, trim(col("fecha_compra").cast("string")) == col("dia"), "left_semi"
    )
    return clean_sales(
        raw_df.join(
            materialize(matched_df.select("id_transaccion")),
            "id_transaccion",
            "left_semi",
        )
    )


@job
def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the nightly export with the till events on the dates that both cover."""
    events = TILL_EVENTS.read(spark, data_dir)
    return reconcile(
        get_sales_for_live_dates(RAW_EXPORT.read(spark, data_dir), events), events
    )
