"""Streaming ingestion into the lakehouse: landing files into bronze, events into silver, and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    width_bucket,
)

from tillhouse.functions.clock import utc_date
from tillhouse.operators.ranking import keep_first
from tillhouse.plans.corrections.changes import (
    latest_changes_table,
    corrected_value_columns,
    get_latest_changes,
)
from tillhouse.plans.lakehouse.bronze import extract_sale_columns
from tillhouse.plans.lakehouse.silver import (
    normalise_text_columns,
    with_total_and_calendar,
)
from tillhouse.registry import job
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.csv_files import CsvFiles, with_file_metadata
from tillhouse.sources.datasets import CHANGES, TILL_EVENTS
from tillhouse.sources.replay import Replay
from tillhouse.sources.tables import partition_by_id_range
from tillhouse.streaming.runner import LiveTable, StreamRunner, batch_id_column


def ingest_landing_folder(
    landing_dir: str, runner: StreamRunner, run_id: int
) -> LiveTable:
    """Start a query that ingests each landing CSV file into bronze once, tagged with its path and run id."""
    raw_lines = with_file_metadata(
        runner.warehouse.spark.readStream.text(landing_dir, recursiveFileLookup=True)
    )
    columns_ddl = ", ".join(f"{name} string" for name in (*SALE_COLUMNS, "archivo"))
    bronze = runner.warehouse.table("bronze/ventas_entrantes", ["lote"])
    bronze.create_if_missing(f"{columns_ddl}, ejecucion int, lote long")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = extract_sale_columns(CsvFiles.from_text(batch_df))
        bronze.replace_partitions(
            sales.select("*", lit(run_id).alias("ejecucion"), batch_id_column(batch_id))
        )

    return LiveTable(
        runner.each_batch("ventas_entrantes", raw_lines, write_batch), bronze
    )


def ingest_summary(bronze: DataFrame) -> DataFrame:
    """Count rows and distinct ids per file and run in the output of ``ingest_landing_folder``."""
    return bronze.groupBy("archivo", "ejecucion").agg(
        count("*").alias("filas"),
        count_distinct("id_transaccion").alias("ids_distintos"),
    )


def events_as_sales(sendings: DataFrame) -> DataFrame:
    """Convert the first event received for each id to a silver row with a UTC date and a recomputed total."""
    first_events = keep_first(sendings, ["id_transaccion"], ["recibido_ts", "id_envio"])
    return with_total_and_calendar(
        normalise_text_columns(first_events)
        .withColumn("fecha_compra", utc_date("evento_ts"))
        .select(*SALE_COLUMNS)
    )


def feed_silver(sendings: DataFrame, runner: StreamRunner) -> LiveTable:
    """Start a query that inserts sales into silver, deduplicated by id, and quarantines invalid events.

    Ids are checked against the target table, so duplicates are detected however late they arrive.
    """
    silver = runner.warehouse.table(
        "silver/ventas_en_vivo", partition_by_id_range("id_transaccion")
    )
    silver.create_if_missing(events_as_sales(sendings))
    quarantine = runner.warehouse.table("quarantine/eventos", ["lote"])
    has_required_fields = (
        col("id_transaccion").isNotNull() & col("evento_ts").isNotNull()
    )
    is_valid = (
        has_required_fields & (col("unidades") > 0) & (col("precio_unitario_gtq") > 0)
    ).eqNullSafe(True)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.replace_partitions(
            batch_df.where(~is_valid).select("*", batch_id_column(batch_id))
        )
        silver.insert_missing(
            events_as_sales(batch_df.where(is_valid)), ["id_transaccion"]
        )

    return LiveTable(runner.each_batch("ventas_en_vivo", sendings, write_batch), silver)


@job
def stream_to_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream events into silver using the same cleaning rules as the batch export."""
    return feed_silver(
        TILL_EVENTS.stream(spark, data_dir), StreamRunner.once(spark, out_dir)
    ).result()


def latest_corrections(changes: DataFrame) -> DataFrame:
    """Return the latest change per sale. Voids are kept as tombstones so an older change cannot undo them."""
    return get_latest_changes(changes).select(
        "id_transaccion",
        "id_cambio",
        "cambio_ts",
        "anulada",
        *corrected_value_columns(),
    )


def track_corrections(changes: DataFrame, runner: StreamRunner) -> LiveTable:
    """Start a query that upserts each sale's latest correction, handling out-of-order and duplicate changes."""
    table = latest_changes_table(runner.warehouse, "live/ultimo_cambio")
    table.create_if_missing(latest_corrections(changes))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(latest_corrections(batch_df), batch_id)

    return LiveTable(runner.each_batch("ultimo_cambio", changes, upsert_batch), table)


@job
def stream_apply_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Replay changes into the latest-corrections table in arrival order, split into several batches."""
    changes = CHANGES.read(spark, data_dir)
    runner = StreamRunner.once(spark, out_dir)
    min_id, max_id = changes.agg(F.min("id_cambio"), F.max("id_cambio")).first()
    id_bucket = width_bucket(
        "id_cambio", lit(min_id or 0), lit(max_id or 0) + 1.0, deliveries
    )
    replay = Replay(
        changes, coalesce(id_bucket, lit(1)), runner.replay_home("ultimo_cambio")
    )
    for _ in replay:
        corrections = track_corrections(replay.stream, runner).result()
    return corrections
