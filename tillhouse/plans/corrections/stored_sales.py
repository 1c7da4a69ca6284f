"""Upserts and reprocessing for the quarter-partitioned sales table. Only affected partitions are rewritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from tillhouse.functions.clock import quarter_columns
from tillhouse.functions.money import from_cents, line_cents
from tillhouse.plans.corrections.changes import (
    CHANGE_ORDER,
    latest_changes_table,
    filter_invalid_changes,
    get_latest_changes,
)
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE, CATALOGUE, CHANGES
from tillhouse.sources.keyed import MergeOnReadTable
from tillhouse.sources.tables import Table, Warehouse


def store_sales(sales: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the sales table, partitioned by calendar year and quarter, and clear its merge state."""
    table = warehouse.table("silver/ventas", partition_by=quarter_columns())
    table.replace(sales)
    _merge_state_table(table).clear()
    return table


def _merge_state_table(table: Table) -> MergeOnReadTable:
    """Return the table tracking when each sale was last changed or voided, stored in a hidden subdirectory."""
    return latest_changes_table(
        Warehouse(table.spark, table.folder.path, table.file_format), "_cambios"
    )


def merge_changes(table: Table, changes: DataFrame) -> None:
    """Apply each sale's latest valid change as a delete, update or insert. The merge is idempotent.

    Columns present only in the changes, such as the reason, are added to the table. Changes older than one
    already merged are ignored, so a late-arriving change cannot restore a voided sale.
    """
    latest_changes = materialize(get_latest_changes(changes))
    change_version = struct(*CHANGE_ORDER)
    merge_state = _merge_state_table(table).create_if_missing(
        latest_changes.select("id_transaccion", *CHANGE_ORDER)
    )
    merged_versions = merge_state.matching(latest_changes, ["id_transaccion"]).select(
        "id_transaccion", change_version.alias("fundido")
    )
    is_stale = (change_version < col("fundido")).eqNullSafe(True)
    changes_to_apply = materialize(
        latest_changes.join(merged_versions, "id_transaccion", "left")
        .where(~is_stale)
        .drop("fundido")
    )
    merge_state.upsert(changes_to_apply.select("id_transaccion", *CHANGE_ORDER))

    upserts = changes_to_apply.where(~col("anulada")).drop("anulada", *CHANGE_ORDER)
    matched_sales = table.read().join(changes_to_apply, "id_transaccion", "left_semi")
    affected_partitions = table.partitions_of(
        matched_sales.unionByName(upserts, allowMissingColumns=True)
    )
    unchanged_sales = table.read(affected_partitions).join(
        changes_to_apply, "id_transaccion", "left_anti"
    )
    table.replace_partitions(
        unchanged_sales.unionByName(upserts, allowMissingColumns=True),
        affected_partitions,
    )


@job
def sales_upsert_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archive, merge in corrections, voids and missing sales, and quarantine invalid changes."""
    warehouse = Warehouse(spark, out_dir)
    changes = CHANGES.read(spark, data_dir)
    table = store_sales(ARCHIVE.read(spark, data_dir), warehouse)
    warehouse.table("quarantine/cambios").replace(filter_invalid_changes(changes))
    merge_changes(table, changes)
    return table.read()


def recategorise_quarter(
    table: Table, catalogue: DataFrame, year: int, quarter: int
) -> None:
    """Update one quarter's categories for products found in the catalogue. No other partition is read."""
    category_lookup = catalogue.select(
        "producto", col("categoria").alias("categoria_listada")
    )
    table.replace_partitions(
        table.read([f"anio={year}/trimestre={quarter}"])
        .join(category_lookup, "producto", "left")
        .withColumn("categoria", coalesce("categoria_listada", "categoria"))
        .drop("categoria_listada")
    )


@job
def silver_reprocess_quarter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarter: tuple[int, int] | None = None,
) -> DataFrame:
    """Load the archive, recategorise one ``(year, quarter)`` (the latest by default), and return totals."""
    sales = ARCHIVE.read(spark, data_dir)
    table = store_sales(sales, Warehouse(spark, out_dir))
    latest_quarter = sales.agg(F.max("fecha_compra").alias("fecha_compra")).select(
        *quarter_columns().values()
    )
    year, quarter_number = quarter or latest_quarter.first()
    if year is not None:
        recategorise_quarter(
            table, CATALOGUE.read(spark, data_dir), year, quarter_number
        )
    return (
        table.read()
        .withColumns(quarter_columns())
        .groupBy("anio", "trimestre", "categoria")
        .agg(
            count("*").alias("transacciones"),
            from_cents(F.sum(line_cents())).alias("ingresos_gtq"),
        )
        .withColumn(
            "reprocesado", (col("anio") == year) & (col("trimestre") == quarter_number)
        )
    )
