"""Validation and deduplication of change records. A change replaces or voids a whole sale; the latest wins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from tillhouse.functions.money import from_cents, line_cents
from tillhouse.operators.ranking import keep_first
from tillhouse.sources.keyed import MergeOnReadTable
from tillhouse.sources.tables import Warehouse, partition_by_id_range

CHANGE_ORDER = ("cambio_ts", "id_cambio")


def _is_valid_change() -> Column:
    has_valid_values = (
        col("fecha_compra").isNotNull()
        & (col("unidades") > 0)
        & (col("precio_unitario_gtq") > 0)
    )
    return col("id_transaccion").isNotNull() & (col("anulada") | has_valid_values)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a transaction ID that either void the sale or have a date and positive units and price."""
    return changes.where(_is_valid_change())


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return changes that fail validation, including those for which the check evaluates to null."""
    return changes.where(~_is_valid_change().eqNullSafe(True))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each sale, regardless of arrival order or duplicate delivery."""
    return keep_first(
        filter_valid_changes(changes),
        ["id_transaccion"],
        [desc(name) for name in CHANGE_ORDER],
    )


def latest_changes_table(warehouse: Warehouse, name: str) -> MergeOnReadTable:
    """Return a merge-on-read table that keeps the latest change for each sale, regardless of upsert order."""
    return MergeOnReadTable(
        warehouse,
        name,
        ["id_transaccion"],
        partition_by_id_range("id_transaccion"),
        CHANGE_ORDER,
    )


def corrected_value_columns() -> list[Column]:
    """Return expressions for a sale's date and total after a change. Both are null for a voided sale."""
    not_voided = ~col("anulada")
    return [
        when(not_voided, col("fecha_compra")).alias("fecha_compra"),
        when(not_voided, from_cents(line_cents())).alias("total_gtq"),
    ]
