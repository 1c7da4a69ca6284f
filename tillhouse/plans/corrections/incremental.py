"""Incremental refresh of the quarterly category summary from sales corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tillhouse.functions.clock import quarter_columns
from tillhouse.functions.money import from_cents, line_cents
from tillhouse.plans.corrections.changes import (
    CHANGE_ORDER,
    latest_changes_table,
    get_latest_changes,
)
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE, CHANGES
from tillhouse.sources.tables import Warehouse

_GROUP_KEYS = ("anio", "trimestre", "categoria")


def _ledger_entry(sign: int) -> Column:
    """Return a struct with the group keys and measure deltas for adding (1) or removing (-1) a sale."""
    return struct(
        *(column.alias(name) for name, column in quarter_columns().items()),
        "categoria",
        lit(sign).alias("ventas"),
        (line_cents() * sign).alias("centavos"),
    )


def _reset_to_archived_totals(totals: DataFrame) -> DataFrame:
    """Reset each group's current totals to its archived totals."""
    return totals.withColumns(
        {"ventas": col("ventas_antes"), "centavos": col("centavos_antes")}
    )


class QuarterlySummary:
    """Sales count and revenue by quarter and category, before and after corrections.

    For each corrected sale, a ledger stores one entry that reverses the archived sale and one that adds its
    latest version. Corrected totals are the archived totals plus the ledger. They are recomputed rather than
    incremented, so a refresh is idempotent and can be retried after an interruption without double counting.
    """

    def __init__(self, archive: DataFrame, warehouse: Warehouse) -> None:
        self.archive = archive
        self.table = warehouse.table("gold/resumen_trimestral")
        self.ledger = latest_changes_table(warehouse, "gold/resumen_trimestral_ajustes")

    def build(self) -> None:
        """Rebuild the summary from the archive and clear the ledger. Only this method aggregates the archive."""
        totals = (
            self.archive.withColumns(quarter_columns())
            .groupBy(*_GROUP_KEYS)
            .agg(
                count("*").alias("ventas_antes"),
                F.sum(line_cents()).alias("centavos_antes"),
            )
        )
        self.ledger.clear()
        self.table.replace(_reset_to_archived_totals(totals))

    def refresh(self, changes: DataFrame) -> None:
        """Apply a batch of changes. Only the changed sales are looked up in the archive."""
        latest_changes = materialize(
            get_latest_changes(changes).select(
                "id_transaccion",
                *CHANGE_ORDER,
                when(~col("anulada"), _ledger_entry(1)).alias("alta"),
            )
        )
        reversals = self.archive.join(
            latest_changes, "id_transaccion", "left_semi"
        ).select("id_transaccion", _ledger_entry(-1).alias("baja"))
        self.ledger.upsert(latest_changes.join(reversals, "id_transaccion", "left"))

        ledger_entries = (
            self.ledger.read()
            .select(inline(array("baja", "alta")))
            .where(col("ventas").isNotNull())
        )
        baseline = _reset_to_archived_totals(self.table.read())
        measure_columns = [name for name in baseline.columns if name not in _GROUP_KEYS]
        self.table.replace(
            baseline.unionByName(ledger_entries, allowMissingColumns=True)
            .groupBy(*_GROUP_KEYS)
            .agg(
                *(coalesce(F.sum(name), lit(0)).alias(name) for name in measure_columns)
            )
            .where((col("ventas_antes") > 0) | (col("ventas") > 0))
        )

    def read(self) -> DataFrame:
        """Return each group's sales count and revenue before and after corrections."""
        return self.table.read().select(
            *_GROUP_KEYS,
            col("ventas_antes").alias("transacciones_antes"),
            from_cents("centavos_antes").alias("ingresos_antes_gtq"),
            col("ventas").alias("transacciones"),
            from_cents("centavos").alias("ingresos_gtq"),
        )


@job
def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored quarterly category summary from corrections, building it on the first run."""
    summary = QuarterlySummary(ARCHIVE.read(spark, data_dir), Warehouse(spark, out_dir))
    if not summary.table.exists():
        summary.build()
    summary.refresh(CHANGES.read(spark, data_dir))
    return summary.read()
