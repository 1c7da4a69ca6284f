"""End-to-end batch pipeline in one Spark session. Each stage reads the previous stage's stored output."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_all
from tillhouse.plans.lakehouse.bronze import (
    BRONZE_TABLE_NAME,
    bronze_table,
    load_bronze,
    read_deliveries,
)
from tillhouse.plans.lakehouse.gold import GOLD_TABLES, GoldTableSpec
from tillhouse.plans.lakehouse.publishing import GoldLayer, control_total
from tillhouse.plans.lakehouse.silver import (
    SILVER_TABLE_NAME,
    clean_sales,
    load_silver,
    silver_table,
)
from tillhouse.registry import job
from tillhouse.scratch import scratch_scope
from tillhouse.sources.datasets import CSV_DELIVERIES
from tillhouse.sources.tables import Warehouse

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "report")


class StageFailedError(RuntimeError):
    """Raised when a pipeline stage fails and the downstream stages are skipped."""

    def __init__(self, stage: str, skipped: Sequence[str]) -> None:
        super().__init__(
            f"stage {stage} failed; skipped: {', '.join(skipped) or 'nothing'}"
        )
        self.stage = stage
        self.skipped = tuple(skipped)


@dataclass(frozen=True)
class LakehousePipeline:
    """Pipeline that ingests CSV files from ``source`` and publishes tables to ``warehouse``.

    The reader (``read``), cleaning rules (``clean``) and table specs (``gold_tables``) are configurable.
    """

    source: str
    warehouse: Warehouse
    read: Callable[[SparkSession, str], DataFrame] = read_deliveries
    clean: Callable[[DataFrame], DataFrame] = clean_sales
    gold_tables: Sequence[GoldTableSpec] = GOLD_TABLES

    def run(self, stages: Sequence[str] = STAGES) -> None:
        """Run stages in order, raising ``StageFailedError`` on the first failure.

        A table is replaced only when its write succeeds, so rerunning the pipeline recovers from a failure.
        """
        gold = GoldLayer(self.warehouse, self.gold_tables)
        actions = {
            "bronze": self._ingest,
            "silver": self._refine,
            "gold": gold.publish,
            "report": gold.show,
        }
        for index, (stage, action) in enumerate(
            [(stage, actions[stage]) for stage in stages]
        ):
            log.info("starting stage %s", stage)
            try:
                with scratch_scope():
                    action()
            except Exception as error:
                failure = StageFailedError(stage, stages[index + 1 :])
                log.error("%s", failure)
                raise failure from error

    def control_totals(self) -> DataFrame:
        """Return each table's row count and revenue. Revenue should match in all but bronze and top products."""
        return union_all(
            [
                control_total(
                    BRONZE_TABLE_NAME, bronze_table(self.warehouse).read(), None
                ),
                control_total(
                    SILVER_TABLE_NAME, silver_table(self.warehouse).read(), "total_gtq"
                ),
                GoldLayer(self.warehouse, self.gold_tables).control_totals(),
            ]
        )

    def _ingest(self) -> None:
        load_bronze(self.read(self.warehouse.spark, self.source), self.warehouse)

    def _refine(self) -> None:
        load_silver(self.clean(bronze_table(self.warehouse).read()), self.warehouse)


@job
def lakehouse_full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the delivered CSV files and return control totals for all eight tables."""
    pipeline = LakehousePipeline(
        CSV_DELIVERIES.path(data_dir), Warehouse(spark, out_dir)
    )
    pipeline.run()
    return pipeline.control_totals()
