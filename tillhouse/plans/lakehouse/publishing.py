"""Publish the gold tables and their CSV exports from the silver table, and verify the output."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.money import AmountTotal
from tillhouse.operators.frames import run_concurrently, union_all
from tillhouse.operators.ranking import top_n_overall
from tillhouse.plans.lakehouse import gold
from tillhouse.plans.lakehouse.gold import GOLD_TABLES, GoldTableSpec
from tillhouse.plans.lakehouse.silver import silver_table, build_silver_warehouse
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.csv_files import read_report, write_report
from tillhouse.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


class GoldLayer:
    """Publishes and reads the gold tables of a warehouse."""

    def __init__(
        self, warehouse: Warehouse, specs: Sequence[GoldTableSpec] = GOLD_TABLES
    ) -> None:
        self.warehouse = warehouse
        self.specs = specs

    def table(self, spec: GoldTableSpec) -> Table:
        return self.warehouse.table(f"gold/{spec.name}")

    def csv_folder(self, spec: GoldTableSpec) -> str:
        return (self.warehouse.root / "exports" / spec.name).path

    def read(self, spec: GoldTableSpec) -> DataFrame:
        """Read and sort a gold table, since storage does not preserve row order.

        Gold tables are small enough to sort in a single partition.
        """
        return self.table(spec).read().coalesce(1).sortWithinPartitions(*spec.order())

    def publish(self) -> None:
        """Overwrite every table and its CSV export.

        Purely additive tables are rolled up from a shared pre-aggregation of silver. Distinct counts cannot be
        rolled up, so tables that use them scan silver separately, reading only the columns they need.
        """
        facts = summary = gold.build_sale_facts(silver_table(self.warehouse).read())
        additive_specs = [spec for spec in self.specs if not spec.distinct_counts]
        if len(additive_specs) > 1:
            dimensions = sorted({key for spec in additive_specs for key in spec.keys})
            summary = materialize(gold.summarise_facts(facts, dimensions))
        run_concurrently(
            self.warehouse.spark,
            lambda spec: self._publish(
                spec, summary if spec in additive_specs else facts
            ),
            self.specs,
        )

    def _publish(self, spec: GoldTableSpec, facts: DataFrame) -> None:
        table = self.table(spec)
        row_count = table.replace(spec.from_facts(facts))
        gold_df = self.read(spec)
        formatted_columns = {
            name: _format_plain_decimal(col(name))
            for name, dtype in gold_df.dtypes
            if dtype == "double"
        }
        write_report(gold_df.withColumns(formatted_columns), self.csv_folder(spec))
        log.info(
            "published %d rows to %s and %s",
            row_count,
            table.folder.path,
            self.csv_folder(spec),
        )

    def show(self, num_rows: int = PREVIEW_ROWS) -> None:
        """Print each table's title, path and first ``num_rows`` rows without truncation."""
        for spec in self.specs:
            print(f"{spec.title} ({self.table(spec).location()})")
            self.read(spec).show(num_rows, truncate=False)

    def preview(self, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return the rank, keys and revenue of the first ``num_rows`` rows of each table."""
        return union_all(self._preview(spec, num_rows) for spec in self.specs)

    def _preview(self, spec: GoldTableSpec, num_rows: int) -> DataFrame:
        key, subkey, *_ = [*map(col, spec.keys), lit(None), lit(None)]
        return top_n_overall(
            self.table(spec).read(), spec.order(), num_rows, "puesto"
        ).select(
            lit(spec.name).alias("tabla"),
            "puesto",
            key.cast("string").alias("clave"),
            subkey.cast("string").alias("subclave"),
            col(spec.revenue_column).alias("ingresos_gtq"),
        )

    def control_totals(self) -> DataFrame:
        """Return the row count and total revenue of each table."""
        return union_all(
            control_total(spec.name, self.table(spec).read(), spec.revenue_column)
            for spec in self.specs
        )

    def csv_row_counts(self) -> DataFrame:
        """Return the number of data rows in each CSV export."""
        return union_all(
            read_report(
                self.warehouse.spark,
                self.csv_folder(spec),
                self.table(spec).read().schema,
            ).agg(lit(spec.name).alias("tabla"), count("*").alias("filas_csv"))
            for spec in self.specs
        )


def _format_plain_decimal(amount: Column) -> Column:
    """Format an amount as a plain decimal for spreadsheets, e.g. 12500000.50 instead of 1.25000005E7.

    Values with more than 36 integer digits fall back to scientific notation.
    """
    return coalesce(
        amount.try_cast("decimal(38,2)").cast("string"), amount.cast("string")
    )


def control_total(
    table_name: str, df: DataFrame, revenue_column: str | None
) -> DataFrame:
    """Return one row with a table's row count and total revenue, for reconciliation across layers."""
    revenue = (
        AmountTotal.of(revenue_column).amount()
        if revenue_column
        else lit(None).cast("double")
    )
    return df.agg(
        lit(table_name).alias("tabla"),
        count("*").alias("filas"),
        revenue.alias("ingresos_gtq"),
    )


def _build_gold_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None, *specs: GoldTableSpec
) -> GoldLayer:
    layer = GoldLayer(build_silver_warehouse(spark, data_dir, out_dir), specs)
    layer.publish()
    return layer


@job
def gold_global_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish business-wide totals, means and distinct counts."""
    return _build_gold_layer(spark, data_dir, out_dir, gold.GLOBAL_KPIS).read(
        gold.GLOBAL_KPIS
    )


@job
def gold_by_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish transactions, units, revenue and mean ticket size for each category."""
    return _build_gold_layer(spark, data_dir, out_dir, gold.BY_CATEGORY).read(
        gold.BY_CATEGORY
    )


@job
def gold_by_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish transactions, revenue and distinct customers for each country."""
    return _build_gold_layer(spark, data_dir, out_dir, gold.BY_COUNTRY).read(
        gold.BY_COUNTRY
    )


@job
def gold_by_quarter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish transactions and revenue for each calendar quarter."""
    return _build_gold_layer(spark, data_dir, out_dir, gold.BY_QUARTER).read(
        gold.BY_QUARTER
    )


@job
def gold_top_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top ten product-category pairs by revenue."""
    return _build_gold_layer(spark, data_dir, out_dir, gold.TOP_PRODUCTS).read(
        gold.TOP_PRODUCTS
    )


@job
def gold_by_channel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish transactions, revenue and mean units for each sales channel."""
    return _build_gold_layer(spark, data_dir, out_dir, gold.BY_CHANNEL).read(
        gold.BY_CHANNEL
    )


@job
def gold_publish_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all six gold tables and their CSV exports, print the global KPIs and return control totals."""
    layer = _build_gold_layer(spark, data_dir, out_dir, *GOLD_TABLES)
    GoldLayer(layer.warehouse, [gold.GLOBAL_KPIS]).show()
    totals = layer.control_totals().join(layer.csv_row_counts(), "tabla")
    return totals.select("tabla", "filas", "filas_csv", "ingresos_gtq")


@job
def gold_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the gold tables, then print and return the first twenty rows of each for manual inspection."""
    layer = _build_gold_layer(spark, data_dir, out_dir, *GOLD_TABLES)
    layer.show()
    return layer.preview()
