"""Erase the IDs of inactive customers while retaining all of their sales records."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    when,
)

from tillhouse.functions.clock import quarter_columns
from tillhouse.operators.frames import (
    NUM_SALTS,
    salted_lookup,
    run_concurrently,
    union_all,
    filter_not_null,
)
from tillhouse.plans.lakehouse.bronze import (
    BRONZE_TABLE_NAME,
    bronze_table,
    load_bronze,
)
from tillhouse.plans.lakehouse.gold import GOLD_TABLES
from tillhouse.plans.lakehouse.publishing import GoldLayer
from tillhouse.plans.lakehouse.silver import (
    SILVER_TABLE_NAME,
    clean_sales,
    load_silver,
    silver_table,
)
from tillhouse.registry import job
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.compaction import MAX_OPEN_WRITERS, unsorted_writes
from tillhouse.sources.datasets import ARCHIVE, RAW_EXPORT
from tillhouse.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

DEFAULT_CUTOFF_DATE = date(2024, 4, 1)

_CUSTOMER_COUNT_SPECS = [
    spec for spec in GOLD_TABLES if "id_cliente" in dict(spec.distinct_counts).values()
]


class _ErasureStats(NamedTuple):
    """Row and customer counts for a table before erasure."""

    rows: int = 0
    lapsed_rows: int = 0
    customers: int = 0
    lapsed_customers: int = 0


def customer_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the archive, bronze and silver tables, keyed by name."""
    return {
        ARCHIVE.name: warehouse.table(
            f"silver/{ARCHIVE.name}", partition_by=quarter_columns()
        ),
        BRONZE_TABLE_NAME: bronze_table(warehouse),
        SILVER_TABLE_NAME: silver_table(warehouse),
    }


def erase_inactive_customers(
    warehouse: Warehouse, cut_off: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Null out every ``id_cliente`` with no archive or silver sale on or after ``cut_off``, then republish gold.

    Returns each table's row count, updated row count, and customer counts before and after. Active customers
    are never modified, so a rerun identifies the same inactive customers and completes an interrupted erasure.

    Other table versions are deleted if they were written through this ``warehouse``. Versions from earlier
    runs may still contain erased IDs and are logged in a warning so their owner can delete them. Delta Lake
    tables need a ``VACUUM`` instead.
    """
    tables = customer_tables(warehouse)
    # The materialized customer ID lists are deleted when the scope exits.
    with scratch_scope():
        activity = materialize(
            _flag_inactive_customers(
                union_all(
                    _summarise_customer_activity(name, table, cut_off)
                    for name, table in tables.items()
                )
            )
        )
        table_stats = dict.fromkeys(tables, _ErasureStats()) | _collect_erasure_stats(
            activity
        )
        if affected_tables := [
            name for name in tables if table_stats[name].lapsed_rows
        ]:
            inactive_customers = filter_not_null(activity, "id_cliente").where(
                "caducado"
            )
            inactive_ids = materialize(
                inactive_customers.select("id_cliente", "caducado").distinct()
            )
            affected_partitions = inactive_customers.select(
                "tabla", explode("particiones").alias("particion")
            )
            partitions_by_table = dict(
                affected_partitions.groupBy("tabla")
                .agg(collect_set("particion"))
                .collect()
            )
            is_hot_key = _hot_key_condition(
                activity, max(stats.rows for stats in table_stats.values())
            )
            with unsorted_writes(warehouse.spark, MAX_OPEN_WRITERS):
                run_concurrently(
                    warehouse.spark,
                    lambda name: _erase_customer_ids(
                        tables[name],
                        inactive_ids,
                        partitions_by_table[name],
                        is_hot_key,
                        table_stats[name].lapsed_rows,
                    ),
                    affected_tables,
                )

    for name, table in tables.items():
        if remaining_versions := table.discard_own_versions():
            log.warning(
                "earlier runs left versions of %s that may hold erased ids: %s",
                name,
                ", ".join(remaining_versions),
            )
    GoldLayer(warehouse, _CUSTOMER_COUNT_SPECS).publish()
    return union_all(
        _build_erasure_report(warehouse.spark, name, stats)
        for name, stats in table_stats.items()
    )


def _summarise_customer_activity(name: str, table: Table, cut_off: date) -> DataFrame:
    """Aggregate activity by partition and ``id_cliente``, including null IDs.

    Bronze rows are unvalidated, so they never mark a customer as active.
    """
    is_recent = (
        lit(False) if name == BRONZE_TABLE_NAME else col("fecha_compra") >= cut_off
    )
    grouped = table.read().groupBy(
        "id_cliente", table.partition_of_row().alias("particion")
    )
    return grouped.agg(
        lit(name).alias("tabla"),
        F.count("*").alias("filas"),
        bool_or(is_recent).alias("activo"),
    )


def _flag_inactive_customers(activity: DataFrame) -> DataFrame:
    """Return row counts and partitions per table and ``id_cliente``, flagging IDs that are not active in any table."""
    flagged = activity.withColumn(
        "caducado", ~bool_or("activo").over(Window.partitionBy("id_cliente"))
    )
    return flagged.groupBy("id_cliente", "caducado", "tabla").agg(
        F.sum("filas").alias("filas"), collect_list("particion").alias("particiones")
    )


def _collect_erasure_stats(activity: DataFrame) -> dict[str, _ErasureStats]:
    is_inactive = col("id_cliente").isNotNull() & col("caducado")
    counts = activity.groupBy("tabla").agg(
        F.sum("filas"),
        F.sum(when(is_inactive, col("filas")).otherwise(0)),
        F.count("id_cliente"),
        count_if(is_inactive),
    )
    return {name: _ErasureStats(*values) for name, *values in counts.collect()}


def _hot_key_condition(activity: DataFrame, max_table_rows: int) -> Column:
    """Build a predicate matching null and skewed customer IDs.

    A skewed ID has more rows than ``1 / NUM_SALTS`` of the largest table, so each table has fewer than
    ``NUM_SALTS`` of them to collect.
    """
    skewed_customers = filter_not_null(activity, "id_cliente").where(
        col("filas") > max(max_table_rows // NUM_SALTS, NUM_SALTS)
    )
    hot_ids = sorted(
        {
            customer_id
            for (customer_id,) in skewed_customers.select("id_cliente").collect()
        }
    )
    return col("id_cliente").isNull() | col("id_cliente").isin(hot_ids)


def _erase_customer_ids(
    table: Table,
    inactive_ids: DataFrame,
    partitions: list[str],
    hot: Column,
    expected_count: int,
) -> None:
    """Null out inactive customer IDs, rewriting only the affected partitions if the table is partitioned.

    Updated rows are counted during the write so that an incomplete erasure is never reported as successful.
    """
    observation = Observation()

    def anonymise(df: DataFrame) -> DataFrame:
        flagged = salted_lookup(
            df, inactive_ids, "id_cliente", "id_transaccion", hot=hot
        )
        observed = flagged.observe(observation, F.count("caducado").alias("rows"))
        active_customer_id = when(col("caducado").isNull(), col("id_cliente"))
        return observed.withColumn("id_cliente", active_customer_id).select(*df.columns)

    if table.partition_columns:
        table.replace_partitions(anonymise(table.read(partitions)))
    else:
        table.replace(anonymise(table.read()))
    if (erased_count := observation.get["rows"]) != expected_count:
        raise RuntimeError(
            f"erased {erased_count} ids from {table.folder.path} instead of {expected_count}; run again"
        )


def _build_erasure_report(
    spark: SparkSession, name: str, census: _ErasureStats
) -> DataFrame:
    def long_literal(count: int) -> Column:
        return lit(count).cast("long")

    return spark.range(1, numPartitions=1).select(
        lit(name).alias("tabla"),
        long_literal(census.rows).alias("filas"),
        long_literal(census.lapsed_rows).alias("filas_cambiadas"),
        long_literal(census.customers).alias("clientes_antes"),
        long_literal(census.customers - census.lapsed_customers).alias("clientes"),
    )


def store_layers(
    archive: DataFrame, raw_sales: DataFrame, warehouse: Warehouse
) -> None:
    """Write the archive table and load the raw export through the bronze, silver and gold layers."""
    customer_tables(warehouse)[ARCHIVE.name].replace(archive)
    load_bronze(raw_sales, warehouse)
    load_silver(clean_sales(bronze_table(warehouse).read()), warehouse)
    GoldLayer(warehouse).publish()


@job
def lapsed_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = DEFAULT_CUTOFF_DATE,
) -> DataFrame:
    """Load the archive and all three layers, then erase the IDs of inactive customers."""
    warehouse = Warehouse(spark, out_dir)
    store_layers(
        ARCHIVE.read(spark, data_dir), RAW_EXPORT.read(spark, data_dir), warehouse
    )
    return erase_inactive_customers(warehouse, cut_off)
