"""Small-file compaction for the sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, lit, pmod, trunc

from tillhouse.functions.clock import quarter_columns
from tillhouse.functions.money import from_cents, line_cents
from tillhouse.plans.corrections.stored_sales import store_sales
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.compaction import (
    TARGET_FILE_BYTES,
    compact_partitions,
    files_by_partition,
)
from tillhouse.sources.datasets import ARCHIVE
from tillhouse.sources.tables import Warehouse

_DAYS_IN_A_QUARTER = 92


def repartition_as_daily_loads(sales: DataFrame) -> DataFrame:
    """Repartition sales by day of quarter so that each day is written to separate files, simulating daily loads."""
    partitions_per_day = max(
        int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 200, 1
    )
    day_of_quarter = datediff("fecha_compra", trunc("fecha_compra", "quarter"))
    partition_id = day_of_quarter * partitions_per_day + pmod(
        F.hash("id_transaccion"), lit(partitions_per_day)
    )
    return sales.repartitionById(_DAYS_IN_A_QUARTER * partitions_per_day, partition_id)


@job
def sales_table_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write the archive as daily files, compact them, and report sales and file counts per quarter."""
    table = store_sales(
        repartition_as_daily_loads(ARCHIVE.read(spark, data_dir)),
        Warehouse(spark, out_dir),
    )
    file_stats_before = materialize(
        files_by_partition(table).toDF("particion", "archivos_antes", "bytes_antes")
    )
    compact_partitions(table, target_bytes)
    return (
        table.read()
        .withColumns({"particion": table.partition_of_row(), **quarter_columns()})
        .groupBy("particion", "anio", "trimestre")
        .agg(
            count("*").alias("transacciones"),
            count_distinct("fecha_compra").alias("dias"),
            from_cents(F.sum(line_cents())).alias("ingresos_gtq"),
        )
        .join(file_stats_before, "particion")
        .join(files_by_partition(table), "particion")
        .drop("particion", "bytes")
    )
