"""Per-partition small-file compaction that leaves the table's data unchanged."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

# Limit for ``unsorted_writes`` on tables partitioned by quarter, since each open file holds write buffers.
MAX_OPEN_WRITERS = 32

_MAX_OPEN_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def files_by_partition(table: Table) -> DataFrame:
    """Return the name, data file count and total bytes of each partition, using only the file listing."""
    files_df = table.spark.read.format("binaryFile").load(table.location())
    partition_name = regexp_extract("path", r".*/v[0-9]{9}/(.*)/", 1).alias("particion")
    return files_df.groupBy(partition_name).agg(
        count("*").alias("archivos"), F.sum("length").alias("bytes")
    )


def compact_partitions(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions that have more files than their size requires, and return the bytes freed.

    Rows are first staged and verified against the table by checksum. The partitions are then overwritten by a
    job that commits its files only after all tasks succeed. Other partitions are not touched.
    """
    if not table.partition_columns or table.file_format == "delta":
        raise ValueError(
            f"{table.folder.path} is not a partitioned table of plain files; use Table.compact"
        )
    stats = (
        files_by_partition(table)
        .withColumn("debidos", ceil(col("bytes") / target_bytes))
        .collect()
    )
    target_file_counts = {
        row.particion: row.debidos for row in stats if row.archivos > row.debidos
    }
    if not target_file_counts:
        return 0

    with scratch_scope():
        original_df = table.read(list(target_file_counts))
        staged_df = materialize(original_df)
        if _checksum(staged_df) != _checksum(original_df):
            raise OSError(
                f"the copy of {table.folder.path} differs from it; nothing was replaced"
            )
        with unsorted_writes(table.spark):
            table.replace_partitions(
                _repartition_by_output_file(table, staged_df, target_file_counts)
            )
    bytes_freed = (
        sum(row.bytes for row in stats)
        - files_by_partition(table).agg(F.sum("bytes")).first()[0]
    )
    log.info(
        "compacted %d partitions of %s and freed %d bytes",
        len(target_file_counts),
        table.folder.path,
        bytes_freed,
    )
    return bytes_freed


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int = 1) -> Iterator[None]:
    """Within the block, let each task write to up to ``partitions`` table partitions without sorting.

    By default Spark first sorts a task's rows by partition, which buffers them all in memory, uncompressed.
    With concurrent writers it falls back to sorting on reaching the limit, so the limit is ``partitions + 1``.
    """
    previous_limit = spark.conf.get(_MAX_OPEN_WRITERS_CONF)
    if int(previous_limit) > partitions:
        yield
        return
    spark.conf.set(_MAX_OPEN_WRITERS_CONF, partitions + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_OPEN_WRITERS_CONF, previous_limit)


def _checksum(rows: DataFrame) -> tuple:
    row_hash = xxhash64(to_json(struct("*")))
    return tuple(rows.agg(count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first())


def _repartition_by_output_file(
    table: Table, rows: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    task_offset, num_files = (
        map_from_arrays(lit(list(file_counts)), lit(values))[table.partition_of_row()]
        for values in (task_offsets, list(file_counts.values()))
    )
    return rows.repartitionById(
        num_tasks, (task_offset + pmod(xxhash64(*rows.columns), num_files)).cast("int")
    )
