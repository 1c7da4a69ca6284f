"""Run vectorized Python functions on the executors, a few megabytes of text at a time."""

import contextvars
import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.scratch import scratch_folder

SLICE_BYTES = 3 << 20
SLICE_ROWS = 1 << 13

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_distribution_lock = threading.Lock()
_distributed_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the Python workers and cap Arrow batches at one slice, unless already configured.

    With Spark's 64 MB default, several copies of each batch would be held outside the executor's heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        # Leave headroom, because a batch includes the row that pushes it over the limit.
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES * 7 // 8)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path, once per application."""
    sc = spark.sparkContext
    package_dir = Path(tillhouse.__file__).parent
    with _distribution_lock:
        # A package imported from an archive has already been distributed by spark-submit.
        if sc.applicationId in _distributed_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        # Executors that join later fetch the archive too, so it must outlive any enclosing scratch scope.
        target = (
            contextvars.Context().run(scratch_folder, spark)
            / f"tillhouse-{uuid.uuid4().hex}.zip"
        )
        stream = target.file_system.create(target.hadoop_path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(target.file_system.makeQualified(target.hadoop_path).toString())
        _distributed_app_ids.add(sc.applicationId)


def split_batch(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``limit`` bytes of binary and list values. An oversized row gets its own slice."""
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
    end_offsets, start = np.cumsum(row_sizes), 0
    while start < len(batch):
        max_rows = (
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - row_sizes[start] + limit, "right"
                )
            )
            - start
        )
        num_rows = min(max(max_rows, 1), SLICE_ROWS)
        yield batch.slice(start, num_rows)
        start += num_rows


def _iter_task_slices(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[list[pa.Array]]:
    """Yield the columns of each slice of a task's input."""
    for batch in batches:
        yield from (batch_slice.columns for batch_slice in split_batch(batch, limit))
    # Workers are reused across tasks, and memory retained by Arrow's pool is unavailable to NumPy.
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    transform_fn: Callable[..., Iterable[pa.RecordBatch]],
    schema: StructType | str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform_fn`` to the columns of each slice and return the batches it yields as a DataFrame."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _iter_task_slices(batches, limit):
            yield from transform_fn(*columns)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform_partition, schema)


def with_computed_columns(
    df: DataFrame,
    compute_fn: Callable[..., tuple],
    schema: str,
    *inputs: Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema``. ``compute_fn`` returns one array per column for each input slice.

    Only ``inputs`` are serialized to Python, and only once, even if the results are filtered downstream.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def compute_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in _iter_task_slices(
            map(pa.RecordBatch.from_struct_array, batches), limit
        ):
            results = zip(compute_fn(*columns), arrow_fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    prepare_workers(df.sparkSession)
    temp_column = f"_results_{uuid.uuid4().hex}"
    # Catalyst inlines a UDF into every filter on its result. Wrapping it in a generator (explode) prevents this.
    result_df = df.withColumn(
        temp_column,
        explode(array(arrow_udf(compute_partition, result_type)(struct(*inputs)))),
    )
    return result_df.withColumns(
        {name: col(temp_column)[name] for name in result_type.names}
    ).drop(temp_column)


def filter_slices(
    df: DataFrame,
    predicate: Callable[..., np.ndarray],
    *inputs: Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Filter rows by applying a vectorized ``predicate`` to each slice of ``inputs``. The schema is unchanged."""
    mask_column = f"_kept_{uuid.uuid4().hex}"
    flagged_df = with_computed_columns(
        df,
        lambda *columns: (predicate(*columns),),
        f"{mask_column} boolean",
        *inputs,
        limit=limit,
    )
    return flagged_df.where(mask_column).drop(mask_column)


def sum_counts(
    df: DataFrame,
    count_fn: Callable[..., np.ndarray],
    num_counters: int,
    limit: int = SLICE_BYTES,
) -> np.ndarray:
    """Sum the counters that ``count_fn`` returns for each slice, pre-aggregating within each task."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_counters, np.int64)
        for columns in _iter_task_slices(batches, limit):
            totals += count_fn(*columns)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"counter": nonzero_indices, "total": totals[nonzero_indices]}
        )

    prepare_workers(df.sparkSession)
    partial_totals_df = df.mapInArrow(aggregate_partition, "counter long, total long")
    totals_table = (
        partial_totals_df.groupBy("counter")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    counters = np.zeros(num_counters, np.int64)
    counters[totals_table["counter"].to_numpy()] = totals_table["total"].to_numpy()
    return counters


def to_utf8_bytes(column: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, the format used to pass text to the Python workers."""
    return (
        (col(column) if isinstance(column, str) else column)
        .cast("string")
        .cast("binary")
    )
