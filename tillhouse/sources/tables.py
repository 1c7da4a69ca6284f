"""Versioned tables and the warehouse directory that contains them."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType, TimestampType

from tillhouse.folders import Folder
from tillhouse.functions.clock import utc_date
from tillhouse.operators.frames import (
    cached,
    empty_dataframe,
    null_safe_join,
    run_concurrently,
)
from tillhouse.scratch import scratch_folder

# Either table column names, or named expressions that are computed on write and hidden on read.
# Partition values are non-null integers or dates.
Partitioning = Sequence[str] | Mapping[str, Column]

_VERSION_DIR_PATTERN = re.compile(r"v[0-9]{9}")
_SCHEMA_FILE_NAME = "_schema.json"
_MAX_RANGES = 32


def partition_by_day(timestamp_col: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return {"dia": utc_date(timestamp_col)}


def since_filter(timestamp_col: str, epoch_micros: int) -> Column:
    """Build a pruning predicate for rows at or after ``epoch_micros`` in a table using ``partition_by_day``."""
    start_ts = timestamp_micros(lit(epoch_micros))
    return (col("dia") >= utc_date(start_ts)) & (col(timestamp_col) >= start_ts)


def partition_by_id_range(
    key: str, ids_per_range: int = 1 << 24, num_partitions: int = 4096
) -> Partitioning:
    """Partition by id range modulo ``num_partitions``, so a batch of recent ids touches few partitions."""
    return {
        "tramo": pmod(
            call_function("div", col(key), lit(ids_per_range)), lit(num_partitions)
        )
    }


def single_partition() -> Partitioning:
    """Use a single partition, for a small table that is refreshed with ``Table.rewrite``."""
    return {"parte": lit(0)}


def build_pruning_filter(
    df: DataFrame, key: str, partition_by: Mapping[str, Column]
) -> Column:
    """Build a predicate that prunes partitions and files that cannot contain the key values in ``df``.

    The key must be a non-null id or timestamp that determines the only partition column. Min/max bounds are
    computed per partition, so a late-arriving row does not widen the scan to the table's full history.
    """
    ((partition_col, partition_expr),) = partition_by.items()
    is_timestamp = df.schema[key].dataType == TimestampType()
    numeric_key, to_key_type = (
        (unix_micros(key), timestamp_micros) if is_timestamp else (col(key), lit)
    )
    bounds = (
        df.groupBy(partition_expr).agg(F.min(numeric_key), F.max(numeric_key)).collect()
    )
    ranges = sorted((low, high) for _, low, high in bounds)
    if len(ranges) > _MAX_RANGES:
        ranges = [(ranges[0][0], max(high for _, high in ranges))]
    range_filters = (
        col(key).between(to_key_type(lit(low)), to_key_type(lit(high)))
        for low, high in ranges
    )
    return col(partition_col).isin([row[0] for row in bounds]) & reduce(
        operator.or_, range_filters, lit(False)
    )


class Table:
    """A versioned table stored as Parquet or any other file format that Spark can write.

    Spark's overwrite mode clears the directory before writing, so a failed job would lose the table. Instead,
    ``replace`` writes a new version directory and commits it by writing the schema file last; readers use the
    latest committed version. Older versions are left for a retention policy: see ``superseded``.
    Concurrent writers are not supported. ``written_versions`` tracks the version paths written by this run.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: Partitioning = (),
        file_format: str = "parquet",
        written_versions: set[str] | None = None,
    ) -> None:
        self.folder = folder
        self.spark = folder.spark
        self.file_format = file_format
        self.partition_columns = list(partition_by)
        self._derived = dict(partition_by) if isinstance(partition_by, Mapping) else {}
        self._made = set() if written_versions is None else written_versions

    def exists(self) -> bool:
        return self._newest() is not None

    def never_filled(self) -> bool:
        """Return whether the table is missing or was created but never written to, without scanning data."""
        latest = self._newest()
        return latest is None or not latest[0].holds_data()

    def location(self) -> str:
        """Return the current version's directory, for tools that read the files directly."""
        return self._current()[0].path

    def superseded(self) -> list[str]:
        """Return the paths of older versions, including failed writes. Delete them only once no reader uses them."""
        current_path = self.location()
        return [
            version.path for version in self._versions() if version.path < current_path
        ]

    def discard_own_versions(self) -> list[str]:
        """Delete superseded versions written by this run and return the remaining non-current version paths."""
        current_path = self.location()
        for version in self._versions():
            if version.path in self._made and version.path != current_path:
                version.file_system.delete(version.hadoop_path, True)
        return [
            version.path for version in self._versions() if version.path != current_path
        ]

    def read(
        self, partitions: Sequence[str] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read all rows, or only ``partitions`` (see ``partitions_of``). ``where`` may reference hidden columns."""
        version, schema = self._current()
        df = self._scan(version, schema)
        if where is not None:
            df = df.where(where)
        if partitions is not None:
            df = df.where(self._partition_name().isin(list(partitions)))
        return df.select(
            *(f"`{name}`" for name in schema.names if name not in self._derived)
        )

    def partition_of_row(self) -> Column:
        """Return an expression for each row's partition name, such as ``anio=2024/trimestre=1``."""
        return self._partition_name(self._derived)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition names for the rows in ``df``."""
        partitions_df = df.select(self.partition_of_row()).distinct()
        return sorted(name for (name,) in partitions_df.collect())

    def create_if_missing(self, columns: DataFrame | str) -> Table:
        """Create an empty table if none exists, from a batch or streaming DataFrame's schema or a DDL string."""
        if not self.exists():
            self._create(
                empty_dataframe(
                    self.spark, columns if isinstance(columns, str) else columns.schema
                )
            )
        return self

    def replace(self, df: DataFrame) -> int:
        """Atomically overwrite the table and return the row count observed during the write."""
        version = self._next_version()
        observation = Observation()
        self._write_version(df.observe(observation, count("*").alias("rows")), version)
        return observation.get["rows"]

    def compact(self) -> None:
        """Compact the small files written by a stream into a new version. Stop the stream first."""
        if (self._current()[0] / "_spark_metadata").exists():
            raise ValueError(
                f"{self.folder.path} belongs to a streaming file sink, whose log lists its files"
            )
        self.replace(
            self.read()
            .withColumns(self._derived)
            .hint("rebalance", *self.partition_columns)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows with schema evolution: new columns are added to the table and are null in existing rows."""
        self._writer(df).mode("append").save(self._widen(df).path)

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[str] = ()
    ) -> list[str]:
        """Overwrite the partitions present in ``df`` and return their names; truncate any others in ``partitions``.

        Files are committed only after every task succeeds, so ``df`` may be derived from this table.
        """
        version = self._widen(df)
        observation = Observation()
        partition_names = collect_set(self._partition_name()).alias("partitions")
        observed_df = df.withColumns(self._derived).observe(
            observation, partition_names
        )
        self._writer(observed_df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(version.path)
        written = set(observation.get["partitions"])
        run_concurrently(
            self.spark,
            partial(self._empty_partition, version),
            sorted(set(partitions) - written),
        )
        return sorted(written)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite a ``single_partition`` table in place to avoid creating a new version on every trigger."""
        self.replace_partitions(df, ["parte=0"])

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows with new keys. ``df`` must be unique by key and the table partitioned by the first key."""
        if self.never_filled():
            self.append(df)
            return
        with cached(df):
            existing_keys_df = self.read(
                where=build_pruning_filter(df, keys[0], self._derived)
            ).select(*keys)
            self.append(null_safe_join(df, existing_keys_df, keys, "left_anti"))

    def _partition_name(
        self, derived_cols: Mapping[str, Column] | None = None
    ) -> Column:
        values = {name: col(name) for name in self.partition_columns} | dict(
            derived_cols or {}
        )
        return concat_ws(
            "/", *(concat(lit(f"{name}="), value) for name, value in values.items())
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.withColumns(self._derived).write
        return writer.format(self.file_format).partitionBy(self.partition_columns)

    def _versions(self) -> list[Folder]:
        return [
            self.folder / name
            for name in self.folder.names()
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]

    def _current(self) -> tuple[Folder, StructType]:
        latest = self._newest()
        if latest is None:
            raise FileNotFoundError(f"no table has been written at {self.folder.path}")
        return latest

    def _newest(self) -> tuple[Folder, StructType] | None:
        for version in reversed(self._versions()):
            if (schema_json := version.read_note(_SCHEMA_FILE_NAME)) is not None:
                return version, StructType.fromJson(json.loads(schema_json))
        return None

    def _next_version(self) -> Folder:
        max_version = max(
            (int(version.path[-9:]) for version in self._versions()), default=0
        )
        return self.folder / f"v{max_version + 1:09d}"

    def _scan(self, version: Folder, schema: StructType) -> DataFrame:
        return (
            self.spark.read.format(self.file_format).schema(schema).load(version.path)
        )

    def _note_schema(self, version: Folder, schema: StructType) -> None:
        version.write_note(_SCHEMA_FILE_NAME, schema.json())

    def _create(self, empty_df: DataFrame) -> None:
        self._note_schema(
            self._next_version(), empty_df.withColumns(self._derived).schema
        )

    def _write_version(self, df: DataFrame, version: Folder) -> None:
        self._writer(df).save(version.path)
        self._made.add(version.path)
        self._note_schema(version, df.withColumns(self._derived).schema)

    def _widen(self, df: DataFrame) -> Folder:
        version, schema = self.create_if_missing(df)._current()
        new_fields = [field for field in df.schema if field.name not in schema.names]
        if new_fields:
            self._note_schema(version, StructType(schema.fields + new_fields))
        return version

    def _empty_partition(self, version: Folder, partition: str) -> None:
        empty_df = self.read().drop(*self.partition_columns).limit(0)
        empty_df.write.format(self.file_format).mode("overwrite").save(
            (version / partition).path
        )


class DeltaLakeTable(Table):
    """A ``Table`` backed by Delta Lake, using the transaction log instead of version directories."""

    def _create(self, empty_df: DataFrame) -> None:
        self._write_version(empty_df, self.folder)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).option("mergeSchema", True)

    def _newest(self) -> tuple[Folder, StructType] | None:
        if not (self.folder / "_delta_log").holds_data():
            return None
        return (
            self.folder,
            self.spark.read.format("delta").load(self.folder.path).schema,
        )

    def _next_version(self) -> Folder:
        return self.folder

    def _scan(self, version: Folder, schema: StructType) -> DataFrame:
        return self.spark.read.format("delta").load(version.path)

    def _note_schema(self, version: Folder, schema: StructType) -> None:
        """No-op: Delta Lake stores the schema in its transaction log."""

    def _write_version(self, df: DataFrame, version: Folder) -> None:
        writer = self._writer(df).options(
            overwriteSchema=True, partitionOverwriteMode="static"
        )
        writer.mode("overwrite").save(version.path)

    def _empty_partition(self, version: Folder, partition: str) -> None:
        condition = " AND ".join(
            "{} = '{}'".format(*part.split("=")) for part in partition.split("/")
        )
        writer = self._writer(self.read().limit(0)).option("replaceWhere", condition)
        writer.mode("overwrite").save(version.path)


class Warehouse:
    """Root directory for tables, exports and streaming checkpoints. Defaults to a scratch directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.root = (
            scratch_folder(spark) if root is None else Folder(spark, root).create()
        )
        self.file_format = file_format
        self._made: set[str] = set()

    def table(self, name: str, partition_by: Partitioning = ()) -> Table:
        """Return the table at a path relative to the root. Writers must specify its partitioning."""
        table_cls = DeltaLakeTable if self.file_format == "delta" else Table
        return table_cls(self.root / name, partition_by, self.file_format, self._made)
