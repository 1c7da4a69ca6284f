"""General-purpose helpers for composing DataFrames."""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

Item = TypeVar("Item")

NUM_SALTS = 1024


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.read.schema(schema).parquet()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return rows.where(
        reduce(operator.and_, (col(name).isNotNull() for name in columns))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    salts: int = NUM_SALTS,
    hot: Column | None = None,
) -> DataFrame:
    """Left-join skewed rows to a lookup table that has one row per join key and is too large to broadcast.

    Rows are salted by a hash of ``spread_by``, and each lookup row is replicated only for the salts in use.
    Finding those takes a second pass over the rows, unless ``hot``, a predicate on the join key alone, identifies
    the hot keys. In that case only those keys are salted, and their lookup rows are replicated for every salt.
    """
    salt = pmod(xxhash64(spread_by), lit(salts))
    keys = [key] if isinstance(key, str) else list(key)
    if hot is None:
        salted = rows.withColumn("_salt", salt)
        replicated = salted.select(*keys, "_salt").distinct().join(lookup_table, keys)
    else:
        salted = rows.withColumn("_salt", when(hot, salt).otherwise(0))
        replicated = lookup_table.withColumn(
            "_salt", explode(sequence(lit(0), when(hot, salts - 1).otherwise(0)))
        )
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter through a projection by inlining the expressions into it, which would parse the
    same text several times per row. It does not push filters through a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline(array(values)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lineage is kept, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], object], items: Sequence[Item]
) -> None:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle.

    Waits for all actions to finish, then raises the first error in submission order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    for future in futures:
        future.result()
