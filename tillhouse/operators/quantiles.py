"""Exact quantiles by histogram-based selection, without sorting or shuffling the input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    signum,
    when,
)

from tillhouse.operators.frames import null_safe_join
from tillhouse.scratch import materialize_with_metrics

_BUCKETS_PER_LOG_UNIT = 64
_REFINEMENT_BITS = 12


def nearest_rank(percentile: Column | int, count: Column) -> Column:
    """Return the 1-based rank of a percentile among ``count`` ascending values: ``ceil(percentile / 100 * count)``."""
    return call_function("div", count * percentile + 99, lit(100))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sort_limit: int = 1 << 20,
) -> DataFrame:
    """Return one row per group with the nearest-rank percentiles of an integer column, named as in ``percentiles``.

    The first scan builds a logarithmic histogram of each group and finds the bucket that contains each target
    rank. Later scans refine only those buckets, splitting them 4,096 ways until they hold at most
    ``sort_limit`` rows, whose distinct values are then sorted. Two scans are usually enough. Nulls are
    ignored.
    """
    values = df.select(*keys, col(value_col).cast("long").alias("_value")).where(
        col("_value").isNotNull()
    )
    double_value = col("_value").cast("double")
    log_bucket = floor(
        signum(double_value) * log1p(F.abs(double_value)) * _BUCKETS_PER_LOG_UNIT
    )
    search_keys = [*keys, "_percent"]

    buckets = (
        _build_histogram(values, keys, log_bucket)
        .withColumn("_total", F.sum("_rows").over(Window.partitionBy(*keys)))
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("_rank", nearest_rank(col("_percent"), col("_total")))
    )
    is_oversized = (col("_rows") > sort_limit) & (col("_low") < col("_high"))
    width_bits = ceil(log2(col("_high").cast("double") - col("_low") + 1)).cast("int")
    shift_bits = when(
        is_oversized, greatest(width_bits - _REFINEMENT_BITS, lit(0))
    ).otherwise(0)
    while True:
        target_buckets, (needs_refinement,) = materialize_with_metrics(
            _find_bucket_for_rank(buckets, search_keys), bool_or(is_oversized)
        )
        candidates = null_safe_join(values, target_buckets, keys).where(
            col("_value").between(col("_low"), col("_high"))
        )
        buckets = _build_histogram(
            candidates,
            [*search_keys, "_rank"],
            call_function("shiftright", col("_value"), shift_bits),
        )
        if not needs_refinement:
            break

    percentile_cols = [
        F.max(when(col("_percent") == p, col("_low"))).alias(name)
        for name, p in percentiles.items()
    ]
    return (
        _find_bucket_for_rank(buckets, search_keys).groupBy(*keys).agg(*percentile_cols)
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    return values.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _find_bucket_for_rank(buckets: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing each target rank, with the rank made relative to that bucket."""
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*search_keys).orderBy("_low")
    ) - col("_rows")
    return (
        buckets.withColumn("_rank", col("_rank") - preceding_count)
        .where(col("_rank").between(1, col("_rows")))
        .select(*search_keys, "_rank", "_rows", "_low", "_high")
    )
