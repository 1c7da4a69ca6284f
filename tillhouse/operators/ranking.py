"""Top-N and deduplication operators based on row ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

Ordering = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_column``.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``n`` rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Ordering | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    The default ordering is all non-key columns ascending, nulls first. Unlike ``dropDuplicates``, the result
    does not depend on input order.
    """
    order_by = order_by or [name for name in df.columns if name not in keys]
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_n_overall(
    df: DataFrame, order_by: Ordering, n: int, rank_column: str
) -> DataFrame:
    """Return the global top ``n`` rows, numbered from 1. The limit keeps the single-partition window small."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*")
    )
