"""Pairwise item co-occurrence counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sort_array,
)


def count_items(itemsets: DataFrame) -> DataFrame:
    """Count the ``sets`` that contain each ``item``, given one array of distinct ``items`` per row."""
    return (
        itemsets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("sets"))
    )


def count_cooccurrences(
    itemsets: DataFrame, min_count: int = 1, tile: int = 64
) -> DataFrame:
    """Count the sets ``shared`` by each item pair ``a`` < ``b``, keeping counts of at least ``min_count``.

    ``itemsets`` has one sorted array of distinct ``items`` per row, and other columns that identify the row.

    This is the product of the sparse set-by-item matrix with its transpose, computed in tiles. A set of up to
    ``tile`` items is a single tile and is counted map-side. Larger sets are first pruned of items too rare to
    reach ``min_count``, and their tiles are distributed across the cluster. Pairs are partially aggregated as
    tiles are exploded, so only their counts are shuffled, and no set is truncated.
    """
    items, size = col("items"), F.size("items")
    small_tiles = itemsets.where(size.between(2, tile)).select(
        items.alias("left"), items.alias("right"), lit(1).alias("times")
    )
    large_sets = itemsets.where(size > tile)
    if min_count > 1:
        large_sets = _filter_items(
            large_sets, count_items(itemsets).where(col("sets") >= min_count)
        )
    return (
        small_tiles.unionByName(_tiles(large_sets, tile))
        .select(explode("left").alias("a"), "right", "times")
        .select("a", explode("right").alias("b"), "times")
        .where(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(F.sum("times").alias("shared"))
        .where(col("shared") >= min_count)
    )


def _filter_items(itemsets: DataFrame, allowed_items: DataFrame) -> DataFrame:
    keys = [name for name in itemsets.columns if name != "items"]
    return (
        itemsets.select(*keys, explode("items").alias("item"))
        .join(allowed_items, "item", "left_semi")
        .groupBy(*keys)
        .agg(sort_array(collect_list("item")).alias("items"))
    )


def _tiles(itemsets: DataFrame, tile: int) -> DataFrame:
    """Return the tiles on and above the diagonal of each set's pair matrix, with identical tiles merged and counted."""

    def explode_tile_starts(start: Column) -> Column:
        return explode(sequence(start, F.size("items"), lit(tile)))

    return (
        itemsets.select("items", explode_tile_starts(lit(1)).alias("row"))
        .select("items", "row", explode_tile_starts(col("row")).alias("column"))
        .groupBy(
            F.slice("items", "row", tile).alias("left"),
            F.slice("items", "column", tile).alias("right"),
        )
        .agg(count("*").alias("times"))
    )
