"""Gap detection in integer sequences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    try_add,
)

from tillhouse.operators.frames import union_all

_WORD_BITS = 6
# Each level compares adjacent ranges within blocks of 2^bits integers. After the last, up to 2^16 blocks remain.
_LEVEL_BITS = (16, 32, 48)


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the ``first`` and ``last`` missing integer of every gap between a column's values.

    Values are packed into 64-bit bitmaps before the shuffle, which also deduplicates them. There is no global sort:
    adjacent ranges are compared within a block, then the blocks' min and max within larger blocks, so no window
    partition exceeds 65,536 rows regardless of how the values are distributed.
    """
    ranges = _find_consecutive_ranges(df, column)
    gaps = []
    for level_bits in _LEVEL_BITS:
        block = shiftright("low", level_bits)
        gaps.append(_find_gaps(ranges, block))
        ranges = ranges.groupBy(block).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all([*gaps, _find_gaps(ranges)])


def _find_consecutive_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the ``low`` and ``high`` bounds of each run of consecutive values within a 64-bit word."""
    value = col(column).cast("long")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(value, 64).cast("int")
    )
    bitmaps = (
        df.where(value.isNotNull())
        .groupBy(shiftright(value, _WORD_BITS).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
    )

    run_starts = col("bits").bitwiseAND(bitwise_not(shiftleft("bits", 1)))
    shifted_bits = call_function("shiftrightunsigned", col("bits"), col("place"))
    # Adding 1 clears exactly the trailing ones, which make up the run.
    run_length = bit_count(
        shifted_bits.bitwiseAND(
            bitwise_not(coalesce(try_add(shifted_bits, lit(1)), lit(0)))
        )
    )
    low = shiftleft("word", _WORD_BITS) + col("place")
    return (
        bitmaps.withColumn("place", explode(sequence(lit(0), lit(63))))
        .where(getbit(run_starts, "place") == 1)
        .select(low.alias("low"), (low + (run_length - 1)).alias("high"))
    )


def _find_gaps(ranges: DataFrame, *partition_cols: Column) -> DataFrame:
    previous_high = lag("high").over(Window.partitionBy(*partition_cols).orderBy("low"))
    return (
        ranges.withColumn("first", previous_high + 1)
        .where(col("first") < col("low"))
        .select("first", (col("low") - 1).alias("last"))
    )
