"""Gap filling for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    when,
)


def get_date_range(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """Return the earliest and latest date as scalar subqueries; both are null if the DataFrame is empty."""
    return df.agg(F.min(date_col)).scalar(), df.agg(F.max(date_col)).scalar()


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, date_range: tuple[Column, Column]
) -> DataFrame:
    """Return a row per group for every day in ``date_range``, with all other columns set to 0 on the added days.

    Each row is exploded into the dates up to the next row, which avoids joining a calendar table.
    """
    start_date, end_date = date_range
    window = Window.partitionBy(*keys).orderBy(date_col)
    measures = [name for name in df.columns if name != date_col and name not in keys]
    with_adjacent_dates = df.withColumns(
        {"_before": lag(date_col).over(window), "_after": lead(date_col).over(window)}
    )
    dates = sequence(
        when(col("_before").isNull(), start_date).otherwise(col(date_col)),
        coalesce(date_sub("_after", 1), end_date),
    )
    return (
        with_adjacent_dates.withColumn("_days", dates)
        .withColumn("_day", explode("_days"))
        .select(
            *keys,
            col("_day").alias(date_col),
            *(
                when(col("_day") == col(date_col), col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
