"""Data profiling for a raw export: column statistics and gaps in the id sequence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    struct,
    trim,
    try_subtract,
    when,
)

from tillhouse.operators.gaps import find_missing_ranges
from tillhouse.registry import job
from tillhouse.sources.datasets import RAW_EXPORT


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as a string: null, blank, padded and distinct counts, maximum length and mode.

    A single scan computes the value counts of every column; all statistics are derived from those counts.
    """
    cells = df.select(*(col(name).cast("string") for name in df.columns)).unpivot(
        [], None, "columna", "valor"
    )
    # A zero-count row keeps each column in the profile even when the table is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("columna"), lit(0).alias("count")
    )
    value_counts = (
        cells.groupBy("columna", "valor")
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
    )

    value = col("valor")
    frequency = col("count")
    trimmed = trim("valor")

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("fewer"), value))
    )
    return value_counts.groupBy("columna").agg(
        F.sum(frequency).alias("filas"),
        count_cells_where(value.isNull()).alias("nulos"),
        count_cells_where(trimmed == "").alias("vacios"),
        count_cells_where((trimmed != "") & (trimmed != value)).alias("con_espacios"),
        count(value).alias("distintos"),
        F.max(length(value)).alias("longitud_max"),
        most_frequent["valor"].alias("mas_frecuente"),
        (-most_frequent["fewer"]).alias("veces"),
    )


@job
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw export before it is cleaned."""
    return profile_columns(RAW_EXPORT.read(spark, data_dir))


def find_id_gaps(df: DataFrame) -> DataFrame:
    """Return each range of missing transaction ids between the minimum and maximum id, with its length."""
    gaps = find_missing_ranges(df, "id_transaccion").toDF("desde", "hasta")
    return gaps.withColumn("faltantes", try_subtract(col("hasta") + 1, "desde"))


@job
def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the export's sequential transaction ids, which may indicate lost rows."""
    return find_id_gaps(RAW_EXPORT.read(spark, data_dir))
