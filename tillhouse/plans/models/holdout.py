"""Helpers for time-based train/test splits: train on older sales and evaluate on the most recent days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, datediff, lit, unix_date


def get_latest_sale_date(sales: DataFrame) -> Column:
    """Return the latest sale date as a literal column, or null if there are no sales."""
    (epoch_day,) = sales.agg(unix_date(F.max("fecha_compra"))).first()
    return date_from_unix_date(lit(epoch_day).cast("int"))


def with_age_in_days(sales: DataFrame, as_of_date: Column) -> DataFrame:
    """Add ``edad``, the number of days from the sale to ``as_of_date``. The last n days have ages 0 to n - 1."""
    return sales.withColumn("edad", datediff(as_of_date, "fecha_compra"))
