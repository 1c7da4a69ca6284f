"""Price index against list prices, and price elasticity of demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tillhouse.functions.money import to_cents, from_cents, line_cents
from tillhouse.plans.reports.revenue import sale_month
from tillhouse.registry import job
from tillhouse.sources.datasets import ARCHIVE, CATALOGUE


def _join_catalogue(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach the catalogue's category and list price to sales, dropping unlisted products."""
    return sales.drop("categoria").join(catalogue, "producto")


def compute_price_index(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute revenue as a percentage of the same units' list-price value, per month and category."""
    revenue_cents = F.sum(line_cents())
    list_value_cents = F.sum(line_cents("precio_base_gtq"))
    is_discounted = col("precio_unitario_gtq") < col("precio_base_gtq")
    return (
        _join_catalogue(sales, catalogue)
        .groupBy(sale_month(), "categoria")
        .agg(
            from_cents(revenue_cents).alias("ingresos_gtq"),
            from_cents(list_value_cents).alias("valor_base_gtq"),
            (revenue_cents / list_value_cents * 100).alias("indice"),
            F.sum(when(is_discounted, col("unidades")).otherwise(0)).alias(
                "unidades_rebajadas"
            ),
        )
    )


@job
def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how far the prices paid in each category drift from the catalogue."""
    return compute_price_index(
        ARCHIVE.read(spark, data_dir), CATALOGUE.read(spark, data_dir)
    )


def fit_elasticities(
    sales: DataFrame, catalogue: DataFrame, tolerance_percent: int = 15
) -> DataFrame:
    """Fit a least-squares regression of log units on log relative price for each category.

    Prices more than ``tolerance_percent`` from the list price are excluded as data entry errors, not promotions.
    """
    price = to_cents("precio_unitario_gtq")
    list_price = to_cents("precio_base_gtq")
    observations = (
        _join_catalogue(sales, catalogue)
        .where(F.abs(price - list_price) * 100 <= list_price * tolerance_percent)
        .select(
            "categoria", log(price / list_price).alias("x"), log("unidades").alias("y")
        )
    )

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    return observations.groupBy("categoria").agg(
        count("*").alias("ventas"),
        when(has_variance("x"), regr_slope("y", "x")).alias("elasticidad"),
        when(has_variance("x"), regr_intercept("y", "x")).alias("intercepto"),
        when(has_variance("x") & has_variance("y"), regr_r2("y", "x")).alias("r2"),
    )


@job
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage change in units per sale for a 1% change in price."""
    return fit_elasticities(
        ARCHIVE.read(spark, data_dir), CATALOGUE.read(spark, data_dir)
    )
