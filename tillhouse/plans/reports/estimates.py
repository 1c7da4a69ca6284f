"""Approximate aggregations whose exact versions would shuffle every customer or every amount."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
)

from tillhouse.functions.clock import quarter_columns
from tillhouse.functions.money import from_cents, line_cents
from tillhouse.functions.sketches import customer_sketch
from tillhouse.operators.frames import union_all, filter_not_null
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.reports.stores import STORE_KEYS
from tillhouse.registry import job
from tillhouse.sources.datasets import ARCHIVE
from tillhouse.sources.tables import Warehouse

_ROLLUP_LEVELS = {
    "trimestre": ("pais", "anio", "trimestre"),
    "pais": ("pais",),
    "global": (),
}


def sketch_customers(sales: DataFrame, *keys: str) -> DataFrame:
    """Return each group's transaction count and a HyperLogLog sketch (``boceto``) of its customers."""
    return sales.groupBy(*keys).agg(
        count("*").alias("transacciones"), customer_sketch().alias("boceto")
    )


def estimate_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers per country and quarter, per country and overall, from the same sketches."""
    base_keys = _ROLLUP_LEVELS["trimestre"]
    sketches = sketch_customers(sales.withColumns(quarter_columns()), *base_keys)
    rollups = union_all(
        sketches.groupBy(*keys).agg(
            lit(level).alias("nivel"),
            coalesce(F.sum("transacciones"), lit(0)).alias("transacciones"),
            hll_sketch_estimate(hll_union_agg("boceto")).alias("clientes_aprox"),
        )
        for level, keys in _ROLLUP_LEVELS.items()
    )
    return rollups.select("nivel", *base_keys, "transacciones", "clientes_aprox")


@job
def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unique-customer KPI at three levels in one scan."""
    return estimate_customers(ARCHIVE.read(spark, data_dir))


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Build one bounded-size customer sketch per country and day."""
    return sketch_customers(
        filter_not_null(sales, "pais").withColumnRenamed("fecha_compra", "fecha"),
        "pais",
        "fecha",
    )


def estimate_rolling_customers(
    sketches: DataFrame, periods: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing calendar-day windows, using only ``daily_sketches`` output."""
    date_window = Window.partitionBy("pais").orderBy(unix_date("fecha"))

    def estimate_reach(days: int) -> Column:
        merged_sketch = hll_union_agg("boceto").over(
            date_window.rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"clientes_{days}d")

    return sketches.select(
        "pais", "fecha", "transacciones", *map(estimate_reach, periods)
    )


@job
def customer_reach_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a small sketch per country and day, and estimate 1-, 7- and 30-day reach from the sketches."""
    table = Warehouse(spark, out_dir).table("gold/clientes_por_dia")
    table.replace(daily_sketches(ARCHIVE.read(spark, data_dir)))
    return estimate_rolling_customers(table.read())


def ticket_quantiles(sales: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate sale amount quantiles per country and category, with a rank error of at most 1/``accuracy``."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "centavos", [percent / 100 for percent in percents], accuracy
    )
    return (
        sales.withColumn("centavos", line_cents())
        .groupBy("pais", "categoria")
        .agg(
            count("*").alias("transacciones"),
            from_cents(F.min("centavos")).alias("min_gtq"),
            *(
                from_cents(quantiles[index]).alias(f"p{percent}_gtq")
                for index, percent in enumerate(percents)
            ),
            from_cents(F.max("centavos")).alias("max_gtq"),
        )
    )


@job
def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the sale amount."""
    return ticket_quantiles(ARCHIVE.read(spark, data_dir))


def top_customers_by_store(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` customers of each store by number of sale lines.

    Apart from the walk-in customer id, the distribution is too flat for a frequent-items sketch to identify
    any heavy hitters. Lines are counted exactly per customer instead, and each task emits only its local top N.
    """
    line_counts = (
        filter_not_null(sales, *STORE_KEYS, "id_cliente")
        .groupBy(*STORE_KEYS, "id_cliente")
        .agg(count("*").alias("lineas_aprox"))
    )
    store_totals = line_counts.groupBy(*STORE_KEYS).agg(
        F.sum("lineas_aprox").alias("lineas_tienda")
    )
    top_customers = top_n_per_group(
        line_counts, STORE_KEYS, [desc("lineas_aprox"), "id_cliente"], top_n, "puesto"
    )
    return top_customers.join(store_totals, list(STORE_KEYS)).select(
        *STORE_KEYS, "puesto", "id_cliente", "lineas_aprox", "lineas_tienda"
    )


@job
def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most used customer cards of each store, such as shared or misused ones."""
    return top_customers_by_store(ARCHIVE.read(spark, data_dir))
