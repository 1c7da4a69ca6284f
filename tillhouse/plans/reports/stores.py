"""Store performance reports. Store names repeat across countries, so stores are keyed by country and name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    rank,
)

from tillhouse.functions.money import line_cents
from tillhouse.operators.calendar import get_date_range
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans.reports.revenue import revenue
from tillhouse.registry import job
from tillhouse.sources.datasets import ARCHIVE, STORE_LIST

STORE_KEYS = ("pais", "sucursal")


def rank_stores(sales: DataFrame) -> DataFrame:
    """Return each store's revenue, distinct customers and active days, with its rank and share in its country."""
    store_metrics = (
        filter_not_null(sales, *STORE_KEYS)
        .groupBy(*STORE_KEYS)
        .agg(
            F.sum(line_cents()).alias("centavos"),
            count_distinct("id_cliente").alias("clientes_unicos"),
            count_distinct("fecha_compra").alias("dias_activos"),
        )
    )
    country_window = Window.partitionBy("pais")
    return store_metrics.select(
        *STORE_KEYS,
        revenue(),
        "clientes_unicos",
        "dias_activos",
        rank()
        .over(country_window.orderBy(desc("centavos")))
        .cast("long")
        .alias("puesto"),
        count("*").over(country_window).alias("sucursales_activas"),
        (col("centavos") / F.sum("centavos").over(country_window)).alias("cuota"),
    )


@job
def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stores of each country by revenue."""
    return rank_stores(ARCHIVE.read(spark, data_dir))


def find_inactive_periods(
    sales: DataFrame, stores: DataFrame, min_days: int = 3
) -> DataFrame:
    """Return the periods of at least ``min_days`` consecutive days in which a listed store has no sales.

    Every store gets sentinel dates just before and just after the archive's date range, so that gaps at either
    end, and stores with no sales at all, need no special handling.
    """
    start_date, end_date = get_date_range(sales, "fecha_compra")
    active_days = (
        sales.select(*STORE_KEYS, col("fecha_compra").alias("dia"))
        .distinct()
        .join(stores.withColumnRenamed("nombre", "sucursal"), list(STORE_KEYS))
        .select("codigo", "dia")
    )
    sentinels = stores.withColumn(
        "dias", array(date_sub(start_date, 1), date_add(end_date, 1))
    ).select("codigo", explode("dias").alias("dia"))
    prev_date = lag("dia").over(Window.partitionBy("codigo").orderBy("dia"))
    return (
        active_days.unionByName(sentinels)
        .select(
            "codigo",
            date_add(prev_date, 1).alias("desde"),
            date_sub("dia", 1).alias("hasta"),
            (datediff("dia", prev_date) - 1).alias("dias"),
        )
        .where(col("dias") >= min_days)
    )


@job
def store_days_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more days in which a listed store was closed or failed to report."""
    return find_inactive_periods(
        ARCHIVE.read(spark, data_dir), STORE_LIST.read(spark, data_dir)
    )
