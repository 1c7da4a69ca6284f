"""Customer behaviour reports.

Sales are heavily skewed towards the walk-in customer id. Every report therefore aggregates sales by day or
month before windowing over a customer's history, so that partition sizes are bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    lag,
    lit,
    months_between,
    row_number,
    unix_date,
    when,
)

from tillhouse.functions.money import from_cents, line_cents
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.quantiles import exact_percentiles, nearest_rank
from tillhouse.plans.reports.revenue import revenue, sale_month, aggregate_sales
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE

_QUINTILES = {f"corte_{percent}": percent for percent in (20, 40, 60, 80)}


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and spend, with exact quintile scores from 1 (worst) to 5.

    A customer outranks at least k fifths of all customers exactly when their value is above the k-th quintile
    cutoff. Four cutoffs per metric therefore replace a global ranking.
    """
    customers = materialize(
        filter_not_null(sales, "id_cliente")
        .groupBy("id_cliente")
        .agg(
            unix_date(F.max("fecha_compra")).cast("long").alias("r"),
            count_distinct("fecha_compra").alias("f"),
            F.sum(line_cents()).alias("centavos"),
        )
    ).withColumn("m", floor("centavos"))
    metrics = customers.unpivot([], ["r", "f", "m"], "medida", "valor")
    cutoffs = {
        name: values
        for name, *values in exact_percentiles(
            metrics, ["medida"], "valor", _QUINTILES
        ).collect()
    }
    scores = [
        sum(
            ((col(name) > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
            lit(1),
        ).alias(name)
        for name in "rfm"
    ]
    latest_sale_day = sales.agg(unix_date(F.max("fecha_compra"))).scalar()
    return customers.select(
        "id_cliente",
        (latest_sale_day - col("r")).cast("int").alias("recencia_dias"),
        col("f").alias("frecuencia"),
        from_cents("centavos").alias("gasto_gtq"),
        *scores,
    )


@job
def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer by recency, frequency and monetary value (RFM)."""
    return rfm_scores(ARCHIVE.read(spark, data_dir))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute retention and revenue for each monthly cohort, by months since the first purchase."""
    cohort = F.min("mes").over(Window.partitionBy("id_cliente"))
    # Every member of a cohort buys in its first month, so the maximum monthly count is the cohort size.
    cohort_size = F.max("clientes").over(Window.partitionBy("cohorte"))
    return (
        aggregate_sales(
            filter_not_null(sales, "id_cliente"), "id_cliente", sale_month()
        )
        .withColumn("cohorte", cohort)
        .groupBy("cohorte", months_between("mes", "cohorte").cast("int").alias("meses"))
        .agg(count("*").alias("clientes"), F.sum("centavos").alias("centavos"))
        .select(
            "cohorte",
            "meses",
            "clientes",
            cohort_size.alias("tamano"),
            (col("clientes") / cohort_size).alias("retencion"),
            revenue(),
        )
    )


@job
def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention by acquisition month."""
    return cohort_retention(ARCHIVE.read(spark, data_dir))


def days_to_repurchase(sales: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of days between a customer's purchases, per product."""
    purchases = filter_not_null(sales, "id_cliente", "producto").select(
        "id_cliente", "producto", "fecha_compra"
    )
    purchase_window = Window.partitionBy("id_cliente", "producto").orderBy(
        "fecha_compra"
    )
    histogram = (
        purchases.distinct()
        .select(
            "producto",
            datediff("fecha_compra", lag("fecha_compra").over(purchase_window)).alias(
                "dias"
            ),
            (row_number().over(purchase_window) == 2).alias("primero"),
        )
        .where(col("dias").isNotNull())
        .groupBy("producto", "dias")
        .agg(count("*").alias("veces"), count_if("primero").alias("clientes"))
    )
    product_window = Window.partitionBy("producto")
    cumulative_counts = histogram.withColumns(
        {
            "hasta_aqui": F.sum("veces").over(product_window.orderBy("dias")),
            "total": F.sum("veces").over(product_window),
        }
    )
    percentiles = [
        F.min(
            when(col("hasta_aqui") >= nearest_rank(percent, col("total")), col("dias"))
        ).alias(name)
        for name, percent in (("mediana_dias", 50), ("p90_dias", 90))
    ]
    return cumulative_counts.groupBy("producto").agg(
        F.sum("veces").alias("intervalos"),
        F.sum("clientes").alias("clientes"),
        (F.sum(col("dias") * col("veces")) / F.sum("veces")).alias("media_dias"),
        *percentiles,
    )


@job
def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long customers take to buy the same product again."""
    return days_to_repurchase(ARCHIVE.read(spark, data_dir))


def channel_moves(sales: DataFrame) -> DataFrame:
    """Compute the transition matrix between customers' highest-spend channels on consecutive shopping days."""
    daily_spend = aggregate_sales(
        filter_not_null(sales, "id_cliente", "canal_venta"),
        "id_cliente",
        "fecha_compra",
        "canal_venta",
    )
    # Both lag steps share one sort order: by date, with each day's highest-spend channel first.
    customer_window = Window.partitionBy("id_cliente").orderBy(
        "fecha_compra", desc("centavos"), "canal_venta"
    )
    outgoing_total = F.sum("transiciones").over(Window.partitionBy("canal_origen"))
    return (
        daily_spend.withColumn("dia_previo", lag("fecha_compra").over(customer_window))
        .where(~col("dia_previo").eqNullSafe(col("fecha_compra")))
        .withColumn("canal_origen", lag("canal_venta").over(customer_window))
        .where(col("canal_origen").isNotNull())
        .groupBy(
            "id_cliente", "canal_origen", col("canal_venta").alias("canal_destino")
        )
        .count()
        .groupBy("canal_origen", "canal_destino")
        .agg(F.sum("count").alias("transiciones"), count("*").alias("clientes"))
        .withColumn("probabilidad", col("transiciones") / outgoing_total)
    )


@job
def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how customers move between sales channels from one shopping day to the next."""
    return channel_moves(ARCHIVE.read(spark, data_dir))
