"""Revenue by dimension and over time.

Each report first aggregates the sales to one row per group. Shares and trends are then window functions over
those rows, whose count depends on the date range and the dimensions, not on the number of sales.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    getbit,
    lit,
    month,
    size,
    sort_array,
    trunc,
    try_divide,
    weekday,
    when,
    year,
)

from tillhouse.functions.money import AmountTotal, from_cents, line_cents
from tillhouse.operators.calendar import get_date_range, fill_missing_days
from tillhouse.registry import job
from tillhouse.sources.datasets import ARCHIVE

CUBE_DIMENSIONS = ("pais", "categoria", "canal_venta", "anio")
CUBE_SALES_PER_TASK = 1 << 17


def aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the transaction count, units sold and revenue in cents (``centavos``) of each group."""
    return sales.groupBy(*keys).agg(
        count("*").alias("transacciones"),
        F.sum("unidades").alias("unidades_vendidas"),
        F.sum(line_cents()).alias("centavos"),
    )


def revenue() -> Column:
    """Convert the ``centavos`` column of ``aggregate_sales`` to the reported revenue amount."""
    return from_cents("centavos").alias("ingresos_gtq")


def sale_month() -> Column:
    """Truncate the sale date to the first day of its month."""
    return trunc("fecha_compra", "month").alias("mes")


def cube_sales(
    sales: DataFrame, sales_per_task: int = CUBE_SALES_PER_TASK
) -> DataFrame:
    """Compute all subtotals over the cube dimensions. Each set bit of ``nivel`` marks a rolled-up dimension.

    ``DataFrame.cube`` with a distinct count would shuffle every sale sixteen times. Instead the sales are
    pre-aggregated to one row per customer and cube cell, then repartitioned by customer. Each task can then
    count its own customers at all levels, and the distinct counts are additive across tasks.

    A task holds up to sixteen groups per input row. Spark would size it by input bytes alone and it would
    spill, so the sales are counted first to allocate one partition per ``sales_per_task`` sales.
    """
    num_partitions = max(
        -(-sales.count() // sales_per_task),
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    measures = ("transacciones", "unidades_vendidas", "centavos")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    customer_totals = aggregate_sales(
        sales.withColumn("anio", year("fecha_compra")), "id_cliente", *CUBE_DIMENSIONS
    )
    masked_dimensions = {
        name: when(getbit("nivel", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return (
        customer_totals.repartition(num_partitions, "id_cliente")
        .withColumn("nivel", explode(lit(list(range(2 ** len(CUBE_DIMENSIONS))))))
        .withColumns(masked_dimensions)
        .groupBy("id_cliente", "nivel", *CUBE_DIMENSIONS)
        .agg(*sum_exprs)
        .groupBy("nivel", *CUBE_DIMENSIONS)
        .agg(*sum_exprs, count("id_cliente").alias("clientes_unicos"))
        .select(
            "nivel",
            *CUBE_DIMENSIONS,
            "transacciones",
            "unidades_vendidas",
            revenue(),
            "clientes_unicos"
        )
    )


@job
def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every subtotal over country, category, channel and year for dashboards."""
    return cube_sales(ARCHIVE.read(spark, data_dir))


def category_growth(sales: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with exactly one and twelve calendar months earlier."""
    month_window = Window.partitionBy("categoria").orderBy(
        year("mes") * 12 + month("mes")
    )
    prev_month, prev_year = (
        F.max("centavos").over(month_window.rangeBetween(-lag, -lag)) for lag in (1, 12)
    )
    return aggregate_sales(sales, sale_month(), "categoria").select(
        "mes",
        "categoria",
        revenue(),
        from_cents(prev_month).alias("mes_anterior_gtq"),
        from_cents(prev_year).alias("anio_anterior_gtq"),
        (try_divide("centavos", prev_month) - 1).alias("cambio_mensual"),
        (try_divide("centavos", prev_year) - 1).alias("cambio_anual"),
    )


@job
def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which categories are growing, month on month and year on year."""
    return category_growth(ARCHIVE.read(spark, data_dir))


def _daily_country_totals(sales: DataFrame) -> DataFrame:
    """Return totals per country and day over the archive's full date range, zero-filling days without sales."""
    daily_totals = aggregate_sales(sales, "pais", col("fecha_compra").alias("fecha"))
    return fill_missing_days(
        daily_totals, ["pais"], "fecha", get_date_range(sales, "fecha_compra")
    )


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Return each country's revenue per calendar day, with its 7-day moving average and year-to-date total."""
    rolling_window = Window.partitionBy("pais").orderBy("fecha").rowsBetween(-6, 0)
    ytd_window = Window.partitionBy("pais", year("fecha")).orderBy("fecha")
    return _daily_country_totals(sales).select(
        "pais",
        "fecha",
        "transacciones",
        revenue(),
        from_cents(
            F.sum("centavos").over(rolling_window) / count("*").over(rolling_window)
        ).alias("media_7d_gtq"),
        from_cents(F.sum("centavos").over(ytd_window)).alias("acumulado_anio_gtq"),
    )


@job
def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue time series for each country."""
    return revenue_trend(ARCHIVE.read(spark, data_dir))


def revenue_anomalies(
    sales: DataFrame, lookback_weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Return the days when a country's revenue is over ``factor`` times, or under 1/``factor`` of, its baseline.

    The baseline is the median of the same weekday over the previous ``lookback_weeks`` weeks, so a single
    holiday does not distort it.
    """
    lookback_window = (
        Window.partitionBy("pais", weekday("fecha"))
        .orderBy("fecha")
        .rowsBetween(-lookback_weeks, -1)
    )
    history = col("semanas")
    actual = col("centavos")
    # Twice the median is a whole number of cents, which keeps the comparisons exact.
    median_x2 = get(history, (lookback_weeks - 1) // 2) + get(
        history, lookback_weeks // 2
    )
    anomaly_type = when(actual * 2 > median_x2 * factor, "high").when(
        actual * 2 * factor < median_x2, "low"
    )
    return (
        _daily_country_totals(sales)
        .where(col("pais").isNotNull())
        .withColumn(
            "semanas", sort_array(collect_list("centavos").over(lookback_window))
        )
        .where(
            (size(history) == lookback_weeks)
            & (median_x2 > 0)
            & anomaly_type.isNotNull()
        )
        .select(
            "pais",
            "fecha",
            revenue(),
            from_cents(median_x2 / 2).alias("habitual_gtq"),
            anomaly_type.alias("tipo"),
        )
    )


@job
def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a country's revenue is far from its baseline for that weekday."""
    return revenue_anomalies(ARCHIVE.read(spark, data_dir))


def payment_mix(sales: DataFrame) -> DataFrame:
    """Compute revenue shares: each payment method within its country and channel, each channel in its country."""
    country_total = F.sum("centavos").over(Window.partitionBy("pais"))
    channel_total = F.sum("centavos").over(Window.partitionBy("pais", "canal_venta"))
    mean_ticket = AmountTotal.of_cents(col("centavos")).mean(col("transacciones"))
    return aggregate_sales(sales, "pais", "canal_venta", "metodo_pago").select(
        "pais",
        "canal_venta",
        "metodo_pago",
        "transacciones",
        revenue(),
        mean_ticket.alias("ticket_promedio_gtq"),
        (col("centavos") / channel_total).alias("cuota_pago"),
        (channel_total / country_total).alias("cuota_canal"),
    )


@job
def payment_mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how customers pay in each country and sales channel."""
    return payment_mix(ARCHIVE.read(spark, data_dir))
