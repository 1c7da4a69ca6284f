"""Top-down forecast of daily units.

Individual country and category series are too noisy to estimate seasonality. Chain-wide demand is forecast
instead, as a recent level times calendar effects, and disaggregated using long-run shares. The decay half-lives
of the level and shares are tuned on validation periods that all end before the test period.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    dayofmonth,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans.models.holdout import get_latest_sale_date, with_age_in_days
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE

SERIES_KEYS = ("pais", "categoria")

# Candidate half-lives, in days. The first is the default when there is too little history for validation.
_LEVEL_HALF_LIVES = (7, 14, 28, 56, 112)
_SHARE_HALF_LIVES = (30, 60, 120, 240, 480)
_VALIDATION_PERIODS = 12
# Pseudo-count for smoothing calendar effects, so that rarely observed days of the month stay near 1.
_PRIOR_DAYS = 5

# Identifies a trial: it trains on days with age >= `corte`, exponentially weighted with half-life `vida`.
_TRIAL_KEYS = ("corte", "vida")


def _with_trials(
    df: DataFrame, cutoffs: Sequence[int], half_lives: Sequence[int], horizon: int
) -> DataFrame:
    """Replicate rows for each trial, up to the end of its horizon. Training days get a decay weight ``peso``."""
    age_at_cutoff = col("edad") - col("corte")
    return (
        df.withColumn("corte", explode(lit(list(cutoffs))))
        .where(age_at_cutoff >= -horizon)
        .withColumn("vida", explode(lit(list(half_lives))))
        .withColumn(
            "peso", when(age_at_cutoff >= 0, F.pow(0.5, age_at_cutoff / col("vida")))
        )
    )


def _forecast_chain_totals(days: DataFrame) -> DataFrame:
    """Return actual and predicted chain-wide units per forecast day. Expects one row per trial and day."""
    is_training = col("peso").isNotNull()
    trial_window = Window.partitionBy(*_TRIAL_KEYS)
    days = days.withColumn(
        "esperado", avg(when(is_training, col("unidades"))).over(trial_window)
    )

    # Fit the day-of-week effect (weekends) first, then the day-of-month effect (paydays) on the residual.
    for calendar_key in (weekday("fecha_compra"), dayofmonth("fecha_compra")):
        calendar_window = Window.partitionBy(*_TRIAL_KEYS, calendar_key)
        ratio = when(is_training, col("unidades") / col("esperado"))
        ratio_sum = coalesce(F.sum(ratio).over(calendar_window), lit(0))
        effect = (ratio_sum + _PRIOR_DAYS) / (
            count(ratio).over(calendar_window) + _PRIOR_DAYS
        )
        days = days.withColumn("esperado", col("esperado") * effect)

    weighted_actual, weighted_expected = (
        F.sum(col("peso") * col(name)).over(trial_window)
        for name in ("unidades", "esperado")
    )
    return days.withColumn(
        "esperado", col("esperado") * try_divide(weighted_actual, weighted_expected)
    ).where(~is_training)


def _forecast_series_shares(daily: DataFrame) -> DataFrame:
    """Estimate each series' share ``cuota`` of chain-wide units, with actual and expected units over the horizon."""
    series_totals = daily.groupBy(*_TRIAL_KEYS, *SERIES_KEYS).agg(
        F.sum(col("peso") * col("unidades")).alias("pasado"),
        F.sum(when(col("peso").isNull(), col("unidades")).otherwise(0)).alias(
            "unidades"
        ),
    )
    chain_totals = series_totals.groupBy(*_TRIAL_KEYS).agg(
        F.sum("pasado").alias("todo"), F.sum("unidades").alias("total")
    )
    share = try_divide(zeroifnull("pasado"), "todo")
    return series_totals.join(chain_totals, list(_TRIAL_KEYS)).withColumns(
        {"cuota": share, "esperado": share * col("total")}
    )


def _forecast_with_best_half_life(
    forecast_fn: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    half_lives: Sequence[int],
    horizon: int,
) -> DataFrame:
    """Forecast the last ``horizon`` days using the half-life with the lowest squared error in earlier periods."""
    cutoffs = range(2 * horizon, (_VALIDATION_PERIODS + 2) * horizon, horizon)
    trials = forecast_fn(_with_trials(df, cutoffs, half_lives, horizon))
    errors = trials.groupBy("vida").agg(
        F.sum((col("esperado") - col("unidades")) ** 2).alias("error")
    )
    best = errors.orderBy(F.round("error", 6), "vida").first()
    return forecast_fn(
        _with_trials(df, [horizon], [best["vida"] if best else half_lives[0]], horizon)
    )


def backtest_forecast(sales: DataFrame, horizon: int = 28) -> DataFrame:
    """Return daily actual units, a naive mean baseline and the forecast per series for the last ``horizon`` days.

    Both the baseline and the forecast use only sales before the test period.
    """
    as_of_date = get_latest_sale_date(sales)
    grouped_sales = filter_not_null(sales, *SERIES_KEYS).groupBy(
        *SERIES_KEYS, "fecha_compra"
    )
    daily = materialize(
        with_age_in_days(
            grouped_sales.agg(F.sum("unidades").alias("unidades")), as_of_date
        )
    )
    history = daily.where(col("edad") >= horizon)
    chain_totals = history.groupBy(lit("cadena").alias("serie"), "fecha_compra").agg(
        F.sum("unidades").alias("unidades")
    )
    filled_totals = with_age_in_days(
        fill_missing_days(
            chain_totals, ["serie"], "fecha_compra", (col("fecha_compra"), as_of_date)
        ),
        as_of_date,
    )

    chain_forecast = _forecast_with_best_half_life(
        _forecast_chain_totals, filled_totals, _LEVEL_HALF_LIVES, horizon
    ).select("edad", "esperado")
    shares = _forecast_with_best_half_life(
        _forecast_series_shares, history, _SHARE_HALF_LIVES, horizon
    ).select(*SERIES_KEYS, "cuota")
    recent_mean = (
        F.sum(when(col("edad") < 2 * horizon, col("unidades")).otherwise(0)) / horizon
    )
    return (
        history.groupBy(*SERIES_KEYS)
        .agg(recent_mean.alias("referencia"))
        .join(shares, list(SERIES_KEYS))
        .withColumn("edad", explode(sequence(lit(0), lit(horizon - 1))))
        .join(chain_forecast, "edad")
        .join(daily, [*SERIES_KEYS, "edad"], "left")
        .select(
            *SERIES_KEYS,
            date_sub(as_of_date, "edad").alias("fecha"),
            coalesce("unidades", lit(0)).alias("unidades_reales"),
            "referencia",
            coalesce(col("esperado") * col("cuota"), lit(0.0)).alias("pronostico"),
        )
    )


@job
def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily units per country and category, alongside actual sales."""
    return backtest_forecast(ARCHIVE.read(spark, data_dir))
