"""Repurchase prediction using logistic regression on each customer's visit recency and frequency."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tillhouse.operators.frames import filter_not_null
from tillhouse.plans.models.holdout import get_latest_sale_date, with_age_in_days
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE

# Smoothing term added to the span of a customer's visits, so that a single visit does not imply daily frequency.
_PRIOR_SPAN_DAYS = 30


def _customer_snapshot(days_ago: int, horizon: int) -> Column:
    """Aggregate a customer's visits into features as of ``days_ago`` and a repurchase label for the next horizon."""
    age = when(col("edad") >= days_ago, col("edad") - days_ago)
    recency = F.min(age)
    visits_per_day = count(age) / (F.max(age) - recency + _PRIOR_SPAN_DAYS)
    features = array(
        log1p(recency),
        log1p(count_if(age < horizon)),
        log1p(count_if(age < 2 * horizon)),
        log(visits_per_day),
        log1p(recency * visits_per_day),
    )
    has_repurchased = bool_or(col("edad").between(days_ago - horizon, days_ago - 1))
    return struct(
        recency.alias("recencia_dias"),
        has_repurchased.alias("volvio"),
        features.alias("rasgos"),
    )


def backtest_repurchase(sales: DataFrame, horizon: int = 90) -> DataFrame:
    """Return each customer's repurchase probability and actual outcome for the last ``horizon`` days.

    The model is trained on a snapshot one horizon earlier, so its features and labels all precede the test period.
    """
    visits = (
        with_age_in_days(
            filter_not_null(sales, "id_cliente"), get_latest_sale_date(sales)
        )
        .select("id_cliente", "edad")
        .distinct()
    )
    snapshots = materialize(
        visits.groupBy("id_cliente").agg(
            _customer_snapshot(2 * horizon, horizon).alias("antes"),
            _customer_snapshot(horizon, horizon).alias("corte"),
        )
    )
    train_df, test_df = (
        filter_not_null(
            snapshots.select("id_cliente", f"{snapshot_col}.*"), "recencia_dias"
        )
        for snapshot_col in ("antes", "corte")
    )

    num_examples, num_positives = train_df.agg(count("*"), count_if("volvio")).first()
    if 0 < num_positives < num_examples:
        labelled_df = train_df.select(
            array_to_vector(col("rasgos")).alias("features"),
            col("volvio").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=25).fit(labelled_df)
        terms = (
            col("rasgos")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + exp(-model.intercept - sum(terms)))
    else:
        # Training needs both classes, so fall back to a Laplace-smoothed base rate.
        probability = lit((num_positives + 1) / (num_examples + 2))
    return test_df.select(
        "id_cliente", "recencia_dias", "volvio", probability.alias("probabilidad")
    )


@job
def repurchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers will buy again within 90 days, alongside the actual outcomes."""
    return backtest_repurchase(ARCHIVE.read(spark, data_dir))
