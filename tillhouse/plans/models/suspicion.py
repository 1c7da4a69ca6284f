"""Fraud scoring that combines an event's anomaly scores using weights learned from auditors' labels."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillhouse.operators.frames import evaluate_once, filter_not_null
from tillhouse.plans.models.norms import ANOMALY_SCORE_COLUMNS, ANOMALY_SCORE_GROUPS
from tillhouse.scratch import materialize_with_metrics
from tillhouse.sources.tables import Table, Warehouse

# Anomaly score intervals, in nats. Each interval has its own weight.
_SCORE_INTERVALS = list(pairwise([0.0, 0.5, 1.0, 2.0, 4.0, 8.0]))
# Base weight added for every anomaly score, so that a higher score always increases the fraud score.
_MIN_WEIGHT = 0.01
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class FraudModel:
    """Logistic fraud model that sums monotonically increasing, piecewise linear functions of the anomaly scores."""

    weights: Table

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> FraudModel:
        return cls(warehouse.table("models/pesos_de_sospecha"))

    def learn(self, reviews: DataFrame) -> None:
        """Fit and overwrite the weights from anomaly scores and ``fraude`` labels.

        Falls back to uniform weights unless both classes are present.
        """
        rounded_scores = [
            F.round(name, 1).alias(name) for name in ANOMALY_SCORE_COLUMNS
        ]
        examples, (row_count, distinct_labels) = materialize_with_metrics(
            filter_not_null(reviews, "fraude")
            .groupBy(*rounded_scores, col("fraude").cast("int").alias("label"))
            .count(),
            count("*"),
            collect_set("label"),
        )
        features = [
            feature
            for name in ANOMALY_SCORE_COLUMNS
            for feature in _piecewise_linear_features(name)
        ]
        weights = [1.0] * len(features)
        if len(distinct_labels) == 2:
            num_partitions = 1 + row_count // _ROWS_PER_TASK
            train_df = examples.repartition(
                num_partitions, *examples.columns
            ).sortWithinPartitions(*examples.columns)
            lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
            estimator = LogisticRegression(
                weightCol="count",
                regParam=1e-3,
                maxIter=25,
                lowerBoundsOnCoefficients=lower_bounds,
            )
            model = estimator.fit(
                train_df.withColumn("features", array_to_vector(array(*features)))
            )
            weights = model.coefficients.toArray().round(3).tolist()
        self.weights.replace(
            reviews.sparkSession.range(1, numPartitions=1).select(
                lit(weights).alias("pesos")
            )
        )

    def score(self, anomaly_scores: DataFrame) -> DataFrame:
        """Add ``puntuacion``, the log odds of fraud relative to a normal sale, and the top reason ``motivo``."""
        weights = iter(self.weights.read().first().pesos)
        weighted_scores = {
            name: sum(
                (
                    next(weights) * feature
                    for feature in _piecewise_linear_features(name)
                ),
                _MIN_WEIGHT * col(name),
            )
            for name in ANOMALY_SCORE_COLUMNS
        }
        contributions = {
            f"peso_{reason}": sum(map(weighted_scores.get, names))
            for reason, names in ANOMALY_SCORE_GROUPS.items()
        }
        total = sum(map(col, contributions))
        reasons = [
            struct(col(f"peso_{r}").alias("peso"), lit(r).alias("motivo"))
            for r in ANOMALY_SCORE_GROUPS
        ]
        main_reason = when(total > 0, greatest(*reasons)["motivo"])
        return (
            evaluate_once(anomaly_scores, contributions)
            .withColumns({"puntuacion": total, "motivo": main_reason})
            .drop(*contributions)
        )


def _piecewise_linear_features(column: str) -> list[Column]:
    """Return one feature per interval: the anomaly score clipped to the interval, minus its lower bound."""
    return [
        least(greatest(column, lit(low)), lit(high)) - low
        for low, high in _SCORE_INTERVALS
    ]
