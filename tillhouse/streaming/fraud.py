"""Anomaly scoring of streaming sales against historical baselines, to prioritise fraud review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from tillhouse.operators.frames import union_all
from tillhouse.plans.models.norms import SaleBaselines
from tillhouse.plans.models.suspicion import FraudModel
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE, REVIEWED_EVENTS, STORE_LIST, TILL_EVENTS
from tillhouse.streaming.runner import LiveTable, StreamRunner, batch_id_column

SCORES_TABLE_NAME = "ventas_inusuales"


def monitor_anomalous_sales(
    events: DataFrame, stores: DataFrame, runner: StreamRunner
) -> LiveTable:
    """Start a query that writes each event's fraud score, top reason and per-feature anomaly scores.

    Each micro-batch uses the baselines and model weights currently stored in the warehouse.
    """
    baselines = SaleBaselines.stored_in(runner.warehouse)
    model = FraudModel.stored_in(runner.warehouse)
    scores = runner.table(SCORES_TABLE_NAME, ["lote"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return model.score(baselines.surprises(batch_df, stores)).select(
            "*", batch_id_column(batch_id)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores.replace_partitions(score_batch(batch_df, batch_id))

    scores.create_if_missing(score_batch(events, 0))
    return LiveTable(
        runner.each_batch(SCORES_TABLE_NAME, events, process_batch), scores
    )


@job
def unusual_sale_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, test_days: int = 14
) -> DataFrame:
    """Fit baselines on the archive, train the fraud model on auditor labels, and score every event.

    Reviews from the last ``test_days`` days are held out from training, so their scores can be used to
    evaluate the model.
    """
    runner = StreamRunner.once(spark, out_dir)
    baselines = SaleBaselines.stored_in(runner.warehouse)
    model = FraudModel.stored_in(runner.warehouse)
    stores = STORE_LIST.read(spark, data_dir)
    baselines.learn(ARCHIVE.read(spark, data_dir))
    reviews = materialize(
        baselines.surprises(REVIEWED_EVENTS.read(spark, data_dir), stores)
    )
    train_cutoff = reviews.agg(date_sub(F.max("fecha_revision"), test_days)).scalar()
    model.learn(reviews.where(col("fecha_revision") <= train_cutoff))

    live_scores = monitor_anomalous_sales(
        TILL_EVENTS.stream(spark, data_dir), stores, runner
    ).result()
    scores_by_source = {"live": live_scores, "reviewed": model.score(reviews)}
    all_scores = union_all(
        df.withColumn("origen", lit(source)) for source, df in scores_by_source.items()
    )
    return all_scores.select("origen", "id_envio", "puntuacion", "fraude")
