"""Customer segmentation by share of spend per category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
)

from tillhouse.functions.money import from_cents
from tillhouse.operators.clustering import cluster_profiles, share_profile
from tillhouse.operators.frames import filter_not_null
from tillhouse.plans.reports.revenue import aggregate_sales
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE


def segment_customers(sales: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each customer's spend, segment and squared distance from the segment centroid."""
    category_spend = aggregate_sales(
        filter_not_null(sales, "id_cliente", "categoria"), "id_cliente", "categoria"
    )
    profiles = category_spend.groupBy("id_cliente").agg(
        from_cents(F.sum("centavos")).alias("gasto_gtq"),
        share_profile("categoria", "centavos").alias("profile"),
    )
    members = cluster_profiles(materialize(profiles), "id_cliente", num_segments)

    # Each member's shares sum to 1, so the sum of all shares in a segment equals its member count.
    mean_share = col("mass") / F.sum("mass").over(Window.partitionBy("cluster"))
    centroids = materialize(
        members.select("cluster", inline("profile"))
        .groupBy("cluster", "feature")
        .agg(F.sum("share").alias("mass"))
        .withColumn("mean", mean_share)
        .groupBy("cluster")
        .agg(
            map_from_entries(collect_list(struct("feature", "mean"))).alias("centre"),
            F.sum(col("mean") ** 2).alias("centre_length"),
        )
    )
    # |p - c|^2 = |c|^2 + the sum of p * (p - 2c) over the categories that the customer bought.
    squared_distance = aggregate(
        "profile",
        col("centre_length"),
        lambda acc, entry: acc
        + entry.share * (entry.share - 2 * col("centre")[entry.feature]),
    )
    return members.join(centroids, "cluster").select(
        "id_cliente",
        "gasto_gtq",
        col("cluster").alias("segmento"),
        greatest(squared_distance, lit(0.0)).alias("distancia"),
    )


@job
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments with similar spending patterns, for campaign targeting."""
    return segment_customers(ARCHIVE.read(spark, data_dir))
