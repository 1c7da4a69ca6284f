"""Product recommendations based on purchases by similar customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    lit,
    row_number,
    sequence,
    size,
)

from tillhouse.operators.clustering import cluster_profiles, share_profile
from tillhouse.operators.frames import filter_not_null
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.models.holdout import get_latest_sale_date, with_age_in_days
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE, CATALOGUE

# Pseudo-count of members used to smooth each cluster's purchase rates towards the overall rates.
_PRIOR_MEMBERS = 50


def recommend(
    sales: DataFrame, catalogue: DataFrame, top_k: int = 5, groups: int = 12
) -> DataFrame:
    """Recommend ``top_k`` unpurchased catalogue products per customer, ranked by their cluster's purchase rate.

    Customers are clustered by the categories of the products they have bought, and the whole catalogue is ranked
    for each cluster. A customer who has bought n products needs only the top n + ``top_k`` as candidates, which
    avoids a cross join between customers and the catalogue.
    """
    purchases = (
        filter_not_null(sales, "id_cliente")
        .select("id_cliente", "producto")
        .join(catalogue, "producto")
    )
    customers = materialize(
        purchases.groupBy("id_cliente", "categoria")
        .agg(collect_set("producto").alias("comprados"))
        .withColumn("productos", size("comprados"))
        .groupBy("id_cliente")
        .agg(
            flatten(collect_list("comprados")).alias("comprados"),
            share_profile("categoria", "productos").alias("profile"),
        )
    )
    members = cluster_profiles(
        customers, "id_cliente", groups, weight=size("comprados")
    )
    rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("puntuacion"), "producto")
    )
    product_rankings = materialize(
        _purchase_rates(members, catalogue, groups).withColumn("lugar", rank)
    )
    candidates = (
        members.withColumn(
            "lugar", explode(sequence(lit(1), size("comprados") + top_k))
        )
        .join(product_rankings, ["cluster", "lugar"])
        .where(~array_contains("comprados", col("producto")))
    )
    recommendations = top_n_per_group(
        candidates, ["id_cliente"], ["lugar"], top_k, "puesto"
    )
    return recommendations.select("id_cliente", "puesto", "producto", "puntuacion")


def _purchase_rates(members: DataFrame, catalogue: DataFrame, groups: int) -> DataFrame:
    """Compute the smoothed share of each cluster's members who have bought each catalogue product."""
    buyer_counts = (
        members.select("cluster", explode("comprados").alias("producto"))
        .groupBy("cluster", "producto")
        .count()
    )
    cluster_sizes = members.groupBy("cluster").agg(count("*").alias("miembros"))
    product_window = Window.partitionBy("producto")
    overall_rate = F.sum("count").over(product_window) / F.sum("miembros").over(
        product_window
    )
    smoothed_rate = (col("count") + _PRIOR_MEMBERS * overall_rate) / (
        col("miembros") + _PRIOR_MEMBERS
    )
    return (
        catalogue.select("producto", explode(lit(list(range(groups)))).alias("cluster"))
        .join(cluster_sizes, "cluster")
        .join(buyer_counts, ["cluster", "producto"], "left")
        .fillna(0, "count")
        .select("cluster", "producto", smoothed_rate.alias("puntuacion"))
    )


def backtest_recommendations(
    sales: DataFrame, catalogue: DataFrame, test_days: int = 90
) -> DataFrame:
    """Generate recommendations with the last ``test_days`` days held out, and flag those bought in that period."""
    sales_with_age = with_age_in_days(sales, get_latest_sale_date(sales))
    is_holdout = col("edad") < test_days
    holdout_purchases = (
        sales_with_age.where(is_holdout)
        .select("id_cliente", "producto", lit(True).alias("acierto"))
        .distinct()
    )
    return (
        recommend(sales_with_age.where(~is_holdout), catalogue)
        .join(holdout_purchases, ["id_cliente", "producto"], "left")
        .select(
            "id_cliente",
            "puesto",
            "producto",
            "puntuacion",
            col("acierto").isNotNull().alias("acierto"),
        )
    )


@job
def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer, and evaluate them against the last 90 days."""
    return backtest_recommendations(
        ARCHIVE.read(spark, data_dir), CATALOGUE.read(spark, data_dir)
    )
