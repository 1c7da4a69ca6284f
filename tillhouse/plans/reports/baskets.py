"""Market basket analysis. A basket is what one customer bought in one store on one day."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from tillhouse.operators.centrality import compute_degrees, pagerank
from tillhouse.operators.components import to_bidirectional_edges, connected_components
from tillhouse.operators.cooccurrence import count_items, count_cooccurrences
from tillhouse.operators.frames import filter_not_null
from tillhouse.registry import job
from tillhouse.scratch import materialize
from tillhouse.sources.datasets import ARCHIVE

BASKET_KEYS = ("id_cliente", "fecha_compra", "pais", "sucursal")

# Co-occurrence in fewer baskets than this is treated as noise.
MIN_SHARED_BASKETS = 3


def build_baskets(sales: DataFrame) -> DataFrame:
    """Materialize one row per basket, with its distinct products in a sorted ``items`` array.

    Products are deduplicated before the shuffle, so a basket's size is bounded by the number of distinct
    products regardless of its line count.
    """
    lines = filter_not_null(sales, *BASKET_KEYS, "producto")
    return materialize(
        lines.groupBy(*BASKET_KEYS).agg(
            sort_array(collect_set("producto")).alias("items")
        )
    )


def _count_frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Count the baskets with both products of a frequent pair (``shared``) and each (``with_a``, ``with_b``)."""
    item_counts = count_items(baskets)
    pairs = count_cooccurrences(baskets, min_count)
    return pairs.join(item_counts.toDF("a", "with_a"), "a").join(
        item_counts.toDF("b", "with_b"), "b"
    )


def compute_association_metrics(
    baskets: DataFrame, min_count: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Compute support, confidence in both directions and lift for each frequent product pair."""
    total = baskets.agg(count("*")).scalar()
    pair_count = col("shared")
    return _count_frequent_pairs(baskets, min_count).select(
        col("a").alias("producto_a"),
        col("b").alias("producto_b"),
        pair_count.alias("cestas"),
        (pair_count / total).alias("soporte"),
        (pair_count / col("with_a")).alias("confianza_ab"),
        (pair_count / col("with_b")).alias("confianza_ba"),
        (
            pair_count.cast("double")
            * total
            / (col("with_a").cast("double") * col("with_b"))
        ).alias("lift"),
    )


@job
def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between pairs of products."""
    return compute_association_metrics(build_baskets(ARCHIVE.read(spark, data_dir)))


def mine_frequent_itemsets(
    baskets: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_count: int = MIN_SHARED_BASKETS,
) -> DataFrame:
    """Mine frequent itemsets of two or more products with parallel FP-growth."""
    is_multi_item = size("items") > 1
    total, multi_item_count = baskets.agg(count("*"), count_if(is_multi_item)).first()
    required_count = max(min_count, math.ceil(total * min_support))
    if required_count > multi_item_count:
        itemsets = baskets.select("items", lit(0).cast("long").alias("freq")).limit(0)
    else:
        # FP-growth converts the support fraction back to a count; subtracting 0.5 absorbs the rounding error.
        fp_growth = FPGrowth(
            minSupport=(required_count - 0.5) / multi_item_count,
            numPartitions=int(
                baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
            ),
        )
        itemsets = fp_growth.fit(baskets.where(is_multi_item)).freqItemsets
    return itemsets.where(is_multi_item).select(
        sort_array("items").alias("productos"),
        size("items").alias("tamano"),
        col("freq").alias("cestas"),
        (col("freq") / total).alias("soporte"),
    )


@job
def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product combinations, of any size, that occur in at least 0.5% of baskets."""
    return mine_frequent_itemsets(build_baskets(ARCHIVE.read(spark, data_dir)))


def _product_nodes(baskets: DataFrame) -> DataFrame:
    return baskets.select(explode("items").alias("node")).distinct()


def compute_product_centrality(
    baskets: DataFrame, max_pairwise_size: int = 256
) -> DataFrame:
    """Compute each product's degree and PageRank, with edges weighted by co-occurrence count.

    Small baskets are aggregated into pairwise edges. Larger ones are kept as cliques, at a cost linear in
    their size.
    """
    is_large = size("items") > max_pairwise_size
    edges = materialize(
        count_cooccurrences(baskets.where(~is_large)).withColumnRenamed(
            "shared", "weight"
        )
    )
    large_baskets = baskets.where(is_large).withColumn(
        "clique", monotonically_increasing_id()
    )
    cliques = materialize(
        large_baskets.select("clique", explode("items").alias("node"))
    )
    return (
        pagerank(_product_nodes(baskets), edges, cliques)
        .join(compute_degrees(edges, cliques), "node", "left")
        .select(
            col("node").alias("producto"),
            coalesce("degree", lit(0)).alias("vecinos"),
            col("rank").alias("centralidad"),
        )
    )


@job
def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the co-purchase graph."""
    return compute_product_centrality(build_baskets(ARCHIVE.read(spark, data_dir)))


def find_affinity_groups(
    baskets: DataFrame, min_percent: int = 5, min_count: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Group products into connected components, each labelled with its minimum product name.

    A frequent pair forms an edge if its Jaccard similarity (baskets with both products over baskets with
    either) is at least ``min_percent`` %.
    """
    union_count = col("with_a") + col("with_b") - col("shared")
    similar_pairs = _count_frequent_pairs(baskets, min_count).where(
        col("shared") * 100 >= union_count * min_percent
    )
    edges = materialize(similar_pairs.select("a", "b"))
    components = connected_components(_product_nodes(baskets), edges)
    component_sizes = components.groupBy("component").agg(count("*").alias("tamano"))
    return (
        components.join(component_sizes, "component")
        .join(to_bidirectional_edges(edges).groupBy("node").count(), "node", "left")
        .select(
            col("node").alias("producto"),
            col("component").alias("grupo"),
            "tamano",
            coalesce("count", lit(0)).alias("enlaces"),
        )
    )


@job
def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are often bought together, for shelf placement or promotions."""
    return find_affinity_groups(build_baskets(ARCHIVE.read(spark, data_dir)))
