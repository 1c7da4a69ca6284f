"""Deterministic k-means clustering of share profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    inline,
    lit,
    rint,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.operators.ordered import OrderedGroups
from tillhouse.scratch import materialize, materialize_with_metrics

_ROWS_PER_TASK = 250_000
_MIN_TASKS = 8
_GRID_RESOLUTION = 1 << 16


def share_profile(feature_col: str, amount_col: str) -> Column:
    """Aggregate one row per feature into a sorted array of each ``feature`` and its ``share`` of the total."""
    entries = sort_array(
        collect_list(
            struct(col(feature_col).alias("feature"), col(amount_col).alias("amount"))
        )
    )
    total = F.sum(amount_col)
    return transform(
        entries,
        lambda entry: struct(
            entry.feature.alias("feature"), (entry.amount / total).alias("share")
        ),
    )


def cluster_profiles(
    profiles: DataFrame,
    key: str,
    num_clusters: int,
    weight: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a ``cluster`` from 0 to ``num_clusters - 1`` to materialized rows whose ``profile`` is a ``share_profile``.

    Identical profiles share a cluster, and no cluster is empty unless there are fewer distinct profiles than
    clusters. ``key`` uniquely identifies a row. Vectors are sparse, with one dimension per feature.

    The result is independent of row order and hardware: rows are partitioned by content, and shares are
    rounded to a binary grid so that their sums are exact in any order.
    """
    shares = profiles.select(key, inline("profile"))
    numbered = OrderedGroups.of(
        shares.select("feature").distinct(), [], ["feature"]
    ).row_number("axis")
    feature_index, (num_features,) = materialize_with_metrics(
        numbered.rows(), count("*")
    )
    coordinate = struct(
        (col("axis") - 1).alias("axis"), _round_to_grid(col("share")).alias("share")
    )
    vectors = (
        shares.join(feature_index, "feature")
        .groupBy(key)
        .agg(sort_array(collect_list(coordinate)).alias("point"))
    )
    points = materialize(
        profiles.join(vectors, key).withColumn(
            "weight", lit(1) if weight is None else weight
        )
    )
    assigned = _k_means(points, num_features, num_clusters, seed)
    clustered, (used_clusters,) = materialize_with_metrics(
        assigned.select(*profiles.columns, "cluster"), collect_set("cluster")
    )
    for empty_cluster in sorted(set(range(num_clusters)) - set(used_clusters)):
        clustered = _fill_empty_cluster(clustered, empty_cluster)
    return clustered


def _k_means(
    points: DataFrame, num_features: int, num_clusters: int, seed: int
) -> DataFrame:
    """Fit weighted k-means and add the ``cluster`` of each ``point``."""
    distinct_points, (num_points,) = materialize_with_metrics(
        points.groupBy("point").agg(F.sum("weight").alias("weight")), count("*")
    )
    if num_points < 2:
        return points.withColumn("cluster", lit(0))
    features = _sparse_vector(num_features, col("point.axis"), col("point.share"))
    num_partitions = max(_MIN_TASKS, num_points // _ROWS_PER_TASK)
    training = distinct_points.repartition(
        num_partitions, "point"
    ).sortWithinPartitions("point")
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=15,
        weightCol="weight",
        predictionCol="cluster",
    )
    model = kmeans.fit(training.withColumn("features", features))
    return model.transform(points.withColumn("features", features))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector by parsing its serialized form from JSON, as no built-in function creates one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


def _round_to_grid(share: Column) -> Column:
    return rint(share * _GRID_RESOLUTION) / _GRID_RESOLUTION


def _fill_empty_cluster(clustered: DataFrame, empty_cluster: int) -> DataFrame:
    """Reassign one profile to an empty cluster from a cluster with several distinct profiles, if there is one."""
    profile_to_move = (
        clustered.groupBy("cluster")
        .agg(F.min("profile").alias("least"), F.max("profile").alias("greatest"))
        .where(col("least") != col("greatest"))
        .agg(F.max("greatest"))
    )
    new_cluster = when(
        col("profile") == profile_to_move.scalar(), empty_cluster
    ).otherwise(col("cluster"))
    return materialize(clustered.withColumn("cluster", new_cluster))
