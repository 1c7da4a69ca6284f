"""Connected components of a graph given as an edge list, with one row per edge between distinct nodes ``a`` and ``b``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tillhouse.operators.frames import salted_lookup
from tillhouse.scratch import materialize


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed rows, from ``node`` to ``neighbour``, keeping its other columns."""
    directions = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("neighbour"))
            for src, dst in ("ab", "ba")
        )
    )
    return edges.select(
        inline(directions), *(name for name in edges.columns if name not in ("a", "b"))
    )


def connected_components(nodes: DataFrame, undirected_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node``, labelled by the component's smallest node.

    Edges are rewired until each component is a star around that node (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). Long chains take a logarithmic number of iterations, not one per edge.
    """
    edges = materialize(
        undirected_edges.select(
            greatest("a", "b").alias("child"), least("a", "b").alias("parent")
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(small_star(materialize(large_star(edges))))
    parents = edges.withColumnRenamed("child", "node")
    return nodes.join(parents, "node", "left").select(
        "node", coalesce("parent", "node").alias("component")
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent, if any. Salting handles nodes with many children."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    joined = salted_lookup(edges, grandparents, "parent", spread_by="child")
    return joined.select(
        "child", coalesce("least", "parent").alias("parent")
    ).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent. Salting handles nodes with many parents."""
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    joined = salted_lookup(edges, _get_min_parents(edges), "child", spread_by="parent")
    return joined.select(
        new_child.alias("child"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    directed_edges = to_bidirectional_edges(edges.toDF("a", "b"))
    node_stats = directed_edges.groupBy("node").agg(
        count("*").alias("links"),
        bool_or(col("neighbour") < col("node")).alias("has_parent"),
    )
    return node_stats.where(col("has_parent") & (col("links") > 1)).isEmpty()
