"""Degree and PageRank for an undirected graph that may contain very large cliques.

``edges`` has one row per pair of distinct nodes ``a`` and ``b``, with its ``weight``. ``cliques`` has one
row per ``clique`` (a non-negative id) and member ``node``. A clique adds 1 to the weight between any two of its
members, but those pairs are never enumerated. Both DataFrames are read several times and should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from tillhouse.operators.components import to_bidirectional_edges
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.scratch import materialize, materialize_with_metrics

_JOINS_PER_CONVERGENCE_CHECK = 6


def compute_degrees(edges: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return the ``degree`` of every non-isolated ``node``. Members of a clique share one adjacency bitmap."""
    directed_edges = to_bidirectional_edges(edges).select("node", "neighbour")
    if cliques.isEmpty():
        return directed_edges.groupBy("node").agg(count("*").alias("degree"))

    nodes = directed_edges.select("node").union(cliques.select("node")).distinct()
    node_ids = materialize(
        OrderedGroups.of(nodes, [], ["node"]).row_number("number").rows()
    )

    def build_bitmaps(members: DataFrame, group_col: str) -> DataFrame:
        return (
            members.join(node_ids, "node")
            .groupBy(group_col, bitmap_bucket_number("number").alias("bucket"))
            .agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("bits"))
        )

    # A clique's bitmap includes the node itself, so give every node a self-loop and subtract 1 at the end.
    edge_bitmaps = build_bitmaps(
        directed_edges.union(node_ids.select("node", "node")), "neighbour"
    )
    clique_bitmaps = cliques.join(build_bitmaps(cliques, "clique"), "clique")
    return (
        union_all([edge_bitmaps.withColumnRenamed("neighbour", "node"), clique_bitmaps])
        .groupBy("node", "bucket")
        .agg(bitmap_count(bitmap_or_agg("bits")).alias("reached"))
        .groupBy("node")
        .agg((F.sum("reached") - 1).alias("degree"))
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    cliques: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    broadcast_limit: int = 1_000_000,
) -> DataFrame:
    """Return the ``rank`` of every ``node``, with transition probabilities proportional to edge weights.

    Power iteration runs until the L1 error bound is below ``tolerance``. Isolated nodes send and receive rank
    only by teleportation, so their rank has a closed form and they are excluded from the iteration.
    Up to ``broadcast_limit`` ranks are broadcast to avoid shuffling the edges; above that, a shuffle join is used.
    """
    clique_sizes, (num_hubs,) = materialize_with_metrics(
        cliques.groupBy("clique").count(), count("*")
    )
    memberships = cliques.join(clique_sizes, "clique").withColumn(
        "weight", col("count") - 1
    )
    node_totals = (
        union_all([to_bidirectional_edges(edges), memberships])
        .groupBy("node")
        .agg(F.sum("weight").alias("strength"), count("clique").alias("cliques"))
    )
    indexed_nodes, (num_nodes, num_connected) = materialize_with_metrics(
        nodes.join(node_totals, "node", "left").withColumn(
            "id", monotonically_increasing_id()
        ),
        count("*"),
        count("strength"),
    )
    connected_nodes = indexed_nodes.where(col("strength").isNotNull())
    hub_transitions = (
        materialize(_build_transitions_to_hubs(connected_nodes, cliques))
        if num_hubs
        else None
    )
    node_transitions = materialize(
        _build_transitions_to_nodes(connected_nodes, edges, cliques)
    )
    join_hint = (
        "broadcast" if num_connected + num_hubs <= broadcast_limit else "shuffle_hash"
    )
    teleport_rank = (
        (1 - damping) / (num_nodes - damping * (num_nodes - num_connected))
        if num_nodes
        else 0.0
    )

    # Uniform initial ranks give each connected component its final total, removing the slowest-decaying error.
    ranks = connected_nodes.select(
        "id", lit(teleport_rank / (1 - damping)).alias("rank")
    )
    error = float(num_connected)
    while error >= tolerance:
        for _ in range(_JOINS_PER_CONVERGENCE_CHECK // (2 if num_hubs else 1)):
            source_ranks = (
                _propagate_ranks(ranks, hub_transitions, join_hint)
                if num_hubs
                else ranks
            )
            ranks = _propagate_ranks(
                source_ranks, node_transitions, join_hint
            ).withColumn("rank", teleport_rank + damping * col("rank"))
        ranks, (delta,) = materialize_with_metrics(
            ranks, F.sum(F.abs(col("rank") - col("previous")))
        )
        error = delta * damping / (1 - damping)
    return indexed_nodes.join(ranks, "id", "left").select(
        "node", coalesce("rank", lit(teleport_rank)).alias("rank")
    )


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, join_hint: str
) -> DataFrame:
    """Sum the ranks weighted by ``share`` for each ``target``. Self-loops supply the ``previous`` rank."""
    return (
        transitions.join(ranks.select("id", "rank").hint(join_hint), "id")
        .groupBy("target")
        .agg(
            F.sum(col("share") * col("rank")).alias("rank"),
            F.max(when(col("id") == col("target"), col("rank"))).alias("previous"),
        )
        .withColumnRenamed("target", "id")
    )


def _build_hub_memberships(nodes: DataFrame, cliques: DataFrame) -> DataFrame:
    """Represent each clique's edges by a virtual ``hub``, whose negative id cannot collide with a node id."""
    return cliques.join(nodes, "node").withColumn("hub", -1 - col("clique"))


def _build_transitions_to_hubs(nodes: DataFrame, cliques: DataFrame) -> DataFrame:
    """Build the first half-step: nodes keep their rank, and each hub sums its members' per-edge contributions."""
    self_loops = nodes.select("id", col("id").alias("target"), lit(1.0).alias("share"))
    return self_loops.union(
        _build_hub_memberships(nodes, cliques).select("id", "hub", 1 / col("strength"))
    )


def _build_transitions_to_nodes(
    nodes: DataFrame, edges: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Build the second half-step: rank flows along edges, and members get hub sums minus their own contribution."""
    edge_transitions = (
        to_bidirectional_edges(edges)
        .join(nodes, "node")
        .join(
            nodes.select(col("node").alias("neighbour"), col("id").alias("target")),
            "neighbour",
        )
        .select("id", "target", (col("weight") / col("strength")).alias("share"))
    )
    from_hubs = _build_hub_memberships(nodes, cliques).select("hub", "id", lit(1.0))
    self_corrections = nodes.select("id", "id", -col("cliques") / col("strength"))
    return edge_transitions.union(from_hubs).union(self_corrections)
