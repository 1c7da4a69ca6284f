"""Test the generic operators against brute-force results on inputs with hot keys, nulls and extreme values."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    edit_distance,
    make_dataframe,
    records,
    settings,
    collect_sorted_tuples,
)
from tillhouse.operators.centrality import compute_degrees, pagerank
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_cooccurrences
from tillhouse.operators.frames import salted_lookup
from tillhouse.operators.fuzzy import fuzzy_match_names
from tillhouse.operators.gaps import find_missing_ranges
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.quantiles import exact_percentiles
from tillhouse.operators.ranking import keep_first

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def test_keep_first_selects_minimum_row_with_nulls_first(spark):
    rows = [
        (1, "b", 1),
        (1, "a", 9),
        (1, "a", 2),
        (2, "z", 1),
        (2, None, 5),
        (None, "y", 1),
        (None, "x", 1),
    ]
    deduplicated_df = keep_first(
        make_dataframe(spark, "k long, a string, b long", rows), ["k"]
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (None, "x", 1),
        (1, "a", 2),
        (2, None, 5),
    ]


def test_salted_lookup_matches_left_join(spark):
    df = make_dataframe(
        spark, "n long, key long", [(n, [1, 1, None, n][n % 4]) for n in range(200)]
    )
    lookup_df = make_dataframe(
        spark,
        "key long, label string",
        [(1, "hot"), (7, "rare"), (999, "unused"), (None, "never")],
    )
    assert collect_sorted_tuples(
        salted_lookup(df, lookup_df, "key", spread_by="n")
    ) == collect_sorted_tuples(df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("hot_keys", [[], [1], [1, 7, 11, 999]])
def test_salted_lookup_scans_input_once_with_explicit_hot_keys(spark, hot_keys):
    df = spark.range(200).selectExpr(
        "id AS n", "array(1, 1, NULL, id)[int(id % 4)] AS key"
    )
    lookup_df = make_dataframe(
        spark,
        "key long, label string",
        [(1, "hot"), (7, "rare"), (999, "unused"), (None, "never")],
    )
    result_df = salted_lookup(
        df, lookup_df, "key", spread_by="n", salts=4, hot=col("key").isin(hot_keys)
    )
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("Range") == 1
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", "left")
    )


def test_ordered_groups_propagate_results_across_slices_of_skewed_group(spark):
    rng = Random(1)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", f"k{n % 40}"]), n, rng.randint(-9, 9))
        for n in range(900)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        groups = OrderedGroups.of(
            make_dataframe(spark, "key string, place long, v long", rows),
            ["key"],
            ["place"],
        )
    assert groups.sliced.where("key = 'hot'").select("_slice").distinct().count() > 3

    expected = set()
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        running_sums = list(accumulate(row[2] for row in group_rows))
        for n, row in enumerate(group_rows):
            expected.add(
                (
                    *row,
                    n + 1,
                    running_sums[n],
                    max(running_sums[:n], default=None),
                    group_rows[n + 1][2] if group_rows[n + 1 :] else None,
                )
            )
    result = (
        groups.row_number("n")
        .running_sum("s", col("v"))
        .max_before("m", col("s"))
        .next_value("x", col("v"))
    )
    assert set(collect_sorted_tuples(result.rows())) == expected


@pytest.mark.concurrent
@pytest.mark.parametrize("sort_limit", [1, 1 << 20])
def test_exact_percentiles_match_full_sort(spark, sort_limit):
    rng = Random(2)
    groups = {
        "spread": [rng.randint(LONG_MIN, LONG_MAX) for _ in range(300)],
        "dense": [10**15 + rng.randrange(10**9) for _ in range(300)],
        "extreme": [LONG_MIN, LONG_MIN + 1, LONG_MAX - 1, LONG_MAX],
        "tied": [0] * 99 + [5],
        None: [-7],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        make_dataframe(spark, "key string, v long", rows),
        ["key"],
        "v",
        percentiles,
        sort_limit,
    )
    assert set(collect_sorted_tuples(result_df)) == {
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    }


def test_finds_missing_ranges_across_word_and_block_boundaries(spark):
    rng = Random(3)
    boundary_values = [
        sign * 2**bits + offset
        for sign in (-1, 1)
        for bits in (6, 16, 22, 32, 42, 48, 62)
        for offset in (-2, -1, 0, 3)
    ]
    values = [
        *boundary_values,
        LONG_MIN,
        LONG_MAX,
        *range(129, 320),
        *rng.choices(range(-400, 2000), k=1500),
    ]
    gaps_df = find_missing_ranges(
        make_dataframe(spark, "v long", [(value,) for value in [*values, None]]), "v"
    )
    assert collect_sorted_tuples(gaps_df) == [
        (a + 1, b - 1) for a, b in pairwise(sorted(set(values))) if b - a > 1
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_match_finds_nearest_entry_within_max_distance(spark, max_distance):
    rng = Random(4)
    entries, names = (
        {"".join(rng.choices("abÁá🥑", k=rng.randint(1, 9))) for _ in range(n)}
        for n in (60, 400)
    )
    matches_df = fuzzy_match_names(
        make_dataframe(spark, "name string", [(n,) for n in names]),
        make_dataframe(spark, "entry string", [(e,) for e in entries]),
        max_distance,
    )
    best_matches = {
        name: min(
            (edit_distance(name.lower(), entry.lower()), entry) for entry in entries
        )
        for name in names
    }
    assert collect_sorted_tuples(matches_df) == sorted(
        (name, entry, distance)
        for name, (distance, entry) in best_matches.items()
        if distance <= max_distance
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("at_least", [1, 3])
def test_cooccurrence_counts_are_exact_with_tiling(spark, at_least):
    rng = Random(5)
    itemsets = [sorted(rng.sample(range(30), rng.randrange(12))) for _ in range(80)] + [
        list(range(50))
    ] * 2
    result_df = count_cooccurrences(
        make_dataframe(spark, "id long, items array<long>", enumerate(itemsets)),
        at_least,
        tile=4,
    )
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    assert collect_sorted_tuples(result_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= at_least
    )


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("groups", "broadcast_limit"),
    [([], 0), ([range(5, 25), range(20, 40), range(20, 40)], 100)],
)
def test_degrees_and_pagerank_match_dense_matrix_solution(
    spark, groups, broadcast_limit
):
    rng, num_nodes = Random(6), 44
    edges = [(a, b, rng.randint(1, 9)) for a, b in combinations(range(9), 2)] + [
        (0, 9, 1),
        (40, 41, 4),
    ]
    adjacency = np.zeros((num_nodes, num_nodes))
    for a, b, weight in edges + [
        (*pair, 1) for group in groups for pair in combinations(group, 2)
    ]:
        adjacency[[a, b], [b, a]] += weight
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in adjacency
        ]
    )
    expected_ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges_df = make_dataframe(spark, "a long, b long, weight long", edges)
    cliques_df = make_dataframe(
        spark,
        "clique long, node long",
        [(n, node) for n, group in enumerate(groups) for node in group],
    )
    expected_degrees = enumerate(np.count_nonzero(adjacency, axis=1))
    assert collect_sorted_tuples(compute_degrees(edges_df, cliques_df)) == [
        (node, degree) for node, degree in expected_degrees if degree
    ]
    ranks = collect_sorted_tuples(
        pagerank(
            spark.range(num_nodes).toDF("node"),
            edges_df,
            cliques_df,
            broadcast_limit=broadcast_limit,
        )
    )
    assert np.abs([rank for _, rank in ranks] - expected_ranks).sum() < 1e-9


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = Random(7)
    nodes = rng.sample(range(1000), 260)
    chain = nodes[:200]
    star = nodes[200:240]
    ring = nodes[240:257]
    isolated = nodes[257:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise([*ring, ring[0]]),
    ]
    components_df = connected_components(
        make_dataframe(spark, "node long", [(n,) for n in nodes]),
        make_dataframe(spark, "a long, b long", edges),
    )
    nodes_by_component = defaultdict(set)
    for row in records(components_df):
        nodes_by_component[row["component"]].add(row["node"])
    assert nodes_by_component == {
        min(component): set(component)
        for component in (chain, star, ring, *([n] for n in isolated))
    }


@pytest.mark.parametrize("hub", [-1, 5000], ids=["least", "greatest"])
def test_star_graph_with_duplicate_edges_forms_one_component(spark, hub):
    leaves_df = spark.range(5000).toDF("node")
    edges_df = leaves_df.select(
        col("node").alias("a"), lit(hub).cast("long").alias("b")
    )
    components_df = connected_components(leaves_df, edges_df.union(edges_df))
    assert collect_sorted_tuples(components_df.groupBy("component").count()) == [
        (min(hub, 0), 5000)
    ]
