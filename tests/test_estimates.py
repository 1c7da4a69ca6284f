"""Tests that compare jobs with no SQL reference query against exact brute-force results."""

import math
from bisect import bisect_left, bisect_right
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, sequence, sort_array

from tests.support import (
    connect_duckdb,
    edit_distance,
    grouped,
    records,
    collect_sorted_tuples,
)
from tillhouse.plans.quality.master_data import product_name_matching
from tillhouse.plans.reports.baskets import (
    BASKET_KEYS,
    compute_product_centrality,
    compute_association_metrics,
    product_centrality,
)
from tillhouse.plans.reports.estimates import (
    approx_ticket_quantiles,
    approx_unique_customers,
    customer_reach_rollup,
)
from tillhouse.plans.reports.sampling import (
    draw_stratified_sample,
    stratified_audit_sample,
)
from tillhouse.sources.datasets import ARCHIVE, CATALOGUE, RAW_EXPORT, TILL_EVENTS
from tillhouse.streaming.customers import stream_unique_customers


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def data_dir(request, tables):
    return tables[request.param]


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    rows = records(ARCHIVE.read(spark, data_dir))
    return [
        row | {"importe": round(row["unidades"] * row["precio_unitario_gtq"], 2)}
        for row in rows
    ]


def assert_close_count(estimate, rows):
    exact = len({row["id_cliente"] for row in rows} - {None})
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_unique_customers_at_each_rollup_level(spark, data_dir, sales):
    def quarter_key(row):
        return (
            "trimestre",
            row["pais"],
            row["fecha_compra"].year,
            (row["fecha_compra"].month + 2) // 3,
        )

    groups = {("global", None, None, None): sales} | grouped(sales, quarter_key)
    groups |= grouped(sales, lambda row: ("pais", row["pais"], None, None))
    for *key, count, estimate in collect_sorted_tuples(
        approx_unique_customers(spark, data_dir)
    ):
        rows = groups.pop(tuple(key))
        assert count == len(rows)
        assert_close_count(estimate, rows)
    assert not groups


def test_customer_reach_over_trailing_calendar_days(spark, data_dir, sales):
    daily_sales = grouped(
        (row for row in sales if row["pais"] is not None),
        lambda row: (row["pais"], row["fecha_compra"].toordinal()),
    )
    reach = collect_sorted_tuples(customer_reach_rollup(spark, data_dir))
    assert len(reach) == len(daily_sales)
    for country, day, count, *estimates in reach:
        assert count == len(daily_sales[country, day.toordinal()])
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            assert_close_count(
                estimate,
                [
                    row
                    for offset in range(window_days)
                    for row in daily_sales.get((country, day.toordinal() - offset), [])
                ],
            )


def test_streaming_unique_customers_per_sliding_window(spark, data_dir):
    def window_country_key(row):
        country = row["pais"] and " ".join(
            word.capitalize() for word in row["pais"].strip(" ").split(" ")
        )
        return row["evento_ts"].timestamp() // 60 - row["back"], country

    events = [
        row for row in records(TILL_EVENTS.read(spark, data_dir)) if row["evento_ts"]
    ]
    windows = grouped(
        (row | {"back": offset} for row in events for offset in range(5)),
        window_country_key,
    )
    for start, country, count, estimate in collect_sorted_tuples(
        stream_unique_customers(spark, data_dir)
    ):
        rows = windows.pop((start.timestamp() / 60, country))
        assert count == sum(row["id_transaccion"] is not None for row in rows)
        assert_close_count(estimate, rows)
    assert not windows


def test_ticket_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, data_dir, sales
):
    groups = grouped(sales, lambda row: (row["pais"], row["categoria"]))
    for (
        country,
        category,
        count,
        min_amount,
        *quantiles,
        max_amount,
    ) in collect_sorted_tuples(approx_ticket_quantiles(spark, data_dir)):
        amounts = sorted(row["importe"] for row in groups.pop((country, category)))
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
    assert not groups


def test_sample_draws_one_percent_of_each_stratum(spark, data_dir, sales):
    def stratum_key(row):
        return row["pais"], row["categoria"]

    strata = grouped(sales, stratum_key)
    samples = grouped(records(stratified_audit_sample(spark, data_dir)), stratum_key)
    assert samples.keys() == strata.keys()
    for key, rows in samples.items():
        amounts = {row["id_transaccion"]: row["importe"] for row in strata[key]}
        id_rank_pairs = sorted(
            {row["id_transaccion"]: row["puesto"] for row in rows}.items()
        )
        assert [rank for _, rank in id_rank_pairs] == list(
            range(1, math.ceil(len(amounts) / 100) + 1)
        )
        for row in rows:
            assert (row["importe_gtq"], row["filas_estrato"]) == (
                amounts[row["id_transaccion"]],
                len(amounts),
            )
            assert row["peso"] == len(amounts) / len(rows)


def test_sample_is_deterministic_and_unbiased(spark, tables):
    archive_df = ARCHIVE.read(spark, tables["sf0.1"])
    sampled_ids = collect_sorted_tuples(
        draw_stratified_sample(archive_df), "id_transaccion"
    )
    assert (
        collect_sorted_tuples(
            draw_stratified_sample(archive_df.orderBy(desc("unidades"))),
            "id_transaccion",
        )
        == sampled_ids
    )
    for order_by in (
        "id_transaccion",
        "unidades * precio_unitario_gtq, id_transaccion",
    ):
        lower_half_ids = connect_duckdb(tables["sf0.1"]).sql(
            "SELECT id_transaccion FROM ventas_historial "
            f"QUALIFY ntile(2) OVER (PARTITION BY pais, categoria ORDER BY {order_by}) = 1"
        )
        assert (
            0.45
            < len(set(lower_half_ids.fetchall()) & set(sampled_ids)) / len(sampled_ids)
            < 0.55
        )


def test_centrality_matches_exact_pagerank(spark, data_dir, sales):
    valid_rows = [
        row
        for row in sales
        if all(row[name] is not None for name in (*BASKET_KEYS, "producto"))
    ]
    product_index = {
        name: index
        for index, name in enumerate(sorted({row["producto"] for row in valid_rows}))
    }
    cooccurrence = np.zeros((len(product_index), len(product_index)))
    for rows in grouped(
        valid_rows, lambda row: tuple(row[name] for name in BASKET_KEYS)
    ).values():
        for pair in permutations({product_index[row["producto"]] for row in rows}, 2):
            cooccurrence[pair] += 1
    transition_weights = cooccurrence + ~cooccurrence.any(axis=0)
    ranks = np.linalg.solve(
        np.eye(len(product_index))
        - 0.85 * transition_weights / transition_weights.sum(axis=0),
        np.ones(len(product_index)),
    )

    actual = collect_sorted_tuples(product_centrality(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        zip(product_index, np.count_nonzero(cooccurrence, axis=0), strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(
        list(ranks / ranks.sum()), abs=1e-9
    )


def test_fuzzy_matching_suggests_closest_catalogue_name(spark, data_dir):
    catalogue_names = {
        name
        for (name,) in collect_sorted_tuples(
            CATALOGUE.read(spark, data_dir), "producto"
        )
    }
    rows_by_name = grouped(
        records(RAW_EXPORT.read(spark, data_dir)),
        lambda row: (row["producto"] or "").strip(" "),
    )
    expected = []
    for name in sorted(rows_by_name.keys() - catalogue_names - {""}):
        # Two edits add at most two new characters, so prefiltering skips most edit distance computations.
        candidates = [
            entry
            for entry in catalogue_names
            if len(set(name.lower()) - set(entry.lower())) <= 2
            and len(name) <= len(entry) + 2
        ]
        distance, best_match = min(
            (
                (edit_distance(name.lower(), entry.lower()), entry)
                for entry in candidates
            ),
            default=(3, None),
        )
        expected.append(
            (
                name,
                len(rows_by_name[name]),
                *((best_match, distance) if distance <= 2 else (None, None)),
            )
        )
    assert collect_sorted_tuples(product_name_matching(spark, data_dir)) == expected


def test_large_basket_is_not_exploded_into_pairs(spark):
    basket_size = 50_000
    product_names = sort_array(sequence(lit(1), lit(basket_size)).cast("array<string>"))
    baskets_df = spark.range(2).select("id", product_names.alias("items"))
    centrality_df = compute_product_centrality(baskets_df)
    assert collect_sorted_tuples(
        centrality_df.groupBy(
            "vecinos", F.round(col("centralidad") * basket_size, 6)
        ).count()
    ) == [(basket_size - 1, 1, basket_size)]
    assert compute_association_metrics(baskets_df).count() == 0
