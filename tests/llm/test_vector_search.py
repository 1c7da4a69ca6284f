"""Tests for vector approximation file (VA-file) search, checked against brute-force scoring."""

import math

import numpy as np
import pytest

from tests.llm.corpora import assert_job_matches_sql, write_table
from tests.support import make_dataframe, collect_sorted_tuples
from tillhouse.llm.support.tasks import prepare_workers
from tillhouse.llm.vector_search import nearest_embeddings, top_inner_products
from tillhouse.llm.vector_search.blocks import ApproximationFile, find_top_k_with_bounds
from tillhouse.llm.vector_search.search import InnerProductSearch

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("spread", "unit", "bits", "block_values"),
    [(200, 1, 6, 1 << 21), (1, 1, 1, 100), (40, 0.25, 3, 500)],
)
def test_top_k_is_exact_and_breaks_ties_by_lowest_id(
    spark, spread, unit, bits, block_values
):
    matrix = np.random.default_rng(bits).integers(-spread, spread + 1, (400, 6)) * unit
    matrix[100:230], matrix[10] = matrix[0], 0
    schema = (
        INTEGER_VECTOR_SCHEMA if unit == 1 else "vec_id long, embedding array<float>"
    )
    vectors = make_dataframe(spark, schema, list(enumerate(matrix.tolist())))
    expected = []
    for query_id in range(0, 400, 10):
        scores = matrix @ matrix[query_id]
        top_ids = sorted(
            set(range(400)) - {query_id},
            key=lambda vec_id, scores=scores: (-scores[vec_id], vec_id),
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    assert (
        collect_sorted_tuples(
            top_inner_products(
                vectors, vectors.where("vec_id % 10 = 0"), 5, bits, block_values
            )
        )
        == expected
    )


def test_cell_bounds_contain_all_scores_and_prune_most_candidates():
    vectors = np.random.default_rng(0).normal(size=(5000, 32))
    query, scored_ids = vectors[0], []
    centres, radii = ApproximationFile.of(vectors, 6).boxes()
    lower, upper = (-centres @ query + sign * radii @ np.abs(query) for sign in (-1, 1))
    assert ((lower <= -vectors @ query) & (-vectors @ query <= upper)).all()
    top_ids, _ = find_top_k_with_bounds(
        np.arange(5000),
        lower,
        upper,
        lambda ids: scored_ids.extend(ids) or vectors[ids] @ query,
        5,
    )
    assert top_ids.tolist() == np.argsort(-vectors @ query)[:5].tolist()
    assert len(scored_ids) < 100 and (np.diff(lower[scored_ids]) >= 0).all()


def test_query_prunes_most_blocks_when_a_third_of_vectors_are_duplicates(spark):
    matrix = np.random.default_rng(0).integers(-200, 200, (6000, 16))
    matrix[::3] = 2 * matrix[0]
    vectors = make_dataframe(
        spark, INTEGER_VECTOR_SCHEMA, list(enumerate(matrix.tolist()))
    )
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    prepare_workers(spark)
    search = InnerProductSearch(k=3, bits=6, block_values=1600, kind="long")
    blocks_df, num_blocks = search.in_blocks(vectors, 16)
    visits = search.visits(search.scans(blocks_df, num_blocks, queries, batches=2))
    visit_counts = [
        count for _, count in collect_sorted_tuples(visits.groupBy("query_id").count())
    ]
    assert (
        num_blocks > 40
        and len(visit_counts) == 120
        and max(visit_counts) < num_blocks / 2
    )


def test_ignores_extra_columns_and_returns_no_rows_for_empty_input(spark):
    extra_columns = ["block", "copy", "limit", "query_id", "rank", "score"]
    vectors = make_dataframe(
        spark, INTEGER_VECTOR_SCHEMA, [(0, [1]), (1, [2])]
    ).selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))
    higher_dim_queries = make_dataframe(spark, INTEGER_VECTOR_SCHEMA, [(7, [3, 9])])
    assert collect_sorted_tuples(top_inner_products(vectors, higher_dim_queries)) == [
        (7, 1, 1, 6),
        (7, 2, 0, 3),
    ]
    assert top_inner_products(vectors.limit(0), vectors).isEmpty()
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()


def test_handles_edge_case_embeddings(spark):
    rows = [
        (0, [2, 1]),
        (1, [3]),
        (1, [3]),
        (1, [4]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    vectors = make_dataframe(
        spark, INTEGER_VECTOR_SCHEMA, [*rows, (5, [2**62, 2**62]), (6, [2**61, 1])]
    )
    assert collect_sorted_tuples(
        top_inner_products(vectors, vectors.where("vec_id = 0"))
    ) == [
        (0, 1, 5, 2**63 - 1),
        (0, 2, 6, 2**62 + 1),
        (0, 3, 1, 6),
        (0, 4, 2, 0),
    ]


def test_job_matches_reference_sql(spark, tables):
    assert_job_matches_sql(spark, nearest_embeddings, tables["sf0.1"], "embeddings")


@pytest.mark.parametrize("count", [0, 1, 8])
def test_job_matches_reference_sql_on_edge_cases(spark, tmp_path, count):
    rows = [
        (0, [0.5, -0.001]),
        (50, [math.nan, 1.0]),
        (100, None),
        (150, [0.0, 0.0]),
        (1, [math.inf, 0.0]),
    ]
    rows += [(2, [None, 1.0]), (3, [-0.3, 7.0]), (-50, [0.5, -0.001])]
    data_dir = write_table(
        tmp_path, "embeddings", "vec_id long, embedding array<float>", rows[:count]
    )
    assert_job_matches_sql(spark, nearest_embeddings, data_dir, "embeddings")
