"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random

import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    documents,
    generate_words,
    words_of,
    write_table,
)
from tests.support import make_dataframe, collect_sorted_tuples
from tillhouse.llm.jaccard_join import (
    drop_near_duplicates,
    join,
    link_near_duplicates,
    near_duplicate_groups,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(texts, shingle_size, threshold_percent):
    tokenized = [[word.encode().lower() for word in words_of(text)] for text in texts]
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    components = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += adjacency[node]
    return [
        (node, len(shingle_sets[node]), components[node], len(adjacency[node]))
        for node in range(len(shingle_sets))
    ]


def generate_near_duplicates(seed, count, length, vocab_size):
    """Generate texts by applying small edits to a few base texts, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_words(seed + base_index, length, vocab_size) for base_index in range(6)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = generate_words(
                rng.getrandbits(32), rng.randrange(3), vocab_size
            )
        texts.append(words)
    return [
        rng.choice([str, str.upper])(" ".join(words))
        for words in rng.sample(texts, count)
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("width", "percent", "length", "vocabulary", "tile"),
    [
        (5, 80, 90, 5000, 1024),
        (5, 80, 70, 5000, 4),
        (1, 60, 8, 14, 16),
        (2, 100, 6, 3, 8),
        (3, 30, 30, 6, 32),
    ],
)
def test_links_match_brute_force_join(spark, width, percent, length, vocabulary, tile):
    texts = (
        generate_near_duplicates(percent + tile, 250, length, vocabulary)
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
    )
    linked_df = link_near_duplicates(documents(spark, texts), width, percent, tile)
    expected = brute_force_jaccard_join(texts, width, percent)
    assert collect_sorted_tuples(linked_df, *RESULT_COLUMNS) == expected
    components_df = link_near_duplicates(
        documents(spark, texts), width, percent, tile, count_links=False
    )
    assert collect_sorted_tuples(components_df.drop("text")) == [
        row[:3] for row in expected
    ]


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[: num_shingles + 4]) for num_shingles in (100, 80, 64, 51)]
    assert collect_sorted_tuples(
        link_near_duplicates(documents(spark, texts)), *RESULT_COLUMNS
    ) == [
        (0, 100, 0, 1),
        (1, 80, 0, 2),
        (2, 64, 0, 1),
        (3, 51, 3, 0),
    ]


def test_counts_all_links_in_large_exact_and_near_duplicate_groups(spark):
    duplicate_text = " ".join(generate_words(1, 60))
    shared_prefix = " ".join(generate_words(2, 60))
    texts = [duplicate_text] * 3000 + [f"{shared_prefix} end{i}" for i in range(3000)]
    linked_df = link_near_duplicates(documents(spark, texts))
    assert collect_sorted_tuples(
        linked_df.groupBy("component_id", "n_links").count()
    ) == [(0, 2999, 3000), (3000, 2999, 3000)]


def test_comparison_count_is_linear_in_component_size(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_compare_tiles = join.compare_tiles

    def compare_tiles_spy(similarity, left_tiles, right_tiles):
        comparison_count.add(len(left_tiles))
        return original_compare_tiles(similarity, left_tiles, right_tiles)

    monkeypatch.setattr(join, "compare_tiles", compare_tiles_spy)
    shared_prefix = " ".join(generate_words(2, 60))
    docs = documents(spark, [f"{shared_prefix} end{i}" for i in range(2000)])
    assert collect_sorted_tuples(drop_near_duplicates(docs, tile=10), "doc_id") == [
        (0,)
    ]
    assert 199 <= comparison_count.value < 250


def test_compares_long_texts_without_truncation(spark):
    prefix = generate_words(3, 300_000, 10**6)
    suffixes = [generate_words(seed, 60_000, 10**6) for seed in (4, 5)]
    texts = [
        " ".join(prefix + suffixes[0]),
        " ".join(prefix + suffixes[1]),
        " ".join(prefix[9:] + suffixes[1]),
    ]
    assert collect_sorted_tuples(
        link_near_duplicates(documents(spark, texts)), "doc_id", "component_id"
    ) == [(0, 0), (1, 1), (2, 1)]


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (None, "A  B"),
        (3, "c"),
        (8, "c"),
        (1, None),
        (2, None),
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(make_dataframe(spark, DOCS_SCHEMA, rows))
    ) == [(1, None), (2, None), (3, "a b"), (3, "c")]


def test_job_matches_reference_sql(spark, tables):
    assert_job_matches_sql(spark, near_duplicate_groups, tables["sf0.01"])


def test_job_matches_reference_sql_on_edge_cases(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "É a"),
        (50, "É a"),
        (50, "ONE"),
        (51, "é A"),
        (None, "one"),
        (None, "z"),
    ]
    assert_job_matches_sql(
        spark,
        near_duplicate_groups,
        write_table(tmp_path, "documents", DOCS_SCHEMA, rows),
    )
