"""Tests for sparse suffix array deduplication, checked against a brute-force window count."""

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_spans_removed,
    find_repeated_positions,
    documents,
    generate_overlapping_texts,
    generate_words,
    read_input_rows,
)
from tests.support import make_dataframe, collect_sorted_tuples
from tillhouse.llm.suffix_dedup import (
    MinimiserScheme,
    remove_repeated_passages,
    repeated_passage_removal,
    deduplicate_passages,
)
from tillhouse.llm.support.corpus import Corpus
from tillhouse.llm.support.words import Words


def test_minimisers_are_sparse_and_cover_each_window_exactly_once():
    positions, _, min_offsets, max_offsets = MinimiserScheme(50, 25).select(
        Words.of(pa.array([" ".join(generate_words(0, 5000))]))
    )
    window_starts = [
        pos - offset
        for pos, *bounds in zip(positions, min_offsets, max_offsets + 1, strict=True)
        for offset in range(*bounds)
    ]
    assert sorted(window_starts) == list(range(5000 - 49))
    assert len(positions) < 500 and min_offsets.min() >= 0 and max_offsets.max() <= 25


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("length", "head", "vocabulary", "keep_first"),
    [(50, None, 5000, True), (12, 3, 2, True), (9, 8, 3, False), (7, 1, 30, True)],
)
def test_removes_exactly_the_words_in_repeated_passages(
    spark, length, head, vocabulary, keep_first
):
    texts = (
        generate_overlapping_texts(length, 80, 3 * length, vocabulary) + EDGE_CASE_TEXTS
    )
    result = remove_repeated_passages(documents(spark, texts), length, head, keep_first)
    assert_spans_removed(
        result, texts, find_repeated_positions(texts, length, keep_first)
    )
    assert collect_sorted_tuples(result, "doc_id", "n_repeated") == list(
        enumerate(map(len, find_repeated_positions(texts, length)))
    )


@pytest.mark.parametrize(("count", "buckets"), [(60, 7), (600, 7), (12_000, 1)])
def test_finds_matches_across_buckets_and_ranges(spark, monkeypatch, count, buckets):
    monkeypatch.setattr(Corpus, "buckets", buckets)
    passage = generate_words(1, 8)
    texts = [
        " ".join(
            generate_words(seed, 9, 2) + passage + generate_words(seed + count, 9, 2)
        )
        for seed in range(count)
    ]
    result = remove_repeated_passages(documents(spark, texts), 16, 4)
    assert_spans_removed(
        result, texts, find_repeated_positions(texts, 16, keep_first=True)
    )


def test_finds_duplicate_at_end_of_long_text(spark):
    words = generate_words(3, 700_000, 10**6)
    texts = [" ".join(words[-50:]), " ".join(words), " ".join(words[:49])]
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "n_removed"
    ) == [
        (0, 0),
        (1, 50),
        (2, 0),
    ]


def test_deduplicates_rows_and_keeps_null_or_empty_texts(spark):
    text = " ".join(generate_words(4, 60))
    docs = make_dataframe(
        spark,
        DOCS_SCHEMA,
        [(None, text + " more"), (5, text), (5, text), (6, None), (7, "")],
    )
    assert collect_sorted_tuples(deduplicate_passages(docs)) == [
        (None, "more"),
        (5, text),
        (6, None),
        (7, ""),
    ]


def test_job_removes_expected_spans_from_input_documents(spark, tables):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(tables["sf0.01"]), key=lambda row: row["doc_id"]
        )
    ]
    assert_spans_removed(
        repeated_passage_removal(spark, tables["sf0.01"]),
        texts,
        find_repeated_positions(texts, 50, True),
    )
