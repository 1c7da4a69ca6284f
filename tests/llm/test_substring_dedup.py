"""Tests for substring deduplication by length doubling, checked against a brute-force window count."""

import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_spans_removed,
    assert_job_matches_sql,
    find_repeated_positions,
    documents,
    generate_overlapping_texts,
    generate_words,
    write_table,
)
from tests.support import collect_sorted_tuples
from tillhouse.llm.substring_dedup import (
    doubling_lengths,
    remove_repeated_windows,
    repeated_window_removal,
)


@pytest.mark.parametrize(
    ("window", "shortest", "lengths"),
    [(35, 8, [9, 18, 35]), (8, 1, [1, 2, 4, 8]), (5, 8, [5]), (1, 1, [1])],
)
def test_lengths_double_up_to_window_size(window, shortest, lengths):
    assert doubling_lengths(window, shortest) == lengths


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("window", "shortest", "vocabulary"), [(35, 8, 5000), (11, 2, 3), (4, 8, 20)]
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, window, shortest, vocabulary
):
    texts = (
        generate_overlapping_texts(window, 80, 3 * window, vocabulary) + EDGE_CASE_TEXTS
    )
    result = remove_repeated_windows(documents(spark, texts), window, shortest)
    assert_spans_removed(result, texts, find_repeated_positions(texts, window))


def test_keeps_duplicate_passage_one_word_shorter_than_window(spark):
    short_passage = generate_words(1, 34)
    long_passage = generate_words(2, 35)
    texts = [
        " ".join([f"a{i}", *short_passage, f"b{i}", *long_passage, f"c{i}"])
        for i in range(2)
    ]
    assert_spans_removed(
        remove_repeated_windows(documents(spark, texts)),
        texts,
        [set(range(36, 71))] * 2,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" x\t\ty\na b  c\n\nz ", "q  a b c\n", "a b c"]
    result = remove_repeated_windows(documents(spark, texts), window=3)
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (0, " x\t\ty\nz "),
        (1, "q"),
        (2, ""),
    ]


def test_finds_duplicate_at_end_of_long_text(spark):
    words = generate_words(3, 700_000, 10**6)
    result = remove_repeated_windows(
        documents(spark, [" ".join(words), " ".join(words[-40:])])
    )
    assert collect_sorted_tuples(result, "doc_id", "n_words", "n_removed") == [
        (0, 700_000, 40),
        (1, 40, 40),
    ]


def test_job_matches_reference_sql(spark, tables):
    assert_job_matches_sql(spark, repeated_window_removal, tables["sf0.01"])


def test_job_matches_reference_sql_on_edge_cases(spark, tmp_path):
    text_a = " ".join(generate_words(4, 50))
    text_b = " ".join(generate_words(5, 50))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text_a),
        (50, text_a),
        (50, text_b),
        (None, text_b[:-60]),
        (None, None),
    ]
    assert_job_matches_sql(
        spark,
        repeated_window_removal,
        write_table(tmp_path, "documents", DOCS_SCHEMA, rows),
    )
