"""Tests for importance weights, the sampling distribution and accuracy on held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpora import DOCS_SCHEMA, documents, generate_words, read_input_rows
from tests.support import make_dataframe, records, collect_sorted_tuples
from tillhouse.llm.quality import (
    fit_importance_model,
    filter_resampled,
    quality_selection,
    resample,
    filter_trusted_documents,
)
from tillhouse.llm.support.inputs import read_table


def features(text):
    words = re.findall(r"\w+|[^\w\s]+", text)
    return words + [
        (prev_word, word) if prev_word != word else ()
        for prev_word, word in pairwise([None, *words])
    ]


def test_weight_is_target_to_source_likelihood_ratio(spark):
    target_texts = ["the cat sat, and the dog ran.", "a dog sat."] * 20
    texts = target_texts + ["buy!!! buy buy now!!!", "the cat!!!"] * 10
    target_counts, source_counts = (
        Counter(feature for text in corpus for feature in features(text))
        for corpus in (target_texts, texts)
    )
    size_ratio = target_counts.total() / source_counts.total()
    model = fit_importance_model(
        documents(spark, target_texts), documents(spark, texts), bits=20
    )
    for row in records(resample(documents(spark, texts), model)):
        log_ratios = [
            math.log(
                (target_counts[ngram] + 5) / (source_counts[ngram] * size_ratio + 5)
            )
            for ngram in features(row["text"])
        ]
        assert row["log_weight"] == pytest.approx(256 * np.mean(log_ratios), abs=1e-4)
        assert row["selected"] == (row["text"] in target_texts)


def test_samples_exactly_k_documents_in_proportion_to_weight(spark):
    docs = documents(spark, ["a", "b"] * 20_000)
    model = fit_importance_model(documents(spark, ["a"] * 1004 + ["b"] * 1000), docs)
    sampled_df = resample(docs, model, k=1000).where("selected")
    (_, log_weight_a, count_a), (_, log_weight_b, count_b) = collect_sorted_tuples(
        sampled_df.groupBy("text", "log_weight").count()
    )
    assert count_a + count_b == 1000
    assert count_a / count_b == pytest.approx(
        math.exp(log_weight_a - log_weight_b), rel=0.2
    )
    assert collect_sorted_tuples(
        filter_resampled(docs.repartition(5), model, k=1000)
    ) == collect_sorted_tuples(sampled_df, "doc_id", "text")
    assert collect_sorted_tuples(
        filter_resampled(docs, model, k=1000, seed=1)
    ) != collect_sorted_tuples(sampled_df, "doc_id", "text")


@pytest.mark.parametrize(
    ("k", "kept"), [(None, [None, 3, 3, 4]), (99, [None, 3, 3, 4]), (0, [])]
)
def test_empty_target_weights_non_blank_texts_equally(spark, k, kept):
    rows = [
        (1, None),
        (2, " "),
        (3, "a"),
        (3, "a"),
        (None, "b"),
        (4, " ".join(generate_words(0, 700_000))),
    ]
    docs = make_dataframe(spark, DOCS_SCHEMA, rows)
    model = fit_importance_model(docs.limit(0), docs)
    assert [
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            filter_resampled(docs, model, k), "doc_id"
        )
    ] == kept


def test_document_is_trusted_only_if_all_labels_pass(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 0),
        (1, 0, 0),
        (2, 1, 1),
        (3, 1, None),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels = make_dataframe(spark, "doc_id long, quality int, toxic int", rows)
    assert collect_sorted_tuples(
        filter_trusted_documents(documents(spark, ["x"] * 6), labels), "doc_id"
    ) == [(0,), (3,)]


def test_predicts_held_out_labels(spark, tables):
    docs, labels = (
        read_table(spark, tables["sf0.1"], name) for name in ("documents", "labels")
    )
    model = fit_importance_model(
        filter_trusted_documents(docs, labels.where("doc_id % 2 = 0")), docs
    )
    holdout_df = resample(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    selection_rates = dict(
        collect_sorted_tuples(
            holdout_df.selectExpr("quality", "int(selected) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert selection_rates[1] > 0.99 and selection_rates[0] < 0.05


def test_job_selects_high_quality_documents_with_few_labels(spark, tables):
    selected = dict(
        collect_sorted_tuples(
            quality_selection(spark, tables["sf0.001"]), "doc_id", "selected"
        )
    )
    assert len(selected) == len(read_input_rows(tables["sf0.001"]))
    assert all(
        selected[row["doc_id"]] == row["quality"]
        for row in read_input_rows(tables["sf0.001"], "labels")
    )
    assert np.mean(list(selected.values())) > 0.8
