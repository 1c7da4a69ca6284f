"""Tests for language identification: feature extraction, the optimiser and held-out accuracy."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_input_rows, write_table
from tests.support import make_dataframe, records, collect_sorted_tuples
from tillhouse.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
    language_predictions,
)
from tillhouse.llm.language.features import NgramCounts
from tillhouse.llm.language.regression import TrainingExample, Ftrl, fit_temperature

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ["ka", "mo", "ri", "ta"],
    "bb": ["sch", "ung", "ri", "ö"],
    "cc": ["да", "не", "ко"],
}


def generate_labelled_rows(count):
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (
            doc_id,
            " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(12)),
            lang,
        )
        for doc_id, lang in enumerate(languages)
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_counts_ngrams_per_document():
    ngrams = NgramCounts.of(pa.array(EDGE_CASE_TEXTS).cast(pa.binary()))
    for index, text in enumerate(EDGE_CASE_TEXTS):
        normalised = re.sub(r"[\x00-`{-\x7f]+", " ", f" {(text or '').lower()} ")
        expected = Counter(
            normalised[pos : pos + n]
            for n in (1, 2, 3)
            for pos in range(len(normalised) - n + 1)
        )
        assert sorted(
            ngrams.counts[ngrams.offsets[index] : ngrams.offsets[index + 1]]
        ) == sorted(expected.values())
        assert ngrams.has_letter[index] == any(map(str.isalpha, normalised))


def test_l1_penalty_zeroes_uninformative_features():
    examples = [
        TrainingExample(np.array([n % 3, 3 + n % 50]), np.array([1.0, 0.1]), n % 3)
        for n in range(150)
    ]
    weights = Ftrl(l1=0.2).fit(examples, 53, 3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2] and not weights[3:].any()
    assert (
        np.abs(Ftrl(l1=0.2, l2=50).fit(examples, 53, 3)).max() < np.abs(weights).max()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 4)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_held_out_predictions_are_accurate_and_calibrated(spark, tables):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(tables["sf0.01"])
    }
    rows = records(language_predictions(spark, tables["sf0.01"]))
    assert len(rows) == len(true_labels) and all(
        row["held_out"] == is_held_out(row["doc_id"]) for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out_rows]
    )
    assert (
        accuracy > 0.97
        and abs(np.mean([row["score"] for row in held_out_rows]) - accuracy) < 0.05
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    rows = generate_labelled_rows(80)
    baseline = collect_sorted_tuples(
        language_predictions(
            spark, write_table(tmp_path, "documents", LABELLED_SCHEMA, rows)
        )
    )
    mislabelled_rows = [
        (doc_id, text, "zz" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in reversed(rows)
    ]
    assert (
        collect_sorted_tuples(
            language_predictions(
                spark,
                write_table(tmp_path, "documents", LABELLED_SCHEMA, mislabelled_rows),
            )
        )
        == baseline
    )


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(spark):
    rows = [
        *generate_labelled_rows(60),
        (60, None, "dd"),
        (61, "123", "ee"),
        (62, "kamo", None),
        *[(63, "kata", "aa")] * 500,
    ]
    model = fit_language_model(
        make_dataframe(spark, LABELLED_SCHEMA, rows), sample_size=45
    )
    assert model.languages == ("aa", "bb", "cc")
    mixed_language_text = "kamori takamo " * 20 + " ".join(
        text for _, text, lang in generate_labelled_rows(20_000) if lang == "bb"
    )
    docs = documents(
        spark, [None, "", "42 !? 😀", "данеко кодане", mixed_language_text]
    )
    predictions = collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == ["und", "und", "und", "cc", "bb"]
    assert [score for _, _, score in predictions[:3]] == [0, 0, 0]
    assert collect_sorted_tuples(keep_identified(docs, model), "doc_id") == [(3,), (4,)]


def test_rejects_text_in_unseen_script(spark):
    model = fit_language_model(
        make_dataframe(spark, LABELLED_SCHEMA, generate_labelled_rows(60))
    )
    assert keep_identified(
        documents(spark, ["日本語のテキストはここにあります"]), model
    ).isEmpty()


@pytest.mark.parametrize(("lang", "expected"), [(None, ("und", 0)), ("aa", ("aa", 1))])
def test_fits_model_with_zero_or_one_language(spark, lang, expected):
    model = fit_language_model(
        make_dataframe(spark, LABELLED_SCHEMA, [(1, "kamo", lang)])
    )
    docs = documents(spark, ["tata"])
    assert collect_sorted_tuples(
        identify_languages(docs, model), "lang_pred", "score"
    ) == [expected]
    assert keep_identified(docs, model).count() == 1
