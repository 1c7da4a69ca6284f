"""Train a language classifier on labelled documents and apply it to a corpus without a shuffle."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    crc32,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from tillhouse.llm.language.features import NUM_FEATURES, SLICE_BYTES, NgramCounts
from tillhouse.llm.language.regression import (
    TrainingExample,
    Ftrl,
    fit_temperature,
    log_softmax,
)
from tillhouse.llm.support.arrays import runs_to_list_array, offsets_to_run_ids
from tillhouse.llm.support.inputs import read_table
from tillhouse.llm.support.tasks import (
    with_computed_columns,
    filter_slices,
    sum_counts,
    to_utf8_bytes,
)
from tillhouse.operators.ranking import top_n_per_group

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_CALIBRATION_MODULUS = 5
_SAMPLING_KEY_RANGE = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. Feature ``f`` uses ``weights[rows[f]]``; all zero-weight features share row 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its probability. Ties are broken alphabetically."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        ngrams = NgramCounts.of(texts)
        values = ngrams.tf_idf(self.idf)
        rows = self.rows[ngrams.features]
        text_indices = offsets_to_run_ids(ngrams.offsets)
        logits = np.column_stack(
            [
                np.bincount(text_indices, values * weights[rows])
                for weights in self.weights.T
            ]
        )
        scores = np.exp(log_softmax(logits / self.temperature).max(axis=1))
        labels = np.array([*self.languages, UNDETERMINED], object)
        return (
            labels[np.where(ngrams.has_letter, logits.argmax(axis=1), -1)].tolist(),
            scores * ngrams.has_letter,
        )


def fit_language_model(
    labelled: DataFrame, sample_size: int = 4000, optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Weights are fitted on a hash-based sample of at most
    ``sample_size`` distinct texts (but at least one per language), stratified evenly by language. Every fifth
    sampled text is held out to fit the temperature. If no rows qualify, the model has no languages.
    """
    text = col("text").cast("string")
    lang = col("lang").cast("string")
    valid_docs = labelled.where(lang.isNotNull() & text.rlike(r"\p{L}")).select(
        lang, to_utf8_bytes().alias("text")
    )
    lang_stats = (
        valid_docs.groupBy("lang")
        .agg(F.count("*"), approx_count_distinct("text"))
        .take(_MAX_LANGUAGES + 1)
    )
    num_docs = sum(count for _, count, _ in lang_stats)
    distinct_counts = {name: count for name, _, count in lang_stats}
    if len(distinct_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, so it cannot be a column of languages"
        )
    languages = tuple(sorted(distinct_counts))
    rows = np.zeros(NUM_FEATURES, np.int32)
    if not languages:
        return LanguageModel(
            languages, np.ones(NUM_FEATURES, np.float32), rows, np.zeros((1, 0)), 1.0
        )

    doc_frequencies = sum_counts(
        valid_docs.select("text"),
        _count_document_frequencies,
        NUM_FEATURES,
        4 * SLICE_BYTES,
    )
    idf = (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)
    feature_ids, training, calibration = _build_examples(
        _sample_per_language(valid_docs, distinct_counts, sample_size), idf, languages
    )
    weights = optimiser.fit(training, len(feature_ids), len(languages))
    logits = np.reshape(
        [example.values @ weights[example.features] for example in calibration],
        (-1, len(languages)),
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in calibration])
    )

    is_nonzero = weights.any(axis=1)
    rows[feature_ids[is_nonzero]] = 1 + np.arange(is_nonzero.sum())
    return LanguageModel(
        languages, idf, rows, np.insert(weights[is_nonzero], 0, 0, axis=0), temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on the full ``text``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        partial(_predict_batch, broadcast_model),
        "lang_pred string, score double",
        to_utf8_bytes(),
        limit=SLICE_BYTES,
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.4
) -> DataFrame:
    """Filter to the rows whose text scores at least ``least_score`` for one of the model's languages.

    A text that mixes two known languages splits its probability between them, so the default is below 0.5. Since
    probabilities sum to 1, a model with fewer than three languages then rejects only texts with no letters.
    """
    if not model.languages:
        return docs.where(col("text").cast("string").rlike(r"\p{L}"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_slices(
        docs,
        partial(_meets_min_score, broadcast_model, least_score),
        to_utf8_bytes(),
        limit=SLICE_BYTES,
    )


def _predict_batch(model: Broadcast, texts: pa.Array) -> tuple:
    return model.value.predict(texts)


def _meets_min_score(
    model: Broadcast, least_score: float, texts: pa.Array
) -> np.ndarray:
    scores = model.value.predict(texts)[1]
    return (scores > 0) & (scores >= least_score)


def _count_document_frequencies(texts: pa.Array) -> np.ndarray:
    return np.bincount(NgramCounts.of(texts).features, minlength=NUM_FEATURES)


def _sample_per_language(
    docs: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the texts with the lowest hashes per language, filtering out high hashes before the shuffle."""
    quota = max(sample_size // len(distinct_counts), 1)
    thresholds = [
        math.ceil(_SAMPLING_KEY_RANGE * min(2 * (quota + 20) / count, 1))
        for count in distinct_counts.values()
    ]
    threshold_by_lang = map_from_arrays(lit(list(distinct_counts)), lit(thresholds))
    hashed = docs.withColumn("lot", pmod(xxhash64("text"), lit(_SAMPLING_KEY_RANGE)))
    candidates = hashed.where(
        col("lot") < threshold_by_lang[col("lang")]
    ).dropDuplicates(["lang", "lot"])
    return top_n_per_group(candidates, ["lang"], ["lot"], quota, "place")


def _vectorise(idf: Broadcast, texts: pa.Array) -> tuple:
    ngrams = NgramCounts.of(texts)
    values = ngrams.tf_idf(idf.value).astype(np.float32)
    return runs_to_list_array(ngrams.features, ngrams.offsets), runs_to_list_array(
        values, ngrams.offsets
    )


def _build_examples(
    sample: DataFrame, idf: np.ndarray, languages: tuple[str, ...]
) -> tuple[np.ndarray, list[TrainingExample], list[TrainingExample]]:
    """Return the sample's feature ids, and training and calibration examples that index into those ids."""
    vectorise = partial(_vectorise, sample.sparkSession.sparkContext.broadcast(idf))
    vectors = with_computed_columns(
        sample,
        vectorise,
        "features array<int>, values array<float>",
        to_utf8_bytes(),
        limit=SLICE_BYTES,
    )
    table = (
        vectors.drop("text")
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    is_present = np.bincount(features.flatten().to_numpy(), minlength=NUM_FEATURES) > 0
    feature_to_index = (np.cumsum(is_present) - 1).astype(np.int32)

    training, calibration = [], []
    for row, (lang, rank) in enumerate(
        zip(table["lang"].to_pylist(), table["place"].to_pylist(), strict=True)
    ):
        feature_indices = feature_to_index[features[row].values.to_numpy()]
        example = TrainingExample(
            feature_indices, values[row].values.to_numpy(), languages.index(lang)
        )
        (training if rank % _CALIBRATION_MODULUS else calibration).append(example)
    return np.flatnonzero(is_present), training, calibration


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the quarter marked ``held_out`` from training.

    Documents with a null id are neither used for training nor marked as held out.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "lang_pred", "score"
    )
