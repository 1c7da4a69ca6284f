"""Select documents that resemble a trusted set, using importance resampling (Xie et al., 2023).

Two generative bag-of-n-grams models are fitted on hashed word unigrams and bigrams: one on the target documents
and one on the raw corpus. A document's importance weight is the ratio of its probabilities under the two. Adding
Gumbel noise to the log weights and taking the top ``k`` samples ``k`` documents in proportion to their weights.
"""

import math
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.support.arrays import run_sums
from tillhouse.llm.support.inputs import read_table
from tillhouse.llm.support.tasks import with_computed_columns, sum_counts, to_utf8_bytes
from tillhouse.llm.support.words import PUNCTUATION_BYTE_CLASSES, Words, chain
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.scratch import materialize_with_metrics, scratch_scope

# Weights are normalised to this many features (128 words); otherwise document length would dominate them.
_REFERENCE_FEATURES = 256
# Log ratios are quantised to multiples of this, so that their sum is independent of summation order.
_RESOLUTION = 2.0**-24
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log probability ratio for each feature bucket. The bucket count is a power of two."""

    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array) -> pa.Array:
        """Return each text's log importance weight over all its features, or null if it has none."""
        features, offsets = _hash_features(texts, len(self.log_ratios))
        counts = np.diff(offsets)
        means = (
            run_sums(self.log_ratios[features], offsets)
            * _RESOLUTION
            / np.maximum(counts, 1)
        )
        return pa.array(_REFERENCE_FEATURES * means, mask=counts == 0)


def fit_importance_model(
    target: DataFrame, raw: DataFrame, bits: int = 16, prior: float = 5.0
) -> ImportanceModel:
    """Fit a model by counting the ``text`` features of every row of both inputs in ``2**bits`` hash buckets.

    ``prior`` is added to both a feature's target count and its raw count scaled to the target's size, so
    that rare features stay neutral. With an empty target, all texts get the same weight.
    """
    count_features = partial(_count_features, 1 << bits)
    target_counts, raw_counts = (
        sum_counts(df.select(to_utf8_bytes()), count_features, 1 << bits)
        for df in (target, raw)
    )
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return ImportanceModel(
        np.rint(
            np.log((target_counts + prior) / (expected + prior)) / _RESOLUTION
        ).astype(np.int64)
    )


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the id and text of documents whose ``labels`` all have ``quality`` 1 and none have ``toxic`` 1."""
    is_trusted = (col("quality").cast("int") == 1) & ~col("toxic").cast(
        "int"
    ).eqNullSafe(1)
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(bool_and(is_trusted).alias("good"))
        .where("good")
        .select("doc_id")
    )
    ids, (count,) = materialize_with_metrics(trusted_ids, F.count("*"))
    ids = broadcast(ids) if count <= _MAX_BROADCAST_IDS else ids
    return docs.select("doc_id", "text").join(ids, "doc_id", "semi")


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    tolerance: float = 1.25,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight`` and a ``selected`` flag marking ``k`` documents sampled without replacement.

    By default, ``k`` is the number of documents whose perplexity under the target model is at most
    ``tolerance`` times that under the raw one, so a uniformly high-quality corpus is kept in full. A text with
    no words has a null weight and is never selected. The noise is a hash of ``seed``, ``doc_id`` and ``text``, so
    sampling is deterministic. Duplicate rows are selected together, the only way the sample can exceed ``k``.
    """
    weighted_docs, is_selected = _sample_by_weight(
        docs, "log_weight", model, k, tolerance, seed
    )
    return weighted_docs.withColumn("selected", is_selected)


def filter_resampled(
    docs: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    tolerance: float = 1.25,
    seed: int = 0,
) -> DataFrame:
    """Filter to the rows that ``resample`` selects, without adding columns."""
    weight_col = f"_weight_{uuid.uuid4().hex}"
    weighted_docs, is_selected = _sample_by_weight(
        docs, weight_col, model, k, tolerance, seed
    )
    return weighted_docs.where(is_selected).drop(weight_col)


def _hash_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each word or punctuation run and of the bigram it ends, plus per-text offsets.

    All bigrams of a repeated word share one bucket: each is too rare to learn from, but repetition overall is not.
    """
    words = Words.of(texts, PUNCTUATION_BYTE_CLASSES)
    prev_hashes = np.roll(words.hashes, 1)
    prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
    bigrams = chain(prev_hashes, words.hashes) * (prev_hashes != words.hashes)
    return (np.column_stack([words.hashes, bigrams]).ravel() & (buckets - 1)).view(
        np.int64
    ), 2 * words.offsets


def _count_features(buckets: int, texts: pa.Array) -> np.ndarray:
    return np.bincount(_hash_features(texts, buckets)[0], minlength=buckets)


def _compute_log_weights(model: Broadcast, texts: pa.Array) -> tuple:
    return (model.value.log_weights(texts),)


def _sample_by_weight(
    docs: DataFrame,
    weight_col: str,
    model: ImportanceModel,
    k: int | None,
    tolerance: float,
    seed: int,
) -> tuple[DataFrame, Column]:
    """Return the documents with their log weight in ``weight_col``, and the predicate that selects the sample.

    Only a sampling key and a row id per document are ranked. The weights are then recomputed, which is cheaper
    than shuffling the texts to join them to their ranks.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    weighted_docs = with_computed_columns(
        docs,
        partial(_compute_log_weights, broadcast_model),
        f"{weight_col} double",
        to_utf8_bytes(),
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    sampling_key = log(-log(uniform)) - col(weight_col)

    with scratch_scope():
        within_tolerance = col(weight_col) >= -_REFERENCE_FEATURES * math.log(tolerance)
        candidates = weighted_docs.where(col(weight_col).isNotNull()).select(
            weight_col,
            sampling_key.alias("lot"),
            monotonically_increasing_id().alias("entry"),
            lit(0).alias("urn"),
        )
        candidates, (num_candidates, default_k) = materialize_with_metrics(
            candidates, F.count("*"), count_if(within_tolerance)
        )
        ranked = (
            OrderedGroups.of(candidates.drop(weight_col), ["urn"], ["lot", "entry"])
            .row_number("rank")
            .rows()
        )
        cutoff_row = ranked.where(
            col("rank") == (default_k if k is None else min(k, num_candidates))
        ).first()
    return weighted_docs, (
        coalesce(sampling_key <= cutoff_row["lot"], lit(False))
        if cutoff_row
        else lit(False)
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight and selection flag, with trusted documents as the target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_importance_model(
        filter_trusted_documents(docs, read_table(spark, data_dir, "labels")), docs
    )
    return resample(docs, model).drop("text")
