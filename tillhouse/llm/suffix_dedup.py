"""Deduplicate passages with a sparse suffix array.

Only suffixes that start at a minimiser are indexed: in every window of ``min_words`` words, the suffix whose
*prefix* (its first ``head_words`` words) has the smallest hash. The choice depends only on the window's content,
so two equal windows contain an indexed suffix at the same offset, and no duplicate is missed.

1. Suffixes with a unique prefix cannot match anything and are dropped.
2. The rest are partitioned into buckets by prefix and sorted there, each with the words around its prefix.
3. Adjacent suffixes are compared, and matches are extended right and left until they cover a window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, lit

from tillhouse.llm.support.arrays import (
    runs_to_list_array,
    mix64,
    offsets_to_run_ids,
    run_offsets,
)
from tillhouse.llm.support.corpus import Corpus, materialize_and_clean_up
from tillhouse.llm.support.exchange import PACKETS_SCHEMA, Exchange, make_records
from tillhouse.llm.support.inputs import read_table
from tillhouse.llm.support.repeats import (
    ALONE,
    LATER,
    OCCURRENCE_DTYPE,
    DuplicateFinder,
    mark_repeats,
    make_occurrences,
)
from tillhouse.llm.support.spans import SPANS_TYPE, covered_spans, remove_spans
from tillhouse.llm.support.tasks import map_slices, to_utf8_bytes
from tillhouse.llm.support.words import Words, chain

_SUFFIX_BATCH_SIZE = 1 << 14
# A prefix with more suffixes than this in one batch is a hot key: they are spread over all buckets to avoid skew.
_HOT_KEY_THRESHOLD = 16


@dataclass(frozen=True)
class MinimiserScheme:
    """Suffix sampling scheme that selects about two suffixes per ``reach + 2`` words."""

    min_words: int
    head_words: int

    def __post_init__(self) -> None:
        if not 0 < self.head_words < self.min_words:
            raise ValueError("a head has at least one word, and fewer than a passage")

    @property
    def reach(self) -> int:
        """The number of words in a window outside the selected prefix."""
        return self.min_words - self.head_words

    @property
    def suffix(self) -> np.dtype:
        """Record dtype for the minimiser of the windows that start ``nearest`` to ``farthest`` words before it.

        ``after`` and ``before`` hold 32-bit hashes of those windows' other words, ordered outwards from the prefix.
        """
        context_fields = [(name, "<u4", (self.reach,)) for name in ("after", "before")]
        return np.dtype(
            [
                *OCCURRENCE_DTYPE.descr,
                ("nearest", "<i4"),
                ("farthest", "<i4"),
                *context_fields,
            ]
        )

    def select(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimiser's word index, prefix hash, and minimum and maximum offset within its windows."""
        prefix_hashes = words.gram_hashes(self.head_words)
        window_starts = words.gram_starts(self.min_words)
        rolling_min = prefix_hashes >> 32 << 32 | np.arange(
            len(prefix_hashes), dtype=np.uint64
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_minimisers = (
            rolling_min[window_starts].astype(np.uint32).astype(np.int64)
        )
        runs = run_offsets(window_minimisers)
        minimisers = window_minimisers[runs[:-1]]
        # Minimiser hashes are all small, so rehash them to avoid skew towards the first buckets.
        return (
            minimisers,
            mix64(prefix_hashes[minimisers]),
            minimisers - window_starts[runs[1:] - 1],
            minimisers - window_starts[runs[:-1]],
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    head_words: int | None = None,
    keep_first: bool = True,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then position, so the first copy of a passage, text or duplicate row
    is kept unless ``keep_first`` is false. Words are split on ASCII whitespace and compared exactly, using
    hashes. Shorter texts are unchanged, and a null text stays null. The prefix length ``head_words`` defaults to
    half of ``min_words`` and affects performance but not the result.

    Returns the documents with deduplicated ``text``, plus ``n_words`` (before removal), ``n_repeated`` (words in
    repeated passages, including first copies), ``n_removed`` and ``removed_spans``.
    """
    corpus = Corpus.of(docs)
    n_repeated = aggregate(
        "repeated_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return corpus.restore(
        _remove_repeated_spans(
            corpus, MinimiserScheme(min_words, head_words or min_words // 2), keep_first
        ),
        n_words=col("n_words"),
        n_repeated=coalesce(n_repeated, lit(0)).cast("long"),
        n_removed=col("n_removed"),
        removed_spans=col("removed_spans"),
    )


def deduplicate_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Deduplicate like ``remove_repeated_passages``, but add no columns and drop documents that lose every word."""
    corpus = Corpus.of(docs)
    deduplicated = _remove_repeated_spans(
        corpus, MinimiserScheme(min_words, min_words // 2), keep_first=True
    )
    return corpus.restore(
        deduplicated.where(
            (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
        )
    )


def _remove_repeated_spans(
    corpus: Corpus, rule: MinimiserScheme, keep_first: bool
) -> DataFrame:
    spans = materialize_and_clean_up(
        corpus.rows.sparkSession,
        partial(_find_repeated_spans, corpus, rule, keep_first),
    )
    return remove_spans(corpus.join(spans, "left"))


def _find_repeated_spans(
    corpus: Corpus, rule: MinimiserScheme, keep_first: bool
) -> DataFrame:
    finder = DuplicateFinder(corpus.buckets)
    repeated_prefixes = finder.store_repeated(
        map_slices(
            corpus.texts(), partial(_emit_prefixes, finder, rule), PACKETS_SCHEMA
        )
    )
    positions = finder.per_document(
        repeated_prefixes,
        _group_positions_by_document,
        "key long, positions array<int>",
    )
    candidates = (
        corpus.join(positions)
        .select("key", to_utf8_bytes(), "positions")
        .sortWithinPartitions("key")
    )

    exchange = Exchange(
        rule.suffix,
        _route_by_prefix,
        corpus.buckets,
        combine=partial(mark_repeats, above=_HOT_KEY_THRESHOLD),
    )
    suffixes = map_slices(
        candidates, partial(_emit_suffixes, exchange, rule), PACKETS_SCHEMA
    )
    matches = finder.store_repeated(
        exchange.receive(
            suffixes, partial(_sort_and_match_suffixes, finder), PACKETS_SCHEMA
        )
    )
    schema = f"key long, repeated_spans {SPANS_TYPE}, removed_spans {SPANS_TYPE}"
    return finder.per_document(
        matches, partial(_windows_to_spans, rule.min_words, keep_first), schema
    )


def _emit_prefixes(
    finder: DuplicateFinder, rule: MinimiserScheme, keys: pa.Array, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    words = Words.of(texts)
    minimisers, prefix_hashes, _, _ = rule.select(words)
    yield finder.announce(
        make_occurrences(
            prefix_hashes,
            keys.to_numpy()[words.owners[minimisers]],
            words.positions(minimisers),
        )
    )


def _group_positions_by_document(heads: np.ndarray) -> pa.RecordBatch:
    doc_offsets = run_offsets(heads["key"])
    positions = runs_to_list_array(np.ascontiguousarray(heads["position"]), doc_offsets)
    return pa.record_batch(
        {"key": heads["key"][doc_offsets[:-1]], "positions": positions}
    )


def _route_by_prefix(suffixes: np.ndarray) -> np.ndarray:
    """Partition by prefix, salting hot keys. A hot key's first suffix stays unsalted to signal that others exist."""
    salted_keys = chain(mix64(suffixes["key"]), mix64(suffixes["position"]))
    return np.where(suffixes["state"] == LATER, salted_keys, suffixes["name"])


def _emit_suffixes(
    by_head: Exchange,
    rule: MinimiserScheme,
    keys: pa.Array,
    texts: pa.Array,
    positions: pa.ListArray,
) -> Iterator[pa.RecordBatch]:
    words = Words.of(texts)
    minimiser_columns = rule.select(words)
    repeated_starts = (
        words.offsets[positions.value_parent_indices().to_numpy()]
        + positions.flatten().to_numpy()
    )
    indices = np.searchsorted(minimiser_columns[0], repeated_starts)
    word_hashes = words.hashes.astype(np.uint32)
    steps = np.arange(rule.reach)
    for start in range(0, len(indices), _SUFFIX_BATCH_SIZE):
        minimisers, prefix_hashes, nearest, farthest = (
            column[indices[start : start + _SUFFIX_BATCH_SIZE]]
            for column in minimiser_columns
        )
        after = word_hashes.take(
            minimisers[:, None] + rule.head_words + steps, mode="clip"
        )
        before = word_hashes.take(minimisers[:, None] - 1 - steps, mode="clip")
        suffixes = make_records(
            rule.suffix,
            name=prefix_hashes,
            key=keys.to_numpy()[words.owners[minimisers]],
            position=words.positions(minimisers),
            nearest=nearest,
            farthest=farthest,
            after=after * (steps < rule.reach - nearest[:, None]),
            before=before * (steps < farthest[:, None]),
        )
        yield by_head.send(suffixes)


def _sort_and_match_suffixes(
    finder: DuplicateFinder, suffixes: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort([suffixes[field] for field in ("position", "key", "name")])
    batches = np.array_split(order, 1 + len(suffixes) // _SUFFIX_BATCH_SIZE)
    return finder.announce(
        np.concatenate(
            [_find_repeated_windows(suffixes.take(batch)) for batch in batches]
        )
    )


def _find_repeated_windows(suffixes: np.ndarray) -> np.ndarray:
    """Return the repeated windows for one batch of the suffix array.

    Hot prefixes and the batch's first and last prefixes may also occur in other batches. Their windows are
    emitted even if unique within this batch, keyed by a content hash so that they can be matched downstream.
    """
    prefix_hashes = suffixes["name"]
    after = suffixes["after"]
    before = suffixes["before"]
    prefix_ids = offsets_to_run_ids(run_offsets(prefix_hashes))
    context_size = after.shape[1]

    all_offsets = np.arange(context_size + 1)
    rows, offsets = np.nonzero(
        (suffixes["nearest"][:, None] <= all_offsets)
        & (all_offsets <= suffixes["farthest"][:, None])
    )
    left_index = (rows, offsets)
    right_index = (rows, context_size - offsets)
    left_classes = _compute_match_classes(prefix_ids, before)
    right_classes = _compute_match_classes(prefix_ids, after)
    classes = (offsets * len(prefix_hashes) + left_classes[left_index]) * len(
        prefix_hashes
    ) + right_classes[right_index]
    windows = mark_repeats(
        make_occurrences(
            classes, suffixes["key"][rows], suffixes["position"][rows] - offsets
        )
    )

    window_hashes = chain(
        chain(_cumulative_hashes(before)[left_index], prefix_hashes[rows]),
        _cumulative_hashes(after)[right_index],
    )
    windows["name"] = np.where(windows["state"] == LATER, 0, window_hashes)
    may_span_batches = np.isin(
        prefix_ids,
        [*prefix_ids[[0, -1]], *np.unique(prefix_ids[suffixes["state"] != ALONE])],
    )
    return windows.compress(may_span_batches[rows] | (windows["state"] != ALONE))


def _compute_match_classes(prefix_ids: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Return class ids: entry ``[s, n]`` is equal for suffixes with the same prefix and first ``n`` context words."""
    rows = np.column_stack([prefix_ids.astype(np.uint32), context])
    order = np.argsort(
        rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel(), kind="stable"
    )
    differs_from_previous = np.logical_or.accumulate(
        rows[order[1:]] != rows[order[:-1]], axis=1
    )
    classes = np.zeros(rows.shape, np.int64)
    classes[order[1:]] = np.cumsum(differs_from_previous, axis=0)
    return classes


def _cumulative_hashes(context: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry ``[s, n]`` hashes the first ``n`` context words on one side of suffix ``s``."""
    hashes = np.zeros((len(context), context.shape[1] + 1), np.uint64)
    np.cumsum(
        mix64(np.arange(1, context.shape[1] + 1) << 32 | context),
        axis=1,
        out=hashes[:, 1:],
    )
    return hashes


def _windows_to_spans(
    length: int, keep_first: bool, windows: np.ndarray
) -> pa.RecordBatch:
    keys = np.unique(windows["key"])
    repeated_spans = covered_spans(windows, length, keys)
    later_spans = covered_spans(
        windows.compress(windows["state"] == LATER), length, keys
    )
    removed_spans = later_spans if keep_first else repeated_spans
    return pa.record_batch(
        {"key": keys, "repeated_spans": repeated_spans, "removed_spans": removed_spans}
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with later copies of passages of 50 or more words removed, plus the removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
