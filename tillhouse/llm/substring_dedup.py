"""Exact substring deduplication: remove every repeated window of words, found by prefix doubling.

A long window can repeat only if both its halves do, so the corpus is scanned for duplicates at one short length
only. Each later level identifies windows twice as long by pairs of duplicate hashes, without reading any text
(Karp, Miller and Rosenberg, 1972), and keeps those that still repeat.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, sha2, trim

from tillhouse.llm.support.corpus import Corpus, materialize_and_clean_up
from tillhouse.llm.support.exchange import PACKETS_SCHEMA
from tillhouse.llm.support.inputs import read_table
from tillhouse.llm.support.repeats import DuplicateFinder, make_occurrences
from tillhouse.llm.support.spans import SPANS_TYPE, covered_spans, remove_spans
from tillhouse.llm.support.tasks import map_slices
from tillhouse.llm.support.words import Words, chain


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, shortest: int = 8
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly, using 64-bit hashes. All occurrences are removed,
    including those within one document, and windows are matched on the original input. Duplicate texts and rows
    therefore lose all their words, unless they are shorter than a window. A null text stays null and has no words.

    Returns the documents with deduplicated ``text``, plus ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans``. The search starts at a length of at least ``shortest``, where chance matches are rare.
    """
    corpus = Corpus.of(docs)
    spans = materialize_and_clean_up(
        docs.sparkSession,
        partial(_find_repeated_spans, corpus, doubling_lengths(window, shortest)),
    )
    deduplicated = remove_spans(corpus.join(spans, "left"))
    return corpus.restore(
        deduplicated,
        **{name: col(name) for name in ("n_words", "n_removed", "removed_spans")},
    )


def doubling_lengths(window: int, shortest: int) -> list[int]:
    """Return each level's length up to ``window``, e.g. 9, 18, 35. The halves of an odd length overlap by a word."""
    if window < 1:
        raise ValueError("a window has at least one word")
    lengths = [window]
    while shortest <= (half := (lengths[0] + 1) // 2) < lengths[0]:
        lengths.insert(0, half)
    return lengths


def _find_repeated_spans(corpus: Corpus, lengths: list[int]) -> DataFrame:
    finder = DuplicateFinder(corpus.buckets)
    shortest_windows = map_slices(
        corpus.texts(), partial(_emit_windows, finder, lengths[0]), PACKETS_SCHEMA
    )
    duplicates = finder.store_repeated(shortest_windows)
    for length, next_length in pairwise(lengths):
        if duplicates.isEmpty():
            break
        extended = finder.per_document(
            duplicates,
            partial(_extend_windows, finder, next_length - length),
            PACKETS_SCHEMA,
        )
        duplicates = finder.store_repeated(extended)
    return finder.per_document(
        duplicates,
        partial(_windows_to_spans, lengths[-1]),
        f"key long, removed_spans {SPANS_TYPE}",
    )


def _emit_windows(
    finder: DuplicateFinder, length: int, keys: pa.Array, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    words = Words.of(texts)
    starts = words.gram_starts(length)
    doc_keys = keys.to_numpy()[words.owners[starts]]
    yield finder.announce(
        make_occurrences(
            words.gram_hashes(length)[starts], doc_keys, words.positions(starts)
        )
    )


def _extend_windows(
    finder: DuplicateFinder, step: int, windows: np.ndarray
) -> pa.RecordBatch:
    """Merge each window with the one ``step`` words later, if that window and all in between are also duplicates."""
    left, right = windows[:-step], windows[step:]
    is_contiguous = (left["key"] == right["key"]) & (
        right["position"] - left["position"] == step
    )
    hashes = chain(left["name"][is_contiguous], right["name"][is_contiguous])
    return finder.announce(
        make_occurrences(
            hashes, left["key"][is_contiguous], left["position"][is_contiguous]
        )
    )


def _windows_to_spans(length: int, windows: np.ndarray) -> pa.RecordBatch:
    keys = np.unique(windows["key"])
    return pa.record_batch(
        {"key": keys, "removed_spans": covered_spans(windows, length, keys)}
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the count in repeated 35-word windows, and a digest of the other words."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )
