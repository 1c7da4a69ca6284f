"""Build shingle sets sorted by ascending document frequency, as required for prefix filtering."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.support.arrays import (
    runs_to_binary_array,
    mix64,
    offsets_to_run_ids,
    run_offsets,
)
from tillhouse.llm.support.corpus import Corpus
from tillhouse.llm.support.exchange import PACKETS_SCHEMA, Exchange, make_records
from tillhouse.llm.support.repeats import (
    DuplicateFinder,
    make_occurrences,
    route_by_key,
)
from tillhouse.llm.support.tasks import map_slices
from tillhouse.llm.support.words import Words, chain

# `shingles` holds only hashes shared with other documents; `size` also counts the unique ones, which would sort first.
# `prefix` is a hash of the shared shingles in the prefix; `anchor` is a hash that near duplicates are likely to share.
ORDERED_SETS_SCHEMA = "key long, size long, anchor long, prefix long, shingles binary"

# A shingle's document count within one bucket, plus a key from that bucket used to route the total back.
_SHINGLE_COUNT_DTYPE = np.dtype([("name", "<u8"), ("key", "<i8"), ("documents", "<i8")])


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity, in ``percent``, for linking two sets of ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles have at least one word, and the threshold is 1 to 100 percent"
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles each set must share with another to meet the threshold."""
        return -(-sizes.astype(np.int64) * self.percent // 100)

    def prefix_lengths(
        self, sizes: np.ndarray, shared_counts: np.ndarray
    ) -> np.ndarray:
        """Return the prefix length, in shared shingles, that guarantees an overlap with every matching set."""
        return shared_counts - self.least_overlap(sizes) + 1

    def links(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (sizes + other_sizes - overlap)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and the text index of each hash."""
    words = Words.of(texts, fold_case=True)
    starts = words.gram_starts(width)
    word_counts = words.counts
    short_docs = np.flatnonzero((word_counts > 0) & (word_counts < width))
    short_hashes = np.zeros(len(short_docs), np.uint64)
    for pos in range(width - 1):
        has_word = word_counts[short_docs] > pos
        short_hashes[has_word] = chain(
            short_hashes[has_word],
            words.hashes[words.offsets[short_docs[has_word]] + pos],
        )
    hashes = np.concatenate([words.gram_hashes(width)[starts], short_hashes])
    doc_idx = np.concatenate([words.owners[starts], short_docs])

    dedup_keys = hashes ^ mix64(np.arange(len(texts)))[doc_idx]
    order = np.argsort(dedup_keys)
    keep_mask = np.zeros(len(hashes), bool)
    keep_mask[order[run_offsets(dedup_keys[order])[:-1]]] = True
    return hashes[keep_mask], doc_idx[keep_mask]


def set_sizes(width: int, texts: pa.Array) -> tuple[np.ndarray]:
    return (np.bincount(hash_shingles(texts, width)[1], minlength=len(texts)),)


def build_ordered_sets(corpus: Corpus, similarity: JaccardThreshold) -> DataFrame:
    """Return the sets with enough shared shingles to be match candidates, as ``ORDERED_SETS_SCHEMA`` rows.

    Most documents have too many unique shingles and are pruned here. For the rest, exact document
    frequencies are summed from per-bucket partial counts, so a very common shingle does not become a hot key.
    """
    finder = DuplicateFinder(corpus.buckets)
    shared_postings = finder.store_repeated(
        map_slices(
            corpus.texts(), partial(_emit_postings, finder, similarity), PACKETS_SCHEMA
        )
    )
    count_exchange = Exchange(_SHINGLE_COUNT_DTYPE, _route_by_hash, corpus.buckets)
    total_exchange = Exchange(_SHINGLE_COUNT_DTYPE, route_by_key, corpus.buckets)

    def emit_partial_counts(postings: np.ndarray) -> pa.RecordBatch:
        hashes, counts = np.unique(
            _filter_by_min_overlap(postings, similarity)["name"], return_counts=True
        )
        return count_exchange.send(
            make_records(
                _SHINGLE_COUNT_DTYPE,
                name=hashes,
                key=postings["key"].min(),
                documents=counts,
            )
        )

    def sum_partial_counts(tallies: np.ndarray) -> pa.RecordBatch:
        shingle_idx = np.unique(tallies["name"], return_inverse=True)[1]
        tallies["documents"] = np.bincount(shingle_idx, tallies["documents"])[
            shingle_idx
        ]
        return total_exchange.send(tallies.compress(tallies["documents"] > 1))

    def sort_by_frequency(postings: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets = _order(
            finder.by_document.unpack(postings),
            total_exchange.unpack(frequencies),
            similarity,
        )
        return pa.Table.from_batches([sets])

    totals = count_exchange.receive(
        finder.by_document.receive(
            shared_postings, emit_partial_counts, PACKETS_SCHEMA
        ),
        sum_partial_counts,
        PACKETS_SCHEMA,
    )
    return (
        finder.by_document.grouped(shared_postings)
        .cogroup(total_exchange.grouped(totals))
        .applyInArrow(sort_by_frequency, ORDERED_SETS_SCHEMA)
    )


def _route_by_hash(tallies: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(tallies["name"])


def _emit_postings(
    finder: DuplicateFinder,
    similarity: JaccardThreshold,
    keys: pa.Array,
    texts: pa.Array,
) -> Iterator[pa.RecordBatch]:
    """Emit one posting per document and shingle. Sets have no positions, so ``position`` stores the set size."""
    hashes, doc_idx = hash_shingles(texts, similarity.width)
    yield finder.announce(
        make_occurrences(
            hashes, keys.to_numpy()[doc_idx], np.bincount(doc_idx)[doc_idx]
        )
    )


def _filter_by_min_overlap(
    postings: np.ndarray, similarity: JaccardThreshold
) -> np.ndarray:
    _, doc_idx, shared_counts = np.unique(
        postings["key"], return_inverse=True, return_counts=True
    )
    return postings.compress(
        shared_counts[doc_idx] >= similarity.least_overlap(postings["position"])
    )


def _order(
    postings: np.ndarray, frequencies: np.ndarray, similarity: JaccardThreshold
) -> pa.RecordBatch:
    frequencies = frequencies.take(np.argsort(frequencies["name"]))
    vocabulary = np.ascontiguousarray(frequencies["name"])
    positions = np.searchsorted(vocabulary, postings["name"])
    is_shared = (positions < len(vocabulary)) & (
        np.append(vocabulary, np.uint64(0))[positions] == postings["name"]
    )
    postings = _filter_by_min_overlap(postings.compress(is_shared), similarity)
    frequency_ranks = np.argsort(np.argsort(frequencies["documents"], kind="stable"))
    doc_idx = np.unique(postings["key"], return_inverse=True)[1]
    postings = postings.take(
        np.argsort(
            doc_idx << 32
            | frequency_ranks[np.searchsorted(vocabulary, postings["name"])]
        )
    )

    hashes = np.ascontiguousarray(postings["name"])
    offsets = run_offsets(postings["key"])
    starts = offsets[:-1]
    shared_counts = np.diff(offsets)
    set_idx = offsets_to_run_ids(offsets)
    sizes = postings["position"][starts].astype(np.int64)
    positions = np.arange(len(hashes)) - starts[set_idx]
    prefix_lengths = similarity.prefix_lengths(sizes, shared_counts)
    # Rare shingles come from edits and common ones from boilerplate; mid-frequency ones identify the source text.
    is_mid_frequency = (positions >= (shared_counts // 5)[set_idx]) & (
        positions <= (3 * shared_counts // 5)[set_idx]
    )
    return pa.record_batch(
        {
            "key": postings["key"][starts],
            "size": sizes,
            "anchor": np.maximum.reduceat(hashes * is_mid_frequency, starts).view(
                np.int64
            ),
            "prefix": np.add.reduceat(
                hashes * (positions < prefix_lengths[set_idx]), starts
            ).view(np.int64),
            "shingles": runs_to_binary_array(hashes, offsets),
        }
    )
