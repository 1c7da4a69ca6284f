"""Tests for the splitting, hashing, caching and shuffle utilities shared by all operators."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import DOCS_SCHEMA, words_of
from tests.support import make_dataframe, collect_sorted_tuples
from tillhouse.llm.support.arrays import mix64
from tillhouse.llm.support.chunks import ChunkCache, split_chunks
from tillhouse.llm.support.corpus import Corpus
from tillhouse.llm.support.exchange import PACKETS_SCHEMA, Exchange
from tillhouse.llm.support.repeats import (
    LATER,
    OCCURRENCE_DTYPE,
    DuplicateFinder,
    make_occurrences,
    route_by_key,
)
from tillhouse.llm.support.tasks import map_slices, split_batch
from tillhouse.llm.support.words import Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(" \t\nabé\x00\u00a0\u2003\u0085à日", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes, strict=True)))
        == len(set(actual))
        == len(set(words.hashes))
    )


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes)) == len(variants)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_chunks_end_where_ascii_whitespace_follows_a_word(texts):
    chunks, offsets = split_chunks(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        expected = [
            chunk.encode()
            for chunk in regex.split(r"(?<=\S)(?=[ \t-\r])", text or "")
            if chunk
        ]
        assert chunks[start:end].to_pylist() == expected


@pytest.mark.parametrize(("max_bytes", "computed"), [(1 << 20, 3), (0, 4)])
def test_chunk_is_computed_once_until_cache_is_full(max_bytes, computed):
    cache_misses = []
    cache = ChunkCache(
        lambda batch: cache_misses.extend(batch) or pa.array(map(len, batch)),
        pa.int64(),
        max_bytes,
    )
    for chunks in ([b"bb", b"a", b"bb"], [b"ccc", b"a"]):
        assert cache.values(pa.array(chunks, pa.large_binary())).to_pylist() == list(
            map(len, chunks)
        )
    assert len(cache_misses) == computed


def test_splits_batch_by_byte_size_without_dropping_rows():
    batch = pa.record_batch({"text": [b"aaaa", None, b"bbbb", b"c" * 50, b"d"]})
    assert [len(part) for part in split_batch(batch, 10)] == [3, 1, 1]


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_single_and_multi_stage_shuffles_colocate_intact_records_by_key(spark, fan_out):
    exchange = Exchange(OCCURRENCE_DTYPE, route_by_key, 20, fan_out)

    def send_occurrences(ids):
        yield exchange.send(
            make_occurrences(mix64(ids.to_numpy()), ids.to_numpy() % 50, ids.to_numpy())
        )

    def count_by_key(records):
        assert (records["name"] == mix64(records["position"])).all()
        return pa.record_batch(
            list(np.unique(records["key"], return_counts=True)), ["key", "records"]
        )

    counts = exchange.receive(
        map_slices(spark.range(20000), send_occurrences, PACKETS_SCHEMA),
        count_by_key,
        "key long, records long",
    )
    assert collect_sorted_tuples(counts) == [(key, 400) for key in range(50)]


def test_marks_duplicates_at_each_shuffle_stage_without_dropping_records(spark):
    exchange = replace(DuplicateFinder(27).by_name, fan_out=3)

    def send_occurrences(ids):
        for key in ids.to_pylist():
            yield exchange.send(
                make_occurrences(mix64(np.array([7, 1000 + key])), key, np.arange(2))
            )

    def count_records(records):
        hot_key_states = records["state"][records["position"] == 0]
        return pa.record_batch(
            [[len(records)], [int((hot_key_states != LATER).sum())]],
            ["records", "undecided"],
        )

    packets = map_slices(spark.range(600), send_occurrences, PACKETS_SCHEMA)
    num_records, num_unresolved = np.sum(
        collect_sorted_tuples(
            exchange.receive(packets, count_records, "records long, undecided long")
        ),
        axis=0,
    )
    assert num_records == 1200 and 1 <= num_unresolved <= 3


def test_hot_key_does_not_skew_buckets():
    finder = DuplicateFinder(16)
    packets = finder.announce(
        make_occurrences(np.full(16000, 7), np.arange(16000), np.zeros(16000))
    )
    bucket_sizes = [
        len(finder.by_name.unpack(pa.table(packets[row : row + 1])))
        for row in range(len(packets))
    ]
    assert sum(bucket_sizes) == 16000 and max(bucket_sizes) < 1200


def test_null_or_duplicate_ids_get_unique_keys_in_id_order(spark):
    corpus = Corpus.of(
        make_dataframe(
            spark,
            DOCS_SCHEMA,
            [(None, "a"), (9, "b"), (9, "b"), (-4, None), (None, "a")],
        )
    )
    keyed_rows = collect_sorted_tuples(corpus.rows, "key", "doc_id")
    assert len({key for key, _ in keyed_rows}) == 5
    assert [doc_id for _, doc_id in keyed_rows] == [-4, 9, 9, None, None]
