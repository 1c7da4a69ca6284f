"""Tests for byte-level BPE: parity of the generated SentencePiece model with tiktoken, and round trips."""

import base64
import hashlib
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_noisy_texts,
    generate_words,
    read_input_rows,
)
from tests.support import make_dataframe, records, collect_sorted_tuples
from tillhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteVocabulary,
    byte_bpe_round_trip,
    decode,
    encode,
    round_trip,
)
from tillhouse.llm.support.inputs import resolve_tokenizer_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(name, pattern=SPLIT_PATTERN):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("byte_bpe_50k.tiktoken", SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", SPLIT_PATTERN),
        ("byte_bpe_50k.tiktoken", r"\S+\s?|\s"),
    ],
)
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, name, pattern):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_noisy_texts(300),
        " ".join(generate_words(0, 600_000)),
    ]
    vocabulary = ByteVocabulary.from_file(resolve_tokenizer_path(name), pattern)
    reference_encoder = build_reference_encoder(name, pattern)
    rows = records(decode(encode(documents(spark, texts), vocabulary), vocabulary))
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == reference_encoder(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    vocabulary = ByteVocabulary.from_ranks(
        SINGLE_BYTE_RANKS | {b"bc": 300, b"ab": 301, b"aa": 302, b"xyz": 310}
    )
    encoded_df = encode(
        documents(spark, ["abc", "aaa", "xyz", "xyzz"]), vocabulary
    ).orderBy("doc_id")
    assert [row.token_ids for row in encoded_df.collect()] == [
        [97, 300],
        [302, 97],
        [310],
        list(b"xyzz"),
    ]


def test_round_trip_preserves_invalid_utf8(spark):
    # Synthetic text with deliberately invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF20C328' AS string) AS text")
    assert collect_sorted_tuples(
        round_trip(docs, ByteVocabulary.from_ranks(SINGLE_BYTE_RANKS)), "decoded"
    ) == [(b"a\xff \xc3(",)]


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_dataframe(
        spark,
        "place int, token_ids array<int>",
        [(0, None), (1, [104, None, -3, 256, 999, 105])],
    )
    assert collect_sorted_tuples(
        decode(df, ByteVocabulary.from_ranks(SINGLE_BYTE_RANKS)), "place", "decoded"
    ) == [(0, b""), (1, b"hi")]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteVocabulary.from_ranks({b"a": 0})


def test_job_returns_expected_token_counts_and_hashes(spark, tables):
    expected = []
    reference_encoder = build_reference_encoder("byte_bpe_50k.tiktoken")
    for row in read_input_rows(tables["sf0.01"]):
        ids = reference_encoder(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(
        byte_bpe_round_trip(spark, tables["sf0.01"])
    ) == sorted(expected)
