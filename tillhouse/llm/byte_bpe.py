"""Byte-level BPE tokenization using a SentencePiece model generated from a file of token ranks.

SentencePiece merges the adjacent pair whose concatenation has the highest score, leftmost first. This is
equivalent to byte-level BPE when each byte maps to one character, each token's score is its negated rank,
and normalisation is disabled.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.support.arrays import (
    runs_to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from tillhouse.llm.support.chunks import ChunkCache
from tillhouse.llm.support.inputs import read_table, resolve_tokenizer_path
from tillhouse.llm.support.tasks import with_computed_columns, to_utf8_bytes

# The standard pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the character U+0100 + b, a range with no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_TYPE_UNKNOWN, _TYPE_BPE = 2, 2


@dataclass(frozen=True)
class ByteVocabulary:
    """A serialised SentencePiece model, the rank of each of its pieces, and the pre-tokenization pattern."""

    model: bytes
    ranks: tuple[int, ...]
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        tokens = sorted(ranks, key=ranks.get)
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _bytes_to_chars(t).encode())
            + _encode_protobuf_field(_PIECE_SCORE, -float(ranks[t]))
            for t in tokens
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
        )
        disabled_flags = (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
        normalizer_spec = _encode_protobuf_field(
            _NORMALIZER_NAME, b"identity"
        ) + b"".join(_encode_protobuf_field(flag, 0) for flag in disabled_flags)
        model = (
            b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
            + _encode_protobuf_field(
                _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
            )
            + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer_spec)
        )
        return cls(model, tuple(ranks[token] for token in tokens), pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without special tokens. Null text produces no tokens."""
    return _apply(
        docs, vocabulary, _encode_batch, "token_ids array<int>", to_utf8_bytes()
    )


def decode(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, skipping nulls and out-of-vocabulary ids."""
    return _apply(df, vocabulary, _decode_batch, "decoded binary", col("token_ids"))


def round_trip(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Encode and then decode in a single pass through the Python worker."""
    return _apply(
        docs,
        vocabulary,
        _round_trip_batch,
        "token_ids array<int>, decoded binary",
        to_utf8_bytes(),
    )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


class _Codec:
    def __init__(self, vocabulary: ByteVocabulary) -> None:
        self._processor = SentencePieceProcessor(model_proto=vocabulary.model)
        self._ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._cache = ChunkCache(self._encode_each, pa.list_(pa.int32()))
        # Reserve an empty entry after the highest rank as the sentinel for unknown ids.
        tokens = [b""] * (max(self._ranks) + 2)
        for piece_id, rank in enumerate(self._ranks):
            tokens[rank] = (
                self._processor.id_to_piece(piece_id)
                .translate(_CHAR_TO_BYTE)
                .encode("latin-1")
            )
        self._tokens = pa.array(tokens, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # The chunk cache is only known to be safe for the default pattern, which never matches past the end of a word.
        if self._pattern.pattern == SPLIT_PATTERN:
            return self._cache.concatenated(texts)
        return pa.concat_arrays(
            [self._encode_each([text or b""]) for text in texts.to_pylist()]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        data, offsets = flatten_bytes(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        return runs_to_binary_array(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _encode_each(self, texts: list[bytes]) -> pa.ListArray:
        matches = [
            [m[0] for m in self._pattern.finditer(t.decode("utf-8", "surrogateescape"))]
            for t in texts
        ]
        pre_tokens = [
            _bytes_to_chars(match.encode("utf-8", "surrogateescape"))
            for match in chain(*matches)
        ]
        merged = iter(map(self._merge, pre_tokens))
        ids = [
            [
                self._ranks[piece_id]
                for piece_id in chain(*islice(merged, len(text_matches)))
            ]
            for text_matches in matches
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _merge(self, pre_token: str) -> list[int]:
        """Apply BPE merges. A pre-token already in the vocabulary is kept whole, even if no merges produce it."""
        piece_id = self._processor.piece_to_id(pre_token)
        return (
            [piece_id]
            if piece_id < len(self._ranks)
            else self._processor.encode(pre_token)
        )


_get_cached_codec = lru_cache(maxsize=1)(_Codec)


def _apply(
    df: DataFrame,
    vocabulary: ByteVocabulary,
    batch_fn: Callable,
    schema: str,
    input_col: Column,
) -> DataFrame:
    return with_computed_columns(
        df,
        partial(batch_fn, df.sparkSession.sparkContext.broadcast(vocabulary)),
        schema,
        input_col,
    )


def _encode_batch(vocabulary: Broadcast, texts: pa.Array) -> tuple:
    return (_get_cached_codec(vocabulary.value).encode(texts),)


def _decode_batch(vocabulary: Broadcast, token_ids: pa.ListArray) -> tuple:
    return (_get_cached_codec(vocabulary.value).decode(token_ids),)


def _round_trip_batch(vocabulary: Broadcast, texts: pa.Array) -> tuple:
    encoded = _encode_batch(vocabulary, texts)
    return encoded + _decode_batch(vocabulary, *encoded)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = ByteVocabulary.from_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    round_trip_df = round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return round_trip_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
