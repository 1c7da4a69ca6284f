"""Pack tokenised documents into training sequences with first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Pieces are randomly assigned to groups of bounded
size, and each group is packed independently, so packing runs in parallel and every sequence mixes sources.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.llm.support.arrays import (
    runs_to_binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
)
from tillhouse.llm.support.corpus import Corpus
from tillhouse.llm.support.encoder import Encoder
from tillhouse.llm.support.inputs import read_table, resolve_tokenizer_path
from tillhouse.llm.support.tasks import map_slices, prepare_workers, to_utf8_bytes

SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECES_SCHEMA = (
    "key long, doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_BYTES_PER_PIECE = 64


class CapacityTree:
    """A tournament tree over bins: each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the first bin it fits, in logarithmic time. Return the bin index and the offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for {size} tokens")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Run ``tokenize_and_split`` then ``bin_pack_pieces``, returning each piece's token ids and placement."""
    return bin_pack_pieces(
        tokenize_and_split(docs, tokenizer_path, length, end_id, seed), length
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
    seed: int = 0,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of at most ``length`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``,
    ``token_ids`` (little-endian 32-bit integers), a ``key`` that distinguishes duplicate rows, and a random
    ``group`` covering about ``group_bytes`` of text. A null or empty text yields only ``end_id``.
    Special token strings are encoded as ordinary text. All other input columns are dropped.
    """
    corpus = Corpus.of(docs.select("doc_id", "text"))
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = corpus.rows.select("key", col("doc_id").cast("long"), to_utf8_bytes())
    pieces = map_slices(
        texts, partial(_emit_pieces, definition, length, end_id), _PIECES_SCHEMA
    )
    num_groups = max(
        math.ceil(
            (corpus.text_bytes + _BYTES_PER_PIECE * corpus.documents) / group_bytes
        ),
        1,
    )
    return pieces.withColumn(
        "group", pmod(xxhash64(lit(seed), "key", "start"), lit(num_groups))
    )


def bin_pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack pieces contiguously from offset 0, replacing ``key`` and ``group`` with ``sequence_id`` and ``offset``.

    Each group is packed longest piece first, with ties broken by document, so the result is independent of row
    order. Sequence ids are unique but not consecutive. All other columns are included in the shuffle, so drop
    ``token_ids`` first if only the layout is needed.
    """
    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    schema = StructType(pieces.drop("key", "group").schema.fields + placement_fields)

    def first_fit_decreasing(group: pa.Table) -> pa.Table:
        keys, starts, sizes = (
            group[name].to_numpy() for name in ("key", "start", "length")
        )
        order = np.lexsort((starts, keys, -sizes))
        tree = CapacityTree(len(group), length)
        placements = np.empty((len(group), 2), np.int64)
        placements[order] = [tree.place(size) for size in sizes[order].tolist()]
        sequence_ids = pa.array(group["group"][0].as_py() << 32 | placements[:, 0])
        payload = group.drop_columns(["key", "group"])
        return payload.append_column("sequence_id", sequence_ids).append_column(
            "offset", pa.array(placements[:, 1])
        )

    prepare_workers(pieces.sparkSession)
    return pieces.groupBy("group").applyInArrow(first_fit_decreasing, schema)


def assemble_sequences(
    packed_pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ordered ``doc_ids`` and ``piece_lengths``, and its ``token_ids``.

    Token ids are padded to ``length`` unless the token count is a power of two, since such a sequence can be
    batched unpadded with others of the same length.
    """
    piece = struct("offset", "doc_id", "length", "token_ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").cast("int").alias("tokens"),
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(length)
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("piece_lengths"),
        rpad(token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias(
            "token_ids"
        ),
    )


_get_cached_encoder = lru_cache(maxsize=1)(Encoder)


def _emit_pieces(
    definition: Broadcast,
    length: int,
    end_id: int,
    keys: pa.Array,
    doc_ids: pa.Array,
    texts: pa.Array,
) -> Iterator[pa.RecordBatch]:
    encoded = _get_cached_encoder(definition.value).encode(texts)
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    token_ids = np.insert(
        encoded.flatten().to_numpy().astype("<u4"), np.cumsum(token_counts - 1), end_id
    )
    piece_offsets = lengths_to_offsets(-(-token_counts // length))
    doc_indices = offsets_to_run_ids(piece_offsets)
    starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * length
    sizes = np.minimum(token_counts[doc_indices] - starts, length)
    yield pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": sizes,
            "doc_tokens": token_counts[doc_indices],
            "token_ids": runs_to_binary_array(token_ids, lengths_to_offsets(sizes)),
        }
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(DEFAULT_TOKENIZER, tokenizer_dir),
    )
    packed_pieces = bin_pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )
    return packed_pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
