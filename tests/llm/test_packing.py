"""Tests for sequence packing: token preservation, packing efficiency and first-fit-decreasing placement."""

import random
import struct
import zlib
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_noisy_texts,
    generate_overlapping_texts,
    generate_words,
    read_input_rows,
)
from tests.support import make_dataframe, grouped, records, collect_sorted_tuples
from tillhouse.llm.packing import (
    DEFAULT_TOKENIZER,
    CapacityTree,
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    packing_layout,
    bin_pack_pieces,
)
from tillhouse.llm.support.inputs import resolve_tokenizer_path


def token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_contiguous(pieces, key_column, offset_column, get_allowed_lengths):
    """Assert that each group's pieces are contiguous from offset 0 and have an allowed total length."""
    for key, group in grouped(pieces, lambda piece: piece[key_column]).items():
        group.sort(key=lambda piece: piece[offset_column])
        *starts, end = accumulate((piece["length"] for piece in group), initial=0)
        assert [
            piece[offset_column] for piece in group
        ] == starts and end in get_allowed_lengths(key)


def test_capacity_tree_matches_linear_first_fit():
    sizes = random.Random(0).choices(range(1, 101), k=500)
    tree = CapacityTree(len(sizes), 100)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 100
        )
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size
    with pytest.raises(ValueError, match="no bin"):
        tree.place(101)


def test_packs_longest_pieces_first(spark):
    rows = [(key, key, 0, size, 0) for key, size in enumerate([3, 7, 5, 5, 2, 6])]
    pieces_df = make_dataframe(
        spark, "key long, doc_id long, start long, length long, group long", rows
    )
    layout = collect_sorted_tuples(
        bin_pack_pieces(pieces_df, 10), "sequence_id", "offset", "doc_id"
    )
    assert layout == [(0, 0, 1), (0, 7, 0), (1, 0, 5), (1, 6, 4), (2, 0, 2), (2, 5, 3)]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_every_token_is_in_exactly_one_piece(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_noisy_texts(300),
        *generate_overlapping_texts(0, 60, 40),
        " ".join(generate_words(1, 50_000)),
        "a" + " a" * 62,
    ]
    expected = token_ids(texts, name)
    pieces_df = tokenize_and_split(
        documents(spark, texts), resolve_tokenizer_path(name), 64, group_bytes=50_000
    )
    pieces = records(bin_pack_pieces(pieces_df, 64))
    for piece in pieces:
        doc_token_ids = expected[piece["doc_id"]]
        assert piece["token_ids"] == pack_token_ids(
            doc_token_ids[piece["start"] : piece["start"] + piece["length"]]
        )
        assert piece["doc_tokens"] == len(doc_token_ids) and piece["length"] > 0
    assert {piece["doc_id"] for piece in pieces} == set(range(len(texts)))
    assert_contiguous(pieces, "doc_id", "start", lambda doc_id: [len(expected[doc_id])])
    assert_contiguous(pieces, "sequence_id", "offset", lambda _: range(1, 65))


def test_layout_is_independent_of_partitioning(spark):
    texts = generate_overlapping_texts(2, 100, 30)
    tokenizer_path = resolve_tokenizer_path(DEFAULT_TOKENIZER)
    single_partition, multi_partition = (
        collect_sorted_tuples(
            pack_documents(documents(spark, texts, num_partitions), tokenizer_path, 128)
        )
        for num_partitions in (1, 5)
    )
    assert single_partition == multi_partition


def test_assembles_padded_sequences_and_preserves_duplicate_rows(spark):
    docs = make_dataframe(spark, DOCS_SCHEMA, [(4, "a b"), (4, "a b"), (None, None)])
    (sequence,) = records(
        assemble_sequences(
            pack_documents(docs, resolve_tokenizer_path(DEFAULT_TOKENIZER), 9), 9, 77
        )
    )
    assert (sequence["doc_ids"], sequence["piece_lengths"]) == ([4, 4, None], [3, 3, 1])
    assert sequence["token_ids"] == pack_token_ids(
        [*2 * token_ids(["a b"])[0], 1, 77, 77]
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    packed_df = pack_documents(
        documents(spark, ["a b c"]), resolve_tokenizer_path(DEFAULT_TOKENIZER)
    )
    assert collect_sorted_tuples(
        assemble_sequences(packed_df), "piece_lengths", "token_ids"
    ) == [([4], pack_token_ids(*token_ids(["a b c"])))]


def test_job_packs_all_tokens_with_low_padding_overhead(spark, tables):
    rows = read_input_rows(tables["sf0.01"])
    expected = dict(
        zip(
            (row["doc_id"] for row in rows),
            token_ids(row["text"] for row in rows),
            strict=True,
        )
    )
    pieces = records(packing_layout(spark, tables["sf0.01"]))
    for piece in pieces:
        ids = expected[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(pack_token_ids(ids))
    assert_contiguous(pieces, "doc_id", "start", lambda doc_id: [len(expected[doc_id])])
    assert_contiguous(pieces, "sequence_id", "offset", lambda _: range(1, 2049))
    total_tokens = sum(piece["length"] for piece in pieces)
    assert total_tokens == sum(map(len, expected.values()))
    assert total_tokens > 0.99 * 2048 * len({piece["sequence_id"] for piece in pieces})
