"""Tiles: bounded batches of similar sets, with group filtering and member verification done as matrix operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.llm.jaccard_join.shingles import JaccardThreshold
from tillhouse.llm.support.arrays import (
    flatten_bytes,
    runs_to_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
)

# Comparison results: ``links`` counts the documents matched to set ``key``; ``root`` is a key in the same component.
FINDINGS_SCHEMA = "key long, links long, root long"
TILES_SCHEMA = (
    "tile long, family long, smallest long, largest long, probes array<long>, content binary, "
    "findings array<struct<key: long, links: long, root: long>>"
)

_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Tile:
    """A batch of sets whose shared shingles are dictionary-encoded as ``codes`` into a sorted ``vocabulary``.

    Consecutive members with the same size and prefix form a group; ``group_offsets`` marks where each starts.
    ``roots`` maps each member to the index of the minimum-key member of its connected component within the tile.
    """

    keys: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    group_offsets: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray
    roots: np.ndarray

    def to_bytes(self) -> bytes:
        arrays = [getattr(self, field.name) for field in fields(self)]
        return zstandard.compress(
            np.concatenate([list(map(len, arrays)), *arrays], dtype="<i8").tobytes(), 1
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Tile:
        values = np.frombuffer(zstandard.decompress(content), "<i8")
        num_fields = len(fields(cls))
        return cls(*np.split(values[num_fields:], np.cumsum(values[: num_fields - 1])))

    def entries(
        self, member_idx: np.ndarray, lengths: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members' first ``lengths`` (or all) codes as (rows, codes), where rows index ``member_idx``."""
        lengths = np.diff(self.offsets)[member_idx] if lengths is None else lengths
        row_offsets = lengths_to_offsets(lengths)
        rows = offsets_to_run_ids(row_offsets)
        return (
            rows,
            self.codes[
                (self.offsets[member_idx] - row_offsets[:-1])[rows]
                + np.arange(len(rows))
            ],
        )

    def group_prefixes(
        self, similarity: JaccardThreshold
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``entries`` of each group's prefix."""
        group_starts = self.group_offsets[:-1]
        return self.entries(
            group_starts,
            similarity.prefix_lengths(self.sizes, np.diff(self.offsets))[group_starts],
        )


def cut_tiles(
    similarity: JaccardThreshold,
    capacity: int,
    shingles: pa.Array,
    families: pa.Array,
    *columns: pa.Array,
) -> Iterator[pa.RecordBatch]:
    """Split sorted sets into tiles (``TILES_SCHEMA`` rows) and link the similar sets within each tile.

    A tile has at most ``capacity`` members, all with the same family and anchor. Its ``probes`` are the
    shingles in its groups' prefixes.
    """
    anchors, sizes, prefixes, keys, copies = (column.to_numpy() for column in columns)
    data, byte_offsets = flatten_bytes(shingles)
    hashes = data.view("<i8")
    offsets = byte_offsets // 8
    anchor_offsets = run_offsets(
        families.dictionary_encode("encode").indices.to_numpy(), anchors
    )
    bounds = run_offsets(
        offsets_to_run_ids(anchor_offsets),
        (np.arange(len(keys)) - anchor_offsets[offsets_to_run_ids(anchor_offsets)])
        // capacity,
    )

    probes = []
    contents = []
    link_counts = np.zeros_like(keys)
    roots = keys.copy()
    for start, end in pairwise(bounds):
        span, num_members = slice(start, end), end - start
        vocabulary, codes = np.unique(
            hashes[offsets[start] : offsets[end]], return_inverse=True
        )
        local_offsets = offsets[start : end + 1] - offsets[start]
        group_offsets = run_offsets(sizes[span], prefixes[span])
        tile = Tile(
            keys[span],
            copies[span],
            sizes[span],
            local_offsets,
            group_offsets,
            vocabulary,
            codes,
            np.arange(num_members),
        )
        if num_members > 1:
            left_idx, right_idx = _find_similar_pairs(similarity, tile, tile)
            tile = replace(
                tile, roots=_find_component_roots(tile.keys, left_idx, right_idx)
            )
            link_counts[span], roots[span] = (
                _count_links(tile.copies, left_idx, right_idx),
                tile.keys[tile.roots],
            )
        probes.append(vocabulary[np.unique(tile.group_prefixes(similarity)[1])])
        contents.append(tile.to_bytes())
    findings = pa.StructArray.from_arrays(
        [keys, link_counts, roots], ["key", "links", "root"]
    )
    yield pa.record_batch(
        {
            "tile": keys[bounds[:-1]],
            "family": families.take(bounds[:-1]),
            "smallest": sizes[bounds[:-1]],
            "largest": sizes[bounds[1:] - 1],
            "probes": pa.array(probes, pa.list_(pa.int64())),
            "content": pa.array(contents, pa.binary()),
            "findings": runs_to_list_array(findings, bounds),
        }
    )


def compare_tiles(
    similarity: JaccardThreshold, lefts: pa.Array, rights: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Compare pairs of different tiles and yield the results as ``FINDINGS_SCHEMA`` batches."""
    buffer, num_rows = [], 0
    for num_processed, pair in enumerate(
        zip(lefts.to_pylist(), rights.to_pylist(), strict=True), start=1
    ):
        buffer.append(_findings(similarity, *map(Tile.from_bytes, pair)))
        num_rows += buffer[-1].shape[1]
        if num_processed == len(lefts) or num_rows >= 1 << 16:
            yield pa.record_batch(
                list(np.concatenate(buffer, axis=1)), ["key", "links", "root"]
            )
            buffer, num_rows = [], 0


def _findings(similarity: JaccardThreshold, left: Tile, right: Tile) -> np.ndarray:
    """Compare two tiles. Members are already connected to their roots, so only the roots need to be merged."""
    left_idx, right_idx = _find_similar_pairs(similarity, left, right)
    right_idx = right_idx + len(left.keys)
    keys = np.append(left.keys, right.keys)
    link_counts = _count_links(
        np.append(left.copies, right.copies), left_idx, right_idx
    )
    local_roots = np.append(left.roots, right.roots + len(left.keys))
    roots = keys[
        _find_component_roots(keys, local_roots[left_idx], local_roots[right_idx])
    ]
    return np.stack([keys, link_counts, roots])[:, (link_counts > 0) | (roots != keys)]


def _count_links(copies: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    link_counts = np.bincount(src, copies[dst], len(copies)) + np.bincount(
        dst, copies[src], len(copies)
    )
    return link_counts.astype(np.int64)


def _find_similar_pairs(
    similarity: JaccardThreshold, left: Tile, right: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Filter group pairs by size and prefix, expand them into member pairs, and verify their exact similarity."""
    positions = np.minimum(
        np.searchsorted(left.vocabulary, right.vocabulary), len(left.vocabulary) - 1
    )
    right_to_left_code = np.where(
        left.vocabulary[positions] == right.vocabulary, positions, len(left.vocabulary)
    )

    def compute_overlaps(left_entries: tuple, right_entries: tuple) -> np.ndarray:
        return _count_overlaps(
            left_entries,
            (right_entries[0], right_to_left_code[right_entries[1]]),
            len(left.vocabulary) + 1,
        )

    left_sizes = left.sizes[left.group_offsets[:-1], None]
    right_sizes = right.sizes[right.group_offsets[:-1]]
    group_mask = similarity.links(
        np.minimum(left_sizes, right_sizes), left_sizes, right_sizes
    )
    group_mask &= (
        compute_overlaps(
            left.group_prefixes(similarity), right.group_prefixes(similarity)
        )
        > 0
    )

    candidate_mask = group_mask[offsets_to_run_ids(left.group_offsets)][
        :, offsets_to_run_ids(right.group_offsets)
    ]
    candidate_mask = np.triu(candidate_mask, 1) if right is left else candidate_mask
    left_idx = np.flatnonzero(candidate_mask.any(axis=1))
    right_idx = np.flatnonzero(candidate_mask.any(axis=0))
    if not len(left_idx):
        return left_idx, right_idx
    overlap = compute_overlaps(left.entries(left_idx), right.entries(right_idx))
    meets_threshold = similarity.links(
        overlap, left.sizes[left_idx, None], right.sizes[right_idx]
    )
    rows, columns = np.nonzero(candidate_mask[left_idx][:, right_idx] & meets_threshold)
    return left_idx[rows], right_idx[columns]


def _count_overlaps(left: tuple, right: tuple, num_codes: int) -> np.ndarray:
    """Count the codes shared by each pair of left and right rows by multiplying two binary matrices."""
    is_shared = (np.bincount(left[1], minlength=num_codes) > 0) & (
        np.bincount(right[1], minlength=num_codes) > 0
    )
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    num_columns = int(is_shared.sum())
    coordinates = [(rows, code_to_column[codes]) for rows, codes in (left, right)]
    overlap = np.zeros([rows[-1] + 1 for rows, _ in coordinates], np.int64)
    batch_width = _MAX_CELLS_PER_BATCH // max(overlap.shape)
    for start in range(0, num_columns, batch_width):
        matrices = []
        for rows, columns in coordinates:
            matrix = np.zeros(
                (rows[-1] + 1, min(batch_width, num_columns - start)), np.float32
            )
            in_batch = (columns >= start) & (columns < start + batch_width)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
            matrices.append(matrix)
        overlap += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlap


def _find_component_roots(
    keys: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return, for each member, the index of the minimum-key member of its connected component."""
    key_order = np.argsort(keys)
    ranks = np.argsort(key_order)
    roots = np.arange(len(keys))
    src = ranks[src]
    dst = ranks[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return key_order[roots[ranks]]
