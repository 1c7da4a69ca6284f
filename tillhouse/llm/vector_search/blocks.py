"""Executor-side operations on blocks of vectors: quantization, approximate scans and exact scoring.

*Distance* is the negated inner product, so lower is better.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from tillhouse.llm.support.arrays import runs_to_list_array

FILES_SCHEMA = "block int, ids array<long>, file binary"
# One row per query and group of blocks: the k smallest upper bounds overall, and each block's minimum lower bound.
SCANS_SCHEMA = (
    "query_id long, uppers array<double>, block array<int>, lower array<double>"
)

_MAX_BOUNDS_PER_BATCH = 1 << 20
# Cells are widened by this relative margin, which far exceeds any rounding error in a bound.
_ROUNDING_MARGIN = 1e-9
_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ApproximationFile:
    """The quantization cell of every vector component. ``marks`` holds each dimension's quantile boundaries."""

    marks: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, bits: int) -> ApproximationFile:
        ranks = np.linspace(0, len(vectors) - 1, (1 << bits) + 1).round().astype(int)
        boundaries = np.sort(vectors.T, axis=1)[:, ranks]
        cells = np.empty(vectors.shape, np.uint8)
        for dim, dim_boundaries in enumerate(boundaries):
            cells[:, dim] = np.searchsorted(
                dim_boundaries[1:-1], vectors[:, dim], "right"
            )
        return cls(boundaries, cells)

    @classmethod
    def from_bytes(cls, content: bytes) -> ApproximationFile:
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, marks=self.marks, cells=self.cells)
        return buffer.getvalue()

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the center and half-widths of each vector's cell."""
        low = self.marks[:, :-1].astype(np.float64)
        high = self.marks[:, 1:].astype(np.float64)
        radii = (high - low) / 2 + _ROUNDING_MARGIN * np.maximum(
            np.abs(low), np.abs(high)
        )
        cell_indices = np.arange(len(self.marks)), self.cells
        return ((low + high) / 2)[cell_indices], radii[cell_indices]

    def bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice of each query batch, with lower and upper bounds on its distances to every vector."""
        centers, radii = self.boxes()
        batch_size = max(_MAX_BOUNDS_PER_BATCH // len(self.cells), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float64)
            center_distances = -batch @ centers.T
            margins = np.abs(batch) @ radii.T
            distance_bounds = center_distances - margins, center_distances + margins
            if self.marks.dtype.kind == "i":
                distance_bounds = [
                    bound.clip(-_INT64_MAX, _INT64_MAX - 1024, out=bound)
                    for bound in distance_bounds
                ]
            yield slice(start, start + len(batch)), *distance_bounds


def quantise(block: pa.Table, bits: int) -> pa.Table:
    """Quantize a block of vectors into a single ``FILES_SCHEMA`` row."""
    va_file = ApproximationFile.of(_embeddings_to_matrix(block), bits)
    ids = _matrix_to_list_array(block["vec_id"].to_numpy()[None])
    return pa.table(
        {"block": block["block"][:1], "ids": ids, "file": [va_file.to_bytes()]}
    )


def scan_approximations(files: pa.Table, query_table: pa.Table, k: int) -> pa.Table:
    """Compute a ``SCANS_SCHEMA`` row per query from the quantized cells. Missing candidates get infinite bounds."""
    query_ids = query_table["query_id"].to_numpy()
    upper_bounds = np.full((len(query_table), k), np.inf)
    lower_bounds = np.empty((len(query_table), len(files)))
    for file_index, (ids, content) in enumerate(
        zip(files["ids"], files["file"], strict=True)
    ):
        va_file = ApproximationFile.from_bytes(content.as_py())
        for query_slice, lower, upper in va_file.bounds(
            _embeddings_to_matrix(query_table, len(va_file.marks))
        ):
            is_self_match = query_ids[query_slice, None] == ids.values.to_numpy()
            lower[is_self_match] = upper[is_self_match] = np.inf
            lower_bounds[query_slice, file_index] = lower.min(axis=1)
            upper_bounds[query_slice] = np.partition(
                np.hstack([upper_bounds[query_slice], upper]), k - 1, axis=1
            )[:, :k]
    block_ids = np.broadcast_to(files["block"].to_numpy(), lower_bounds.shape)
    list_columns = map(_matrix_to_list_array, (upper_bounds, block_ids, lower_bounds))
    return pa.table(
        [query_ids, *list_columns], ["query_id", "uppers", "block", "lower"]
    )


def refine_candidates(
    block: pa.Table, query_table: pa.Table, k: int, bits: int
) -> pa.Table:
    """Return each query's top ``k`` vectors and exact scores, among those with a lower bound within its ``limit``."""
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = _embeddings_to_matrix(block)
    query_ids = query_table["query_id"].to_numpy()
    limits = query_table["limit"].to_numpy()
    queries = _embeddings_to_matrix(query_table, vectors.shape[1])
    score_fn = _make_exact_scorer(vectors, queries)
    results = [(query_ids[:0], ids[:0], np.zeros(0, vectors.dtype))]
    for query_slice, lower_bounds, upper_bounds in ApproximationFile.of(
        vectors, bits
    ).bounds(queries):
        for query_index, (lower, upper) in enumerate(
            zip(lower_bounds, upper_bounds, strict=True), query_slice.start
        ):
            candidates = np.flatnonzero(
                (lower <= limits[query_index]) & (ids != query_ids[query_index])
            )
            rows, scores = find_top_k_with_bounds(
                candidates, lower, upper, partial(score_fn, queries[query_index]), k
            )
            results.append(
                (
                    np.full(len(rows), query_ids[query_index]),
                    ids[rows],
                    scores.astype(vectors.dtype),
                )
            )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def find_top_k_with_bounds(
    candidates: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    score_fn: Callable[[np.ndarray], np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and scores, pruning by distance bounds. ``candidates`` must be ascending."""
    if len(candidates) > k:
        candidates = candidates[
            lower[candidates] <= np.partition(upper[candidates], k - 1)[k - 1]
        ]
    pending = candidates[np.argsort(lower[candidates], kind="stable")]
    top_k = pending[:0]
    scores = score_fn(pending[:0])
    batch_size = k
    while len(pending) and (
        len(top_k) < k
        or (lower.item(pending[0]), pending[0]) < (-scores.item(-1), top_k[-1])
    ):
        top_k = np.append(top_k, pending[:batch_size])
        scores = np.append(scores, score_fn(pending[:batch_size]))
        order = np.lexsort((top_k, -scores))[:k]
        top_k = top_k[order]
        scores = scores[order]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
    return top_k, scores


def _make_exact_scorer(
    vectors: np.ndarray, queries: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that scores a query against given rows, using Python integers if int64 could overflow."""
    max_abs = [
        max(float(matrix.max(initial=0)), -float(matrix.min(initial=0)))
        for matrix in (vectors, queries)
    ]
    if (
        vectors.dtype.kind == "i"
        and math.prod(max_abs) * vectors.shape[1] >= _INT64_MAX / 2
    ):
        return lambda query, rows: (
            vectors[rows].astype(object) @ query.astype(object)
        ).clip(-_INT64_MAX, _INT64_MAX)
    return lambda query, rows: (vectors[rows] * query).sum(axis=1)


def _embeddings_to_matrix(table: pa.Table, num_dims: int | None = None) -> np.ndarray:
    """Stack embeddings as matrix rows, zero-padded or truncated to ``num_dims`` (default: the longest embedding)."""
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    max_length = int(lengths.max(initial=num_dims or 1))
    matrix = np.zeros((len(lengths), max_length), values.dtype)
    matrix[np.arange(max_length) < lengths[:, None]] = values
    return matrix[:, :num_dims]


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return runs_to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
