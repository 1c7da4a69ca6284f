"""Cache tokenisation so that each distinct word is tokenised once per worker instead of at every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.support.arrays import flatten_bytes, runs_to_list_array

# Non-ASCII code points that Unicode classifies as whitespace.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_BYTES = [
    int.from_bytes(chr(space).encode()) for space in _UNICODE_SPACES
]


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts before each ASCII whitespace character that follows a non-whitespace character.

    A chunk is therefore a word with its leading whitespace. Returns the chunks and each text's offset into them.
    """
    data, text_offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]

    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    prev_bytes = sum(
        data[np.maximum(after_non_ascii - lag, 0)].astype(np.uint32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    is_boundary[after_non_ascii] = ~(
        np.isin(prev_bytes, _UNICODE_SPACE_BYTES)
        | np.isin(prev_bytes & 0xFFFF, _UNICODE_SPACE_BYTES)
    )

    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


class ChunkCache:
    """Cache of ``compute`` results per chunk. Evicts the least frequently used half when it exceeds ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], pa.Array],
        kind: pa.DataType,
        max_bytes: int = 32 << 20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_binary())
        self._values = pa.array([], kind)
        self._uses = np.zeros(0, np.float32)

    def values(self, chunks: pa.Array, batch_size: int = 1 << 14) -> pa.Array:
        """Return each chunk's value. Distinct cache misses go to ``compute`` sorted, ``batch_size`` per call."""
        while (
            len(self._chunks)
            and self._chunks.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._forget_half()
        encoded = chunks.dictionary_encode()
        matches = (
            pc.index_in(self._chunks, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        slots = np.full(len(encoded.dictionary), -1)
        slots[matches[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        misses = misses[pc.sort_indices(encoded.dictionary.take(misses)).to_numpy()]
        slots[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = encoded.dictionary.take(misses)
        new_values = [
            self._compute(new_chunks[i : i + batch_size].to_pylist())
            for i in range(0, len(new_chunks), batch_size)
        ]
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._values = pa.concat_arrays([self._values, *new_values])
        self._uses = np.pad(self._uses, (0, len(new_chunks)))
        self._uses[slots] += 1
        return self._values.take(slots).take(encoded.indices)

    def concatenated(self, texts: pa.Array) -> pa.ListArray:
        """Concatenate the values of each text's chunks into one list. Requires list-typed values."""
        chunks, offsets = split_chunks(texts)
        chunk_values = self.values(chunks)
        return runs_to_list_array(
            chunk_values.values, chunk_values.offsets.to_numpy()[offsets]
        )

    def _forget_half(self) -> None:
        retained_slots = np.sort(
            np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
        )
        self._chunks, self._values = self._chunks.take(
            retained_slots
        ), self._values.take(retained_slots)
        # Decay the usage counts so that the cache adapts when the corpus language changes.
        self._uses = self._uses[retained_slots] * 0.75
