"""Vectorized word splitting and hashing for batches of texts, without allocating a string per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.support.arrays import flatten_bytes, mix64, offsets_to_run_ids

# Byte-to-class lookup tables. Class 0 is ASCII whitespace; a word is a maximal run of any other single class.
WHITESPACE_BYTE_CLASSES = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    byte_class + (chr(byte) in string.punctuation)
    for byte, byte_class in enumerate(WHITESPACE_BYTE_CLASSES)
)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_THRESHOLD = 32


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(left * _HASH_BASE + right)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        class_table: bytes = WHITESPACE_BYTE_CLASSES,
        fold_case: bool = False,
    ) -> Words:
        """Split UTF-8 texts into words. ``fold_case`` lowercases ASCII letters first."""
        data, text_offsets = flatten_bytes(texts)
        content = data.tobytes().lower() if fold_case else data.tobytes()
        classes = np.frombuffer(
            b"\0" + content.translate(class_table) + b"\0", np.uint8
        )
        is_boundary = classes[:-1] != classes[1:]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & (classes[1:] > 0))
        ends = np.flatnonzero(is_boundary & (classes[:-1] > 0))
        padded = np.frombuffer(content + bytes(8), np.uint8)
        return cls(
            padded, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_run_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = chain(
            mix64(lengths),
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            remaining = np.flatnonzero(lengths > offset)
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            hashes[remaining] = chain(
                hashes[remaining], uint64_view[self.starts[remaining] + offset] & mask
            )
        for word_index in np.flatnonzero(lengths > _LONG_WORD_THRESHOLD):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word. Only entries at ``gram_starts`` are valid."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, min(n, len(ngram_hashes))):
            ngram_hashes[:-shift] *= _HASH_BASE
            ngram_hashes[:-shift] += self.hashes[shift:]
        return mix64(ngram_hashes)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of each n-gram that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.starts)) + n <= np.repeat(self.offsets[1:], self.counts)
        )

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its text."""
        return word_indices - self.offsets[self.owners[word_indices]]
