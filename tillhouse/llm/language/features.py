"""Vectorised extraction of hashed character n-gram features with TF-IDF weighting."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tillhouse.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
)

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3
# Feature extraction uses dozens of bytes per character, so keep slices small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramCounts:
    """A sparse CSR matrix: the ``features`` and ``counts`` of text ``t`` are at ``offsets[t]:offsets[t + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NgramCounts:
        """Count n-grams after lowercasing the texts and collapsing each run of ASCII non-letters to one space."""
        if len(texts) >> (32 - FEATURE_BITS):
            raise ValueError("too many texts to number beside the features in 32 bits")
        padded = [
            f" {(text or b'').decode('utf-8', 'replace').lower()} "
            for text in texts.to_pylist()
        ]
        text_offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        is_letter = _build_letter_mask().take(code_points)
        has_letter = np.logical_or.reduceat(is_letter, text_offsets[:-1])

        is_word_char = is_letter | (code_points >= 0x80)
        keep_mask = is_word_char.copy()
        keep_mask[1:] |= is_word_char[:-1]
        keep_mask[text_offsets[:-1]] = True
        code_points = np.where(is_word_char, code_points, np.uint32(ord(" "))).compress(
            keep_mask
        )
        row_bits = (
            offsets_to_run_ids(text_offsets).compress(keep_mask).view(np.uint32)
            << FEATURE_BITS
        )

        packed_keys = []
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for shift in range(min(MAX_NGRAM_LENGTH, len(code_points))):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[shift:]
            ) * _HASH_MULTIPLIER
            start_row_bits = row_bits[: len(hashes)]
            packed_keys.append(
                (start_row_bits | hashes >> (32 - FEATURE_BITS)).compress(
                    start_row_bits == row_bits[shift:]
                )
            )
        sorted_keys = np.sort(np.concatenate(packed_keys))
        key_offsets = run_offsets(sorted_keys)
        distinct_keys = sorted_keys[key_offsets[:-1]]
        offsets = np.searchsorted(
            distinct_keys >> FEATURE_BITS, np.arange(len(texts) + 1)
        )
        return cls(
            offsets,
            (distinct_keys & (NUM_FEATURES - 1)).astype(np.int32),
            np.diff(key_offsets),
            has_letter,
        )

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return each entry's TF-IDF weight: sublinear term frequency times ``idf``, L2-normalised per text."""
        weights = (1 + np.log(self.counts)) * idf[self.features]
        rows = offsets_to_run_ids(self.offsets)
        return weights / np.sqrt(np.bincount(rows, weights * weights))[rows]


@cache
def _build_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
