"""Build word spans and remove them from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from tillhouse.llm.support.arrays import runs_to_list_array
from tillhouse.llm.support.tasks import with_computed_columns, to_utf8_bytes
from tillhouse.llm.support.words import Words

# Zero-based word positions; the end is exclusive.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def covered_spans(
    windows: np.ndarray, window_size: int, keys: np.ndarray
) -> pa.ListArray:
    """Merge each key's windows into spans. ``keys`` must be ascending and ``windows`` sorted by key and position."""
    window_keys = windows["key"]
    positions = windows["position"]
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = (window_keys[1:] != window_keys[:-1]) | (
        positions[1:] > positions[:-1] + window_size
    )
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    spans = pa.StructArray.from_arrays(
        [positions[is_start], positions[is_end] + window_size], ["start", "end"]
    )
    return runs_to_list_array(
        spans, np.append(np.searchsorted(window_keys[is_start], keys), len(spans))
    )


def remove_spans(df: DataFrame) -> DataFrame:
    """Remove ``removed_spans`` (null is treated as empty) from ``text``, and add ``n_words`` and ``n_removed``.

    A span's trailing whitespace is removed too, or its leading whitespace if it ends the text. The rest is unchanged.
    """
    spans = coalesce("removed_spans", array().cast(SPANS_TYPE))
    result_df = with_computed_columns(
        df,
        _remove_spans_batch,
        "n_words long, n_removed long, shortened binary",
        to_utf8_bytes(),
        col("removed_spans"),
    )
    text = coalesce(col("shortened").cast("string"), col("text").cast("string"))
    return result_df.withColumns({"text": text, "removed_spans": spans}).drop(
        "shortened"
    )


def _remove_spans_batch(texts: pa.Array, removed_spans: pa.ListArray) -> tuple:
    words = Words.of(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    shortened_texts = [None] * len(texts)
    for text_index, spans in enumerate(removed_spans.to_pylist()):
        if not spans:
            continue
        first_word, words_end = words.offsets[text_index : text_index + 2]
        cursor, text_end = words.text_offsets[text_index : text_index + 2]
        segments = []
        for span in spans:
            start = first_word + span["start"]
            end = first_word + span["end"]
            removed_counts[text_index] += end - start
            segment = words.data[cursor : words.starts[start]].tobytes()
            segments.append(segment if end < words_end else segment.rstrip())
            cursor = words.starts[end] if end < words_end else text_end
        shortened_texts[text_index] = (
            b"".join(segments) + words.data[cursor:text_end].tobytes()
        )
    return words.counts, removed_counts, shortened_texts
