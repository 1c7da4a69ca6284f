"""Find duplicate word sequences in a corpus by hash, along with their positions."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.support.arrays import mix64, run_offsets
from tillhouse.llm.support.exchange import PACKETS_SCHEMA, Exchange, make_records
from tillhouse.scratch import materialize

# Fields: word sequence hash (name), document key, word offset within the document, and duplicate state.
OCCURRENCE_DTYPE = np.dtype(
    [("name", "<u8"), ("key", "<i8"), ("position", "<i4"), ("state", "u1")]
)
ALONE, FIRST, LATER = range(3)


def make_occurrences(
    hashes: np.ndarray, keys: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Build occurrence records in the initial ``ALONE`` state (no known duplicates)."""
    return make_records(OCCURRENCE_DTYPE, name=hashes, key=keys, position=positions)


def mark_repeats(records: np.ndarray, above: int = 1) -> np.ndarray:
    """For hashes seen more than ``above`` times, mark the earliest occurrence ``FIRST`` and the rest ``LATER``."""
    candidates = np.flatnonzero(records["state"] != LATER)
    sorted_indices = candidates[np.argsort(records["name"][candidates])]
    counts = np.diff(run_offsets(records["name"][sorted_indices]))
    duplicate_indices = sorted_indices[np.repeat(counts > above, counts)]
    counts = counts[counts > above]
    if len(duplicate_indices):
        group_starts = np.cumsum(counts) - counts
        is_earliest = np.ones(len(duplicate_indices), bool)
        for field in ("key", "position"):
            values = np.where(
                is_earliest,
                records[field][duplicate_indices],
                np.iinfo(OCCURRENCE_DTYPE[field]).max,
            )
            is_earliest &= values == np.repeat(
                np.minimum.reduceat(values, group_starts), counts
            )
        records["state"][duplicate_indices] = np.where(is_earliest, FIRST, LATER)
    return records


def route_by_key(records: np.ndarray) -> np.ndarray:
    return mix64(records["key"])


def _route_by_hash(records: np.ndarray) -> np.ndarray:
    partition_hashes = records["name"].copy()
    duplicate_indices = np.flatnonzero(records["state"] == LATER)
    partition_hashes[duplicate_indices] = mix64(records["key"][duplicate_indices])
    return partition_hashes


@dataclass(frozen=True)
class DuplicateFinder:
    """Shuffles occurrences by hash to find duplicates, then shuffles the duplicates by document.

    Each batch first marks its duplicates map-side. Only its earliest occurrence of a hash goes to that hash's
    bucket. The rest are partitioned by document key, which avoids skew from passages that most documents share.
    """

    buckets: int

    @property
    def by_name(self) -> Exchange:
        return Exchange(
            OCCURRENCE_DTYPE, _route_by_hash, self.buckets, combine=mark_repeats
        )

    @property
    def by_document(self) -> Exchange:
        return Exchange(OCCURRENCE_DTYPE, route_by_key, self.buckets)

    def announce(self, records: np.ndarray) -> pa.RecordBatch:
        """Partition occurrences into packets for ``store_repeated``. Runs on the executors."""
        return self.by_name.send(records)

    def store_repeated(self, packets_df: DataFrame) -> DataFrame:
        """Materialize the occurrences whose hash appears more than once, as packets for ``per_document``."""

        def emit_duplicates(records: np.ndarray) -> pa.RecordBatch:
            return self.by_document.send(
                records.compress(mark_repeats(records)["state"] != ALONE)
            )

        return materialize(
            self.by_name.receive(packets_df, emit_duplicates, PACKETS_SCHEMA)
        )

    def per_document(
        self,
        duplicates_df: DataFrame,
        handler: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``handler`` to all duplicate occurrences in each bucket of documents, sorted by key and position."""

        def process_bucket(records: np.ndarray) -> pa.RecordBatch:
            doc_indices = np.unique(records["key"], return_inverse=True)[1]
            return handler(
                records.take(np.argsort(doc_indices << 32 | records["position"]))
            )

        return self.by_document.receive(duplicates_df, process_bucket, schema)
