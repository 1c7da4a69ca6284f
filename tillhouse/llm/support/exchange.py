"""Shuffle small records, one for each word of a corpus.

Storing each record as a Spark row would be mostly overhead. Instead, the records in a batch that share a bucket
are shuffled as a single row, a compressed *packet*, and each bucket is processed as one NumPy array.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from tillhouse.llm.support.arrays import run_offsets
from tillhouse.llm.support.tasks import prepare_workers

PACKETS_SCHEMA = "bucket long, packet binary"

_MIN_RECORDS_FOR_PLANE_CODING = 256


@dataclass(frozen=True)
class Exchange:
    """Partitions records into buckets by the 64-bit hashes returned by ``route``.

    A batch is never split more than ``fan_out`` ways, so packets stay large regardless of the bucket count.
    With more buckets than that, records are partitioned by bucket range first and then repartitioned. Before
    each pass, the optional map-side ``combine`` can mark records to reroute most of a hot key and reduce skew.
    """

    record: np.dtype
    route: Callable[[np.ndarray], np.ndarray]
    buckets: int
    fan_out: int = 1024
    combine: Callable[[np.ndarray], np.ndarray] | None = None

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Partition and compress records into packets. Runs on the executors."""
        return self._deal(records, self._range_widths()[0])

    def grouped(self, packets_df: DataFrame) -> GroupedData:
        """Run any remaining partitioning passes and group the packets by their final bucket."""
        prepare_workers(packets_df.sparkSession)
        for range_width in self._range_widths()[1:]:
            packets_df = self._apply(
                packets_df.groupBy("bucket"),
                lambda records, width=range_width: self._deal(records, width),
                PACKETS_SCHEMA,
            )
        return packets_df.groupBy("bucket")

    def receive(
        self,
        packets_df: DataFrame,
        handler: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``handler`` to the records of each bucket. Record order is not guaranteed."""
        return self._apply(self.grouped(packets_df), handler, schema)

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Decompress packets into a single array of records. Runs on the executors."""
        decompressor = zstandard.ZstdDecompressor()
        record_size = self.record.itemsize
        frames = [packet.as_buffer() for packet in packets["packet"]]
        buffer = np.empty(
            (
                sum(map(zstandard.frame_content_size, frames)) // record_size,
                record_size,
            ),
            np.uint8,
        )
        offset = 0
        for frame in frames:
            planes = np.frombuffer(decompressor.decompress(frame), np.uint8).reshape(
                record_size, -1
            )
            buffer[offset : offset + planes.shape[1]] = planes.T
            offset += planes.shape[1]
        return buffer.view(self.record).ravel()

    def _apply(
        self,
        grouped_packets: GroupedData,
        handler: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def process_bucket(packets: pa.Table) -> pa.Table:
            return pa.Table.from_batches([handler(self.unpack(packets))])

        return grouped_packets.applyInArrow(process_bucket, schema)

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _deal(self, records: np.ndarray, range_width: int) -> pa.RecordBatch:
        records = self.combine(records) if self.combine else records
        hashes = self.route(records)
        range_ids = ((hashes >> 32) * self.buckets >> 32) // range_width
        sort_keys = np.sort(range_ids << 32 | np.arange(len(records), dtype=np.uint64))
        order = sort_keys.astype(np.uint32)
        range_ids = sort_keys >> 32
        hashes = hashes[order]
        planes = records.take(order).view(np.uint8).reshape(-1, self.record.itemsize).T
        compressor = zstandard.ZstdCompressor(level=1)
        buckets = []
        packets = []
        for start, end in pairwise(run_offsets(range_ids).tolist()):
            first_bucket = int(range_ids[start]) * range_width
            # The intermediate bucket in a range depends only on the packet's content, so retries are deterministic.
            buckets.append(
                first_bucket
                + int(hashes[start:end].sum())
                % min(range_width, self.buckets - first_bucket)
            )
            packets.append(
                _compress(compressor, np.ascontiguousarray(planes[:, start:end]))
            )
        return pa.record_batch(
            {
                "bucket": pa.array(buckets, pa.int64()),
                "packet": pa.array(packets, pa.binary()),
            }
        )


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    """Compress records by byte plane (all first bytes, then all second bytes, etc.), as most planes barely vary."""
    if planes.shape[1] < _MIN_RECORDS_FOR_PLANE_CODING:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(size=planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def make_records(record_dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field. Omitted fields default to zero."""
    records = np.zeros(len(next(iter(fields.values()))), record_dtype)
    for name, values in fields.items():
        records[name] = values
    return records
