"""Backfill a streaming job by replaying stored rows one batch at a time."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame

from tillhouse.folders import Folder
from tillhouse.functions.clock import period_index
from tillhouse.scratch import scratch_folder, scratch_scope

_DELIVERY_COLUMN = "entrega"


class Replay:
    """Replay stored rows as a stream of numbered batches.

    Watermarks advance between micro-batches, so a watermarked job reproduces past results only if the batch
    boundaries are the same. The rows are written once, in parallel, to one directory per batch. Iterating
    moves those directories one at a time into the source directory of ``stream``.

    Pass ``state_dir`` to persist progress between runs. If it is already populated, the replay resumes from
    the pending batches, so a restarted job never receives a row twice.
    """

    def __init__(
        self, rows: DataFrame, batch_number: Column, state_dir: Folder | None = None
    ) -> None:
        state_dir = state_dir or scratch_folder(rows.sparkSession)
        self._waiting = state_dir / "waiting"
        self._arrived = (state_dir / "arrived").create()
        if not self._waiting.exists():
            with scratch_scope():
                staging_dir = (
                    scratch_folder(rows.sparkSession, beside=state_dir) / "rows"
                )
                batched_df = rows.withColumn(
                    _DELIVERY_COLUMN, batch_number.cast("long")
                )
                batched_df.write.partitionBy(_DELIVERY_COLUMN).parquet(staging_dir.path)
                staging_dir.move_to(self._waiting)
        reader = rows.sparkSession.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._arrived.path)

    @classmethod
    def hourly(
        cls,
        rows: DataFrame,
        state_dir: Folder | None = None,
        arrival_col: str = "recibido_ts",
    ) -> "Replay":
        """Create a replay with one batch per UTC hour of arrival."""
        return cls(rows, period_index(arrival_col, timedelta(hours=1)), state_dir)

    def deliver(self, batch_number: int) -> None:
        """Move a pending batch, if it exists, into the stream's source directory."""
        batch_dir = self._waiting / f"{_DELIVERY_COLUMN}={batch_number}"
        if batch_dir.exists():
            batch_dir.move_to(self._arrived / str(batch_number))

    def __iter__(self) -> Iterator[int]:
        """Deliver pending batches in order, yielding their numbers. If there are none, yield 0 so the job runs."""
        dir_names = [
            name
            for name in self._waiting.names()
            if name.startswith(f"{_DELIVERY_COLUMN}=")
        ]
        for batch_number in sorted(
            int(name.partition("=")[2]) for name in dir_names
        ) or [0]:
            self.deliver(batch_number)
            yield batch_number
