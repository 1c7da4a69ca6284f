"""Start and supervise named, checkpointed streaming queries that write to tables or the console."""

import logging
import signal
import threading
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.folders import Folder
from tillhouse.functions.clock import to_interval_string
from tillhouse.scratch import scratch_scope
from tillhouse.session import is_local
from tillhouse.sources.keyed import MergeOnReadTable
from tillhouse.sources.tables import Partitioning, Table, Warehouse

log = logging.getLogger(__name__)

REFRESH_INTERVAL = timedelta(seconds=10)
_SHUTDOWN_GRACE_SECONDS = 30
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming query that keeps it up to date."""

    query: StreamingQuery
    table: Table | MergeOnReadTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, raising its error if it failed, and read the table."""
        self.query.awaitTermination()
        return self.table.read()


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries whose output and checkpoints are stored in one warehouse.

    If ``every`` is set, queries trigger at that interval until stopped. Otherwise they process the available
    data and terminate. In both modes, a query restarted under the same name resumes from its checkpoint.
    """

    warehouse: Warehouse
    every: timedelta | None = None

    @classmethod
    def once(cls, spark: SparkSession, out_dir: str | None = None) -> "StreamRunner":
        """Create a runner whose queries process the available data and terminate."""
        return cls(Warehouse(spark, out_dir))

    def table(self, name: str, partition_by: Partitioning = ()) -> Table:
        """Return a streaming output table under the warehouse's ``live/`` prefix."""
        return self.warehouse.table(f"live/{name}", partition_by)

    def keyed_table(
        self, name: str, keys: Sequence[str], partition_by: Partitioning
    ) -> MergeOnReadTable:
        """Return a merge-on-read table under ``live/`` that supports upserts."""
        return MergeOnReadTable(self.warehouse, f"live/{name}", keys, partition_by)

    def replay_home(self, name: str) -> Folder:
        """Return the folder that holds the replay batches for a backfill of the query ``name``."""
        return self.warehouse.root / "replays" / name

    def append(self, name: str, df: DataFrame) -> LiveTable:
        """Append each row to the table ``name`` exactly once. Aggregated rows are appended once final."""
        table = self.table(name).create_if_missing(df)
        writer = df.writeStream.format(table.file_format).option(
            "path", table.location()
        )
        return LiveTable(self._start(name, writer.outputMode("append")), table)

    def upsert(
        self,
        name: str,
        aggregated_df: DataFrame,
        keys: Sequence[str],
        partition_by: Partitioning,
        after_upsert: Callable[[MergeOnReadTable, int], None] | None = None,
    ) -> LiveTable:
        """Upsert a streaming aggregation into the table ``name``, writing only the rows each trigger changes.

        ``after_upsert`` is called with the table and the revision just written, to refresh derived tables.
        """
        table = self.keyed_table(name, keys, partition_by).create_if_missing(
            aggregated_df
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(batch_df, batch_id)
            if after_upsert:
                after_upsert(table, batch_id)

        return LiveTable(self.each_batch(name, aggregated_df, upsert_batch), table)

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch id.

        The same batch is reprocessed after a failure, so the callback must be idempotent.
        """

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        return self._start(
            name,
            df.writeStream.outputMode("update").foreachBatch(process_in_scratch_scope),
        )

    def console(
        self, name: str, df: DataFrame, limit: int = 20, output_mode: str = "complete"
    ) -> StreamingQuery:
        """Print up to ``limit`` untruncated rows at each trigger. Only complete output mode supports sorting."""
        writer = (
            df.writeStream.outputMode(output_mode)
            .format("console")
            .options(truncate=False, numRows=limit)
        )
        return self._start(name, writer)

    def supervise(self, queries: Sequence[StreamingQuery]) -> None:
        """Wait for the queries to terminate, raise the first failure, and stop them all on exit.

        With a trigger interval, the wait ends as soon as any query terminates. It also ends on Ctrl-C or
        SIGTERM, after a grace period for active triggers to finish.
        """
        try:
            if self.every:
                _await_end_or_shutdown(queries)
            else:
                for query in queries:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": to_interval_string(self.every)}
            if self.every
            else {"availableNow": True}
        )
        checkpoint = (self.warehouse.root / "checkpoints" / name).path
        # Query names must be unique within a session, which may run the same job for several warehouses.
        named_writer = writer.queryName(f"{name}_{zlib.crc32(checkpoint.encode()):08x}")
        with _local_state_partitions(self.warehouse.spark):
            return (
                named_writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )


def _await_end_or_shutdown(queries: Sequence[StreamingQuery]) -> None:
    with _handle_shutdown_signals() as shutdown_requested:
        while not shutdown_requested.is_set():
            if any(query.awaitTermination(1) for query in queries):
                return
        log.info("asked to shut down; finishing the current trigger")
        deadline = time.monotonic() + _SHUTDOWN_GRACE_SECONDS
        while time.monotonic() < deadline and any(
            query.status["isTriggerActive"] for query in queries
        ):
            time.sleep(0.05)


@contextmanager
def _handle_shutdown_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. PySpark's default handler would cancel jobs mid-write."""
    shutdown_requested = threading.Event()
    signals = (
        (signal.SIGINT, signal.SIGTERM)
        if threading.current_thread() is threading.main_thread()
        else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown_requested.set())
        for signum in signals
    }
    try:
        yield shutdown_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one state partition per core on a local session, unless shuffle partitions are configured.

    Adaptive query execution cannot coalesce state partitions, and committing Spark's default of 200 on a
    single machine takes longer than the trigger interval.
    """
    if (
        not is_local(spark)
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) is not None
    ):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_CONF)


def batch_id_column(batch_id: int) -> Column:
    """Return the micro-batch id as the column ``lote``. Partitioning by it makes batch writes idempotent."""
    return lit(batch_id).cast("long").alias("lote")


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count the late rows dropped by the query's stateful operators in its recent batches.

    Aggregations combine events before applying the watermark, so for them each dropped row is one task's
    partial aggregate for one window.
    """
    return sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
