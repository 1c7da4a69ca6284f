"""Message topics backed by Kafka or a Parquet folder. Both expose the same four-column schema."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tillhouse import schemas
from tillhouse.folders import Folder
from tillhouse.sources.datasets import stream_parquet
from tillhouse.sources.tables import Table, Warehouse

# Starting offsets for a new consumer: the earliest, the latest, or the end offsets as of a timestamp.
StartPosition = Literal["earliest", "latest"] | datetime


class Topic(Protocol):
    """Interface for publishing to and consuming from a durable message topic."""

    def send(self, messages: DataFrame) -> None:
        """Publish each ``valor`` without a message key, blocking until all messages are stored."""

    def subscribe(
        self,
        warehouse: Warehouse,
        start: StartPosition = "earliest",
        consumer: str = "",
    ) -> DataFrame:
        """Return a stream of ``particion``, ``posicion``, ``kafka_ts`` and ``valor``.

        ``start`` applies only to the first run; later runs resume from the checkpoint. Consumers in a warehouse
        that request the same ``start`` share starting offsets, unless each passes a unique ``consumer`` name.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector.

    ``records_per_task`` splits a large partition across tasks. ``options`` are passed to the connector,
    e.g. for credentials or rate limits, and are excluded from ``repr`` to keep them out of logs.
    """

    brokers: str
    name: str
    records_per_task: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        messages.select(col("valor").alias("value")).write.format("kafka").options(
            **options
        ).save()

    def subscribe(
        self,
        warehouse: Warehouse,
        start: StartPosition = "earliest",
        consumer: str = "",
    ) -> DataFrame:
        return self.as_messages(
            warehouse.spark.readStream.format("kafka")
            .options(**self.read_options(start))
            .load()
        )

    def read_options(self, start: StartPosition) -> dict[str, str]:
        """Build the Kafka source options for reading from ``start``."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "maxRecordsPerPartition": str(self.records_per_task),
            **self.options,
        }
        if isinstance(start, datetime):
            start_ms = round(start.timestamp() * 1000)
            return options | {
                "startingTimestamp": str(start_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return options | {"startingOffsets": start}

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Map Kafka source records to the ``MESSAGES`` schema."""
        projected = records.select(
            col("partition").cast("long"), "offset", "timestamp", "value"
        )
        return projected.toDF(*schemas.MESSAGES.names)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for running without a broker or archiving a topic."""

    path: str
    partitions: int = 3

    def send(self, messages: DataFrame) -> None:
        """Append messages, using ``id_envio`` as the offset and ``recibido_ts`` as the timestamp."""
        records = messages.select(
            pmod("id_envio", lit(self.partitions)), "id_envio", "recibido_ts", "valor"
        )
        records.toDF(*schemas.MESSAGES.names).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages as a batch DataFrame."""
        return spark.read.schema(schemas.MESSAGES).parquet(self.path)

    def subscribe(
        self,
        warehouse: Warehouse,
        start: StartPosition = "earliest",
        consumer: str = "",
    ) -> DataFrame:
        folder = Folder(warehouse.spark, self.path)
        messages = stream_parquet(
            folder if folder.exists() else folder.create(), schemas.MESSAGES
        )
        skip_offsets = self._backlog(warehouse, start, consumer or str(start))
        if skip_offsets.never_filled():
            return messages
        is_after_start = col("omitida").isNull() | (col("posicion") > col("omitida"))
        joined = _with_file_name(messages).join(
            skip_offsets.read(), ["archivo", "particion"], "left"
        )
        return joined.where(is_after_start).select(*schemas.MESSAGES.names)

    def _backlog(
        self, warehouse: Warehouse, start: StartPosition, consumer: str
    ) -> Table:
        """Return a table of the last offset to skip per partition, for the files present at first subscription.

        Producers assign the offsets, so files added later are read in full regardless of their offsets.
        """
        subscription_id = hashlib.sha256(
            f"{self.path.rstrip('/')}\n{consumer}".encode()
        ).hexdigest()[:16]
        skip_offsets = warehouse.table(f"subscriptions/{subscription_id}")
        if start != "earliest" and not skip_offsets.exists():
            existing = _with_file_name(self.read(warehouse.spark))
            should_skip = lit(True) if start == "latest" else col("kafka_ts") < start
            last_skipped_offset = F.max(when(should_skip, col("posicion"))).alias(
                "omitida"
            )
            per_file = existing.groupBy("archivo", "particion").agg(last_skipped_offset)
            skip_offsets.replace(
                per_file.withColumn(
                    "omitida", F.max("omitida").over(Window.partitionBy("particion"))
                )
            )
        return skip_offsets.create_if_missing(
            "archivo string, particion long, omitida long"
        )


def _with_file_name(messages: DataFrame) -> DataFrame:
    return messages.withColumn("archivo", col("_metadata.file_name"))
