"""Publish and parse sale events as JSON messages, and route unparseable messages to a dead-letter table."""

import logging
import secrets
from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    get,
    json_array_length,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.clock import midpoint_timestamp, parse_instant
from tillhouse.functions.money import AmountTotal
from tillhouse.operators.frames import evaluate_once
from tillhouse.registry import job
from tillhouse.schemas import EVENT_JSON
from tillhouse.sources.datasets import TILL_EVENTS, TOPIC_MESSAGES
from tillhouse.sources.tables import Warehouse, single_partition
from tillhouse.sources.topics import FolderTopic, StartPosition, Topic
from tillhouse.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The field name is random so that producers cannot forge it.
_SENTINEL_FIELD = f"sello_{secrets.token_hex(12)}"


def encode_events(events: DataFrame) -> DataFrame:
    """Serialise each event to single-line UTF-8 JSON in ``valor``, including null fields."""
    payload = struct(
        *(
            col("evento_ts" if key == "timestamp" else key).alias(key)
            for key in EVENT_JSON.names
        )
    )
    return events.select(
        "id_envio",
        "recibido_ts",
        to_json(payload, _JSON_WRITE_OPTIONS).cast("binary").alias("valor"),
    )


def publish(events: DataFrame, topic: Topic) -> int:
    """Publish one message per event, block until all are delivered, and return the message count."""
    observation = Observation()
    topic.send(encode_events(events).observe(observation, count("*").alias("messages")))
    log.info("published %d messages to %s", observation.get["messages"], topic)
    return observation.get["messages"]


def relay(events: DataFrame, topic: Topic, runner: StreamRunner) -> StreamingQuery:
    """Start a query that publishes an event stream. Delivery is at-least-once: a failed batch is resent."""
    return runner.each_batch(
        "publicador", events, lambda batch_df, _: publish(batch_df, topic)
    )


def _decode(messages: DataFrame, fields: Collection[str]) -> DataFrame:
    """Add ``evento_ts`` and the struct ``evento``, which is null unless ``valor`` is exactly one JSON object.

    ``from_json`` alone returns the same result for ``{}`` as for malformed input, and ignores trailing
    content. Wrapping the payload in an envelope detects both in the same pass: it parses as a single event
    followed by the sentinel only if the payload is well formed. A payload that closes the envelope early
    cannot forge the sentinel or reopen the envelope.
    """
    event_schema = StructType(
        [field for field in EVENT_JSON if field.name in {*fields, "timestamp"}]
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL_FIELD, ArrayType(event_schema.add(_SENTINEL_FIELD, "boolean")))
        .add("fault", "string")
    )
    payload = col("valor").cast("string")
    elements = col("sobre")[_SENTINEL_FIELD]
    envelope_json = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        payload,
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    parsed = evaluate_once(
        messages,
        {"sobre": from_json(envelope_json, envelope_schema, _JSON_READ_OPTIONS)},
    )
    # The parser skips fields it cannot convert, sometimes even when they contain invalid syntax. The few
    # messages flagged as corrupt are therefore parsed a second time, only to validate their syntax.
    is_well_formed = (
        (size(elements) == 2)
        & get(elements, 1)[_SENTINEL_FIELD]
        & (
            col("sobre.fault").isNull()
            | (json_array_length(concat(lit("["), payload, lit("]"))) == 1)
        )
    )
    decoded = parsed.withColumn(
        "evento", when(is_well_formed, get(elements, 0).dropFields(_SENTINEL_FIELD))
    ).drop("sobre")
    return evaluate_once(decoded, {"evento_ts": parse_instant(col("evento.timestamp"))})


def parse_events(
    messages: DataFrame, fields: Collection[str] = tuple(EVENT_JSON.names)
) -> DataFrame:
    """Replace ``valor`` with typed event fields and ``evento_ts``, without dropping or failing on any message.

    Missing or mistyped fields are null, and a payload that is not a JSON object yields all nulls.
    Pass a subset of ``fields`` to skip parsing the rest.
    """
    passthrough_columns = [name for name in messages.columns if name != "valor"]
    return _decode(messages, fields).select(
        *passthrough_columns, "evento.*", "evento_ts"
    )


def filter_json_objects(messages: DataFrame) -> DataFrame:
    """Return the messages whose ``valor`` is exactly one well-formed JSON object."""
    return (
        _decode(messages, ()).where(col("evento").isNotNull()).select(*messages.columns)
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages with no valid event time, which windowing would drop, along with the failure reason."""
    reason = (
        when(col("valor").isNull() | (octet_length("valor") == 0), "empty")
        .when(col("evento").isNull(), "malformed")
        .when(col("evento.timestamp").isNull(), "no_timestamp")
        .otherwise("bad_timestamp")
    )
    payload = make_valid_utf8(col("valor").cast("string"))
    return (
        _decode(messages, ())
        .where(col("evento_ts").isNull())
        .select(
            "particion",
            "posicion",
            "kafka_ts",
            reason.alias("motivo"),
            payload.alias("mensaje"),
        )
    )


def sales_topic(warehouse: Warehouse) -> FolderTopic:
    """Return the warehouse's folder-backed sales topic."""
    return FolderTopic((warehouse.root / "topics" / "ventas").path)


@job
def publish_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all till events to the warehouse's topic, then read back and parse the messages."""
    warehouse = Warehouse(spark, out_dir)
    topic = sales_topic(warehouse)
    publish(TILL_EVENTS.read(spark, data_dir), topic)
    messages = topic.read(spark).withColumn("texto", col("valor").cast("string"))
    return parse_events(messages, ["id_transaccion", "producto", "total_gtq"]).select(
        col("posicion").alias("id_envio"),
        col("texto").alias("valor"),
        "id_transaccion",
        "evento_ts",
        "producto",
        "total_gtq",
    )


@job
def stream_parse_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the topic into a table of typed events, one row per message."""
    events = parse_events(TOPIC_MESSAGES.stream(spark, data_dir))
    return StreamRunner.once(spark, out_dir).append("eventos", events).result()


@job
def stream_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write messages that the windowed KPIs would silently drop to a dead-letter table."""
    invalid_messages = dead_letters(TOPIC_MESSAGES.stream(spark, data_dir))
    return (
        StreamRunner.once(spark, out_dir)
        .append("mensajes_ilegibles", invalid_messages)
        .result()
    )


def consumption_by_partition(messages: DataFrame) -> DataFrame:
    """Return the consumed offset range, message count and reported revenue per topic partition."""
    return (
        parse_events(messages, ["total_gtq"])
        .groupBy("particion")
        .agg(
            F.min("posicion").alias("primera_posicion"),
            F.max("posicion").alias("ultima_posicion"),
            count("*").alias("mensajes"),
            AmountTotal.of("total_gtq").amount().alias("ingresos_gtq"),
        )
    )


def get_midpoint_timestamp(messages: DataFrame) -> datetime:
    """Return the midpoint of the earliest and latest Kafka timestamps, or the epoch if there are no messages."""
    (epoch_micros,) = messages.agg(unix_micros(midpoint_timestamp("kafka_ts"))).first()
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros or 0)


@job
def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: StartPosition | None = None,
) -> DataFrame:
    """Skip the backlog and report consumption from ``start``, which defaults to the midpoint timestamp."""
    runner = StreamRunner.once(spark, out_dir)
    topic = FolderTopic(TOPIC_MESSAGES.path(data_dir))
    messages = topic.subscribe(
        runner.warehouse, start or get_midpoint_timestamp(topic.read(spark)), "consumo"
    )
    partition_stats = consumption_by_partition(messages)
    return runner.upsert(
        "consumo", partition_stats, ["particion"], single_partition()
    ).result()
