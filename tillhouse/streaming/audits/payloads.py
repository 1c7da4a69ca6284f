"""Schema drift audit for till message payloads. The event parser silently turns unexpected values into nulls."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    lower,
    map_entries,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

from tillhouse.operators.frames import evaluate_once
from tillhouse.registry import job
from tillhouse.schemas import EVENT_JSON
from tillhouse.sources.datasets import TOPIC_MESSAGES
from tillhouse.streaming.messages import filter_json_objects

# Maps Spark type names to JSON type names where they differ by more than case.
_JSON_TYPE_NAMES = {"bigint": "integer", "double": "decimal", "void": "null"}
_ACCEPTED_JSON_TYPES = {
    LongType(): ("integer",),
    IntegerType(): ("integer",),
    DoubleType(): ("integer", "decimal"),
    StringType(): ("string",),
}


def audit_fields(messages: DataFrame) -> DataFrame:
    """Count payload fields by top-level key, JSON type and status, with first and last seen timestamps.

    ``estado`` is the first matching status:

    * ``unreadable``: the message's values cannot be parsed, e.g. a nested object has a duplicate key. All of
      the message's keys are then counted under the type ``unknown``.
    * ``repeated_key``: the key appears more than once in the message; the parser keeps only the last value.
    * ``unknown_key`` or ``wrong_type``. A JSON null is valid for any known key.
    * ``out_of_range``: the number has an accepted JSON type but overflows the field's data type.
    * ``expected``.
    """
    payload = col("valor").cast("string")
    null_value = lit(None).cast("variant").alias("value")
    fallback_entries = transform(
        json_object_keys(payload), lambda key: struct(key.alias("key"), null_value)
    )
    entries = coalesce(
        map_entries(from_json(payload, "map<string, variant>")), fallback_entries
    )
    parsed = evaluate_once(filter_json_objects(messages), {"campos": entries})
    parsed = evaluate_once(parsed, {"claves": sort_array(col("campos.key"))})
    duplicate_keys = F.filter(
        "claves", lambda key, index: key == get("claves", index + 1)
    )

    spark_type = substring_index(
        substring_index(schema_of_variant("dato"), "<", 1), "(", 1
    )
    return (
        evaluate_once(parsed, {"repetidas": array_distinct(duplicate_keys)})
        .select("kafka_ts", "repetidas", inline("campos").alias("clave", "dato"))
        .withColumn("tipo", coalesce(lower(spark_type), lit("unknown")))
        .replace(_JSON_TYPE_NAMES, subset="tipo")
        .groupBy("clave", "tipo", _field_status().alias("estado"))
        .agg(
            count("*").alias("veces"),
            F.min("kafka_ts").alias("desde"),
            F.max("kafka_ts").alias("hasta"),
        )
        .select("clave", "tipo", "veces", "desde", "hasta", "estado")
    )


def _field_status() -> Column:
    def expects_type(data_type: DataType) -> Column:
        return col("clave").isin(
            [field.name for field in EVENT_JSON if field.dataType == data_type]
        )

    accepted_pairs = [
        f"{field.name}:{json_type}"
        for field in EVENT_JSON
        for json_type in (*_ACCEPTED_JSON_TYPES[field.dataType], "null")
    ]
    numeric_value = try_variant_get("dato", "$", "double")
    return (
        when(col("dato").isNull(), "unreadable")
        .when(array_contains("repetidas", col("clave")), "repeated_key")
        .when(~col("clave").isin(EVENT_JSON.names), "unknown_key")
        .when(~concat_ws(":", "clave", "tipo").isin(accepted_pairs), "wrong_type")
        .when(
            expects_type(IntegerType()) & ~numeric_value.between(-(2**31), 2**31 - 1),
            "out_of_range",
        )
        .when(
            expects_type(DoubleType()) & (F.abs(numeric_value) == math.inf),
            "out_of_range",
        )
        .otherwise("expected")
    )


@job
def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new keys and type changes in topic messages that could silently distort the streaming KPIs."""
    return audit_fields(TOPIC_MESSAGES.read(spark, data_dir))
