"""Detect possible duplicate keys at scan time so that only candidate rows need to be shuffled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, xxhash64

from tillhouse.scratch import materialize_with_metrics

_BLOOM_MAX_BITS_CONF = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

# Ten bits per key give a false positive rate of about 1%; below four, the rate is too high to be useful.
_BITS_PER_KEY = 10
_MIN_BITS_PER_KEY = 4

# Limit parallelism: each task emits a full-size partial filter, and a single task merges them all.
_BLOOM_BUILD_TASKS = 8


def build_duplicate_key_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every duplicated ``key`` value, including null, with few false positives.

    Keys are counted eagerly and the duplicates are added to a Bloom filter. Its size is capped by Spark's runtime
    filter limit (8 MB by default) regardless of data volume. If the duplicates do not fit, the predicate is always true.
    """
    spark = df.sparkSession
    duplicate_keys, (key_count,) = materialize_with_metrics(
        df.groupBy(key).count().where("count > 1").select(key), count("*")
    )
    if key_count == 0:
        return lit(False)
    if key_count * _MIN_BITS_PER_KEY > int(spark.conf.get(_BLOOM_MAX_BITS_CONF)):
        return lit(True)
    num_items = lit(key_count).cast("long")
    num_bits = lit(key_count * _BITS_PER_KEY).cast("long")
    bloom_agg = _catalyst_expression(
        spark, "aggregate.BloomFilterAggregate", xxhash64(key), num_items, num_bits
    )
    bloom_filter = duplicate_keys.coalesce(_BLOOM_BUILD_TASKS).agg(bloom_agg).scalar()
    return _catalyst_expression(
        spark, "BloomFilterMightContain", bloom_filter, xxhash64(key)
    )


def _catalyst_expression(
    spark: SparkSession, class_name: str, *arguments: Column
) -> Column:
    """Build a Column from a Catalyst expression that PySpark does not expose."""
    expression_class = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{class_name}"
    )
    expression = expression_class(
        *(spark._jsparkSession.expression(argument._jc) for argument in arguments)
    )
    return Column(
        spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expression)
    )
