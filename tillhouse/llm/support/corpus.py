"""Uniquely keyed documents, for operators that process texts separately and join the results back."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from tillhouse.llm.support.tasks import to_utf8_bytes
from tillhouse.scratch import materialize, scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BUCKET_TEXT_BYTES = 5 << 20


@dataclass(frozen=True)
class Corpus:
    """Documents with ``key``, ``doc_id`` and ``text`` columns. Other columns are renamed to avoid collisions.

    Keys are unique and increase with ``doc_id``. The id is used as the key unless any id is null or duplicated.
    In that case, surrogate keys are assigned by id (nulls last) and text hash, and materialized to keep them stable.
    """

    rows: DataFrame
    names: Sequence[str]
    keys_are_ids: bool
    documents: int
    text_bytes: int

    @classmethod
    def of(cls, docs_df: DataFrame) -> Corpus:
        renamed_df = docs_df.toDF(*_make_safe_column_names(docs_df.columns))
        num_docs, num_distinct_ids, text_bytes = renamed_df.agg(
            count("*"), count_distinct("doc_id"), F.sum(octet_length(to_utf8_bytes()))
        ).first()
        if num_docs == num_distinct_ids:
            keyed_df = renamed_df.withColumn("key", col("doc_id").cast("long"))
        else:
            # The last sort column spreads duplicate rows across partitions to avoid skew.
            sorted_df = renamed_df.withColumn(
                "key", monotonically_increasing_id()
            ).orderBy(col("doc_id").asc_nulls_last(), xxhash64("text"), "key")
            keyed_df = materialize(
                sorted_df.withColumn("key", monotonically_increasing_id())
            )
        return cls(
            keyed_df,
            docs_df.columns,
            num_docs == num_distinct_ids,
            num_docs,
            text_bytes or 0,
        )

    @property
    def buckets(self) -> int:
        """The number of shuffle buckets for per-word records, targeting about a million records each."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(self.text_bytes / _BUCKET_TEXT_BYTES),
            min(parallelism, 1 + (self.text_bytes >> 19)),
        )

    def texts(self) -> DataFrame:
        """Return keys and UTF-8 bytes, sorted within partitions so that task retries see the same order."""
        return self.rows.select(
            "key", to_utf8_bytes().alias("text")
        ).sortWithinPartitions("key")

    def join(self, results_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the documents to ``results_df`` on ``key`` with a shuffle hash join.

        Results grow with the corpus, so they are never broadcast. Hashing this smaller side avoids sorting texts.
        """
        return self.rows.join(results_df.hint("shuffle_hash"), "key", how)

    def restore(self, rows: DataFrame, **result_columns: Column) -> DataFrame:
        """Restore the original column names on rows derived from ``self.rows`` and append the result columns."""
        name_pairs = zip(_make_safe_column_names(self.names), self.names, strict=True)
        original_columns = [
            col(safe_name).alias(name)
            for safe_name, name in name_pairs
            if name.lower() not in result_columns
        ]
        return rows.select(
            *original_columns,
            *(column.alias(name) for name, column in result_columns.items()),
        )


def _make_safe_column_names(names: Sequence[str]) -> list[str]:
    """Rename all but ``doc_id`` and ``text``, matched case-insensitively as in Spark. Exact matches take priority."""
    normalized = [name if name.lower() in names else name.lower() for name in names]
    return [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(normalized)
    ]


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_fn`` and delete all intermediate files.

    Shuffle file cleanup is temporarily enabled on the session, so each step's shuffle files are deleted once its
    table is written. The intermediate tables are deleted at the end.
    """
    path = (scratch_folder(spark) / "rows").path
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope():
            rows = build_fn()
            rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
