"""Input tables and vocabulary files for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import Folder


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<table_name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def describe_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a one-line fingerprint of a table's path, file count and size, without reading any rows."""
    table = Folder(spark, data_dir) / f"{table_name}.parquet"
    status = table.file_system.getFileStatus(table.hadoop_path)
    summary = table.file_system.getContentSummary(table.hadoop_path)
    size = f"{summary.getFileCount()} files, {summary.getLength()} bytes"
    return f"{status.getPath().toString()}: {size}"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
