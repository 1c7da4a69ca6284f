"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.folders import Folder
from tillhouse.session import is_local

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, beside: Folder | None = None) -> Folder:
    """Create an empty directory that is deleted when the enclosing ``scratch_scope`` or the application exits.

    It is created under the checkpoint root, or as a hidden subdirectory of ``beside`` to stage replacement files.
    """
    name = f"tillhouse-{uuid.uuid4().hex}"
    folder = (
        beside / f"_{name}"
        if beside
        else Folder(spark, get_checkpoint_root(spark)) / name
    ).create()
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        folder.file_system.deleteOnExit(folder.hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Required for long-running jobs."""
    scoped_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.file_system.delete(folder.hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory as Parquet and read it back.

    This truncates lineage and gives the planner an accurate size: when joined to a large table, the result is
    broadcast if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffled otherwise.
    """
    spark = df.sparkSession
    path = (scratch_folder(spark) / "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize a DataFrame and return it with the global aggregates observed during the write."""
    observation = Observation()
    metrics = [
        aggregate.alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, tuple(
        observation.get[f"measure_{index}"] for index in range(len(metrics))
    )
