"""Path operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a local disk, with basic file system operations."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.getFileStatus(self.hadoop_path).isFile()

    def create(self) -> Folder:
        """Create the folder and its parents if they are missing."""
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )

    def holds_data(self) -> bool:
        """Return whether the folder has any entries other than the hidden ones that Spark's readers skip."""
        return bool(self.file_system.globStatus((self / "[^_.]*").hadoop_path))

    def move_to(self, target: Folder) -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_over(self, target: Folder) -> None:
        """Rename this file to ``target``, overwriting it atomically if the file system supports that."""
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            # On HDFS, renaming over an existing file requires the newer FileContext API.
            hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            context = hadoop_fs.FileContext.getFileContext(
                self.file_system.getUri(), self.file_system.getConf()
            )
            context.rename(self.hadoop_path, target.hadoop_path, options)

    def read_note(self, name: str) -> str | None:
        """Read the latest version of a metadata file in this folder, or return ``None`` if there is none."""
        versions = self._editions(name)
        if not versions:
            return None
        stream = self.file_system.open((self / versions[-1]).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a new numbered version of a small metadata file. After a crash, the previous one stays current."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self / f"{name}.{len(self._editions(name)):06d}")

    def _editions(self, name: str) -> list[str]:
        statuses = self.file_system.globStatus((self / f"{name}*").hadoop_path) or []
        return sorted(status.getPath().getName() for status in statuses)
