"""Directory operations on any Hadoop-compatible file system (HDFS, object store, local disk)."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import WIDE_ROW_SETTINGS, default_settings


def generate_unique_id() -> str:
    """Generate an id that is unique across runs and sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%d%H%M%S}_{uuid.uuid4().hex[:12]}"


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/{name}")

    def absolute(self) -> HadoopDirectory:
        """Return this directory with a fully qualified path, as required by a catalog."""
        fs, path = self._resolve()
        return HadoopDirectory(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> HadoopDirectory:
        fs, path = self._resolve()
        if not fs.mkdirs(path):
            raise OSError(f"could not create {self.path}")
        return self

    def write(self, rows: DataFrame, *partition_by: str) -> None:
        """Write ``rows`` to this directory as Parquet; fail if the directory already exists."""
        with default_settings(rows.sparkSession, WIDE_ROW_SETTINGS):
            rows.write.partitionBy(*partition_by).parquet(self.path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this directory."""
        fs, path = (self / name)._resolve()
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())

    def subfolders(self) -> list[str]:
        """List the names of immediate subdirectories; empty if this directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        entries = fs.listStatus(path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each Parquet file directly in this directory."""
        fs, path = self._resolve()
        files = fs.listStatus(path)
        return [
            file.getLen()
            for file in files
            if file.getPath().getName().endswith(".parquet")
        ]

    def move_to(self, target: HadoopDirectory) -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on directories that the caller created in this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
