"""Materialize intermediate results to shared storage so they survive executor loss.

All data is written under the directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from orderloom.filesystem import HadoopDirectory, generate_unique_id
from orderloom.session import is_local_mode


def get_checkpoint_folder(spark: SparkSession) -> HadoopDirectory:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
        path = sc.getCheckpointDir()
    return HadoopDirectory(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> HadoopDirectory:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_folder(spark) / f"{prefix}_{generate_unique_id()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, this supports column pruning and gives the optimizer size statistics.
    The files are not cleaned up, because the returned DataFrame reads them lazily.
    """
    return _write_and_scan(df, new_scratch_folder(df.sparkSession, "rows"))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


class Scratch:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_folder(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def materialize(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Like :func:`materialize`, with partition pruning for filters on ``partition_by``."""
        return _write_and_scan(df, self._folder / generate_unique_id(), *partition_by)


class IterationState:
    """Loop state materialized after each iteration. Only the latest state's files are retained."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._newest: HadoopDirectory | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but invalidate the DataFrame returned by the previous call."""
        folder = new_scratch_folder(self._spark, "rows")
        materialized_df = _write_and_scan(df, folder)
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return materialized_df


def _write_and_scan(
    df: DataFrame, folder: HadoopDirectory, *partition_by: str
) -> DataFrame:
    folder.write(df, *partition_by)
    return folder.spark.read.schema(df.schema).parquet(folder.path)
