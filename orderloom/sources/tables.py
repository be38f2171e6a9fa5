"""Read landed data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.reshape import project_schema
from orderloom.schemas.landed import LANDED_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, fields: Iterable[str] | None = None
) -> DataFrame:
    """Read the landed table ``name`` with its declared schema; missing fields are null.

    ``fields`` prunes the scan to the given dotted paths, including fields nested in arrays.
    """
    schema = LANDED_TABLES[name]
    if fields is not None:
        schema = project_schema(schema, fields)
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_export_files(
    spark: SparkSession, data_dir: str, export_kind: str
) -> DataFrame:
    """Read the landed export files of one ``export_kind``, including their binary content."""
    files = read_table(spark, data_dir, "export_files")
    return files.filter(files["export_kind"] == export_kind).drop("export_kind")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has too few files to use all cores.

    Intended for rows that are expensive to decode. Large or streaming inputs are left unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or len(df.inputFiles()) >= parallelism
        or df.rdd.getNumPartitions() > parallelism
    ):
        return df
    return df.repartition(parallelism)
