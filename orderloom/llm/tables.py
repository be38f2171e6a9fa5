"""Helpers for reading, materializing and sampling corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    when,
)

from orderloom.filesystem import HadoopDirectory
from orderloom.llm.columns import deterministic_uniform
from orderloom.scratch import materialize
from orderloom.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from orderloom.sources.tables import table_path

BROADCAST_ROWS = 1_000_000
MAX_CLASSES = 1_000
_BYTES_PER_CORE = 4 << 20
_FILTER_WORDS = 1 << 21


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores if it is too small to split."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < num_cores
        and HadoopDirectory(spark, path).size() < num_cores * _BYTES_PER_CORE
    ):
        return df.repartition(num_cores)
    return df


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage, clean up shuffle files and read the copy back."""
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(rows)


def is_small(entries: int) -> bool:
    """Return whether a table with this count of fixed-width entries is small enough to broadcast."""
    return entries <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, entries: int) -> DataFrame:
    return broadcast(rows) if is_small(entries) else rows


def join_by_hash(rows: DataFrame, table: DataFrame, entries: int) -> DataFrame:
    """Join ``rows`` to ``table`` on ``hash``, optimized for a very large input with few matches.

    If ``table`` has too many ``entries`` to broadcast, a fixed-size bitmap of its hashes is used
    to filter out most unmatched rows before the shuffle.
    """
    if is_small(entries):
        return rows.join(broadcast(table), "hash")
    word_index = pmod(shiftright("hash", 6), _FILTER_WORDS)
    bit_mask = expr("1L << int(hash & 63)")
    bitmap_df = table.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_bit_set = (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bitmap_df), is_bit_set, "left_semi").join(table, "hash")


def stratified_sample(
    rows: DataFrame, label: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` training rows in expectation, with an equal quota per ``label``.

    Classes within their quota are kept in full, and unlabelled rows are dropped. Sampling is
    deterministic by ``doc_id``. The added ``weight`` column is the inverse sampling probability.
    """
    labelled_df = rows.filter(col(label).isNotNull())
    class_counts = dict(labelled_df.groupBy(label).count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} values")
    weights = [
        when(col(label) == value, count * len(class_counts) / max_rows)
        for value, count in class_counts.items()
        if count * len(class_counts) > max_rows
    ]
    weighted_df = labelled_df.withColumn("weight", coalesce(*weights, lit(1.0)))
    return weighted_df.filter(deterministic_uniform(seed, "doc_id") * col("weight") < 1)


def materialize_sample_texts(sample_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Deduplicate ``sample_df``, join each row to its ``text`` and materialize the result."""
    sample_df = store(sample_df.distinct())
    texts_df = docs.select("doc_id", "text")
    return store(
        texts_df.join(
            broadcast_if_small(sample_df, sample_df.count()), "doc_id"
        ).distinct()
    )
