"""Stratified sharding that preserves the corpus's source distribution in every shard.

Each source is shuffled by a seeded hash, and its rows are spaced evenly between 0 and 1 by
fractional rank. Sorting all rows by that rank interleaves the sources, so any contiguous range,
and thus any shard, contains each source in proportion, to within about one row.
Both rankings are split into ranges, so even a heavily skewed source is spread across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64

from orderloom.llm.tables import store
from orderloom.operators.joins import lookup_join
from orderloom.operators.sequences import with_running_totals


def assign_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    Shard sizes differ by at most one row. ``df`` must have ``doc_id`` and ``source``. All columns
    pass through both rankings, so use :func:`write_shards` for rows with text. A null source is
    treated as its own source. Rows with null or duplicate ids are ordered by content and each get a
    slot. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    hashed_df = df.select(
        struct("*").alias("row"),
        "source",
        xxhash64(lit(seed), "doc_id").alias("draw"),
        _hash_row().alias("tie"),
    )
    ranked_df = with_running_totals(
        store(hashed_df), ["source"], ["draw", "tie"], {"peers": lit(1)}
    )
    fractional_rank = (col("peers_before") + 0.5) / col("peers_total")
    fractional_ranks_df = ranked_df.select(
        "row", fractional_rank.alias("fraction"), "source"
    )
    interleaved_df = with_running_totals(
        fractional_ranks_df, [], ["fraction", "source"], {"rows": lit(1)}
    )
    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"int(rows_before * {num_shards} div rows_total)")
    )
    slot = expr(
        f"rows_before - (shard * rows_total + {num_shards - 1}) div {num_shards}"
    )
    output_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write ``docs`` as Parquet to a new ``path``, partitioned by ``shard`` and sorted by ``slot``.

    Only row hashes are ranked; full rows are joined to their shard assignments afterwards.
    """
    keyed_df = docs.select(
        "doc_id", "source", _hash_row().alias("digest"), struct("*").alias("row")
    )
    join_keys = ["doc_id", "digest"]
    assignments_df = assign_shards(keyed_df.drop("row"), num_shards, seed)
    sharded_df = lookup_join(
        assignments_df,
        keyed_df.drop("source").dropDuplicates(join_keys),
        join_keys,
        nulls_match=True,
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    output_df = (
        sharded_df.select(output_row.alias("row"))
        .select("row.*")
        .repartitionByRange("shard", "slot")
    )
    output_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _hash_row() -> Column:
    return xxhash64(to_json(struct("*")))
