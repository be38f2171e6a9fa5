"""Split a cell's pairwise comparisons into tiles so that no task loads an entire large cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.operators.joins import lookup_join

TILE_KEY = ("cell", "left", "right")


def replicate_to_tiles(
    df: DataFrame, key_col: str, is_active: Column, load: Column
) -> DataFrame:
    """Replicate each row to every tile it belongs to within its ``cell``.

    Rows are hashed by ``key_col`` into a ``block`` whose ``load`` sums to about 1. A tile pairs
    blocks ``left`` and ``right``, which may be the same. Two rows are paired in exactly one tile
    if either is active, and never if both are passive. ``left`` is always an active block.
    """
    block_counts_df = df.groupBy("cell").agg(
        required_block_count(when(is_active, load).otherwise(0)).alias("active_blocks"),
        required_block_count(when(is_active, 0).otherwise(load)).alias(
            "passive_blocks"
        ),
    )
    active_blocks = col("active_blocks")
    passive_blocks = col("passive_blocks")
    key_hash = xxhash64(key_col)
    block = when(is_active, pmod(key_hash, active_blocks)).otherwise(
        active_blocks + pmod(key_hash, passive_blocks)
    )
    num_replicas = when(is_active, active_blocks + passive_blocks).otherwise(
        active_blocks
    )
    return (
        lookup_join(df, block_counts_df.filter(active_blocks > 0), ["cell"], "inner")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0).cast("long"), num_replicas - 1)))
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .drop("active_blocks", "passive_blocks", "partner")
    )


def load_fraction(amount: Column, capacity: int) -> Column:
    """Return a row's share of ``capacity`` as a decimal, so sums are deterministic across retries."""
    return (amount / capacity).cast("decimal(20,10)")


def required_block_count(load: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the total ``load``."""
    return ceil(F.sum(load)).cast("long")
