"""Joins that handle heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key.

    No broadcast hint is used: adaptive query execution (AQE) broadcasts ``lookup_df`` if it is
    small and otherwise splits skewed partitions. Skew handling only applies when both sides are
    read directly from a shuffle, which is not the case if one was just aggregated by the same keys.
    Joining on a struct of the keys forces a separate shuffle on each side.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(keys))
    join_key = struct(*keys)
    keyed_lookup = lookup_df.withColumn("_lookup_key", join_key).drop(*keys)
    return df.join(keyed_lookup, join_key == col("_lookup_key"), how).drop(
        "_lookup_key"
    )
