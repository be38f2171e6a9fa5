"""Deduplicate rows by key.

Uses aggregations rather than ranking windows: partial aggregation reduces each task's rows to one
per key, so a key with millions of duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, expr, max_by, min_by, struct

from orderloom.functions.quoting import quoted
from orderloom.operators.conform import select_ordered

# Ignores case and accents but not spaces or punctuation, as relational targets commonly do.
DATABASE_COLLATION = "UNICODE_CI_AI"


def keep_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_by, min_by)


def keep_last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` with nulls first."""
    return _deduplicate_by_key(df, key_cols, order_by, max_by)


def keep_first_per_collated_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    collation: str = DATABASE_COLLATION,
) -> DataFrame:
    """Return the first row per key, comparing string key columns under ``collation``.

    Adds ``copies``, the key's row count, and ``spellings``, its number of distinct exact variants.
    """
    key_variants = df.groupBy(*key_cols).agg(
        min_by(_struct(df.columns), _struct(order_by)).alias("_row"),
        count("*").alias("copies"),
    )
    types = dict(df.dtypes)
    collated_keys = [
        collate(n, collation) if types[n] == "string" else col(n) for n in key_cols
    ]
    sort_key = struct(*(col("_row")[name] for name in order_by))
    return (
        key_variants.groupBy(*collated_keys)
        .agg(
            min_by("_row", sort_key).alias("_row"),
            F.sum("copies").alias("copies"),
            count("*").alias("spellings"),
        )
        .select("_row.*", "copies", "spellings")
    )


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    if not key_cols or not order_by:
        raise ValueError("name at least one key column and one ordering column")
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(_struct(value_cols), _struct(order_by)).alias("_row")
    )
    return select_ordered(deduplicated.select(*key_cols, "_row.*"), df.columns)


def _struct(names: Sequence[str]) -> Column:
    return expr(f"struct({', '.join(map(quoted, names))})")
