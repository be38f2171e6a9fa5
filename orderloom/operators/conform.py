"""Conform inconsistent input to a table's declared schema. None of these operators shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from orderloom.functions.conversion import (
    TEXT,
    ColumnType,
    conversion_sql,
    is_missing_sql,
    cast_outcome_sql,
)
from orderloom.functions.quoting import quoted
from orderloom.functions.text import is_blank
from orderloom.functions.times import timestamp_ntz_literal
from orderloom.schemas.spec import TableSpec


def conform(df: DataFrame, spec: TableSpec, keep: Iterable[str] = ()) -> DataFrame:
    """Rename, add, reorder, cast and clean columns to match ``spec``, retaining those in ``keep``."""
    df = add_missing_columns(rename_columns(df, spec.renames), spec.schema)
    df = select_ordered(df, [*spec.names, *keep])
    return normalize_nulls(cast_to_schema(df, spec.types))


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, ignoring missing sources and overwriting existing targets."""
    targets = {new for old, new in renames.items() if old in df.columns}
    names = [name for name in df.columns if name in renames or name not in targets]
    return df.selectExpr(
        *(f"{quoted(n)} AS {quoted(renames.get(n, n))}" for n in names)
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    missing = [field for field in schema if field.name not in existing]
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for f in missing
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def select_ordered(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in order. Names are treated literally, including dots."""
    return df.selectExpr(*map(quoted, names))


def cast_to_schema(df: DataFrame, types: Mapping[str, ColumnType]) -> DataFrame:
    """Cast the named columns; unparseable and overflowing values become null."""
    return replace_columns(
        df,
        {
            field.name: conversion_sql(field.name, field.dataType, types[field.name])
            for field in df.schema
            if field.name in types and field.dataType != types[field.name].data_type
        },
    )


def count_failed_conversions(df: DataFrame, types: Mapping[str, ColumnType]) -> Column:
    """Count the string values in each row that :func:`cast_to_schema` would fail to cast."""
    failures = [
        f"int({cast_outcome_sql(name, types[name])} IN ('unreadable', 'overflowing'))"
        for name in _get_columns_by_type(df, StringType)
        if types.get(name, TEXT) != TEXT
    ]
    return expr(" + ".join(failures) or "0")


def normalize_nulls(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace null markers in strings, and NaN and infinities in floats, with null."""
    expressions = {
        name: f"IF({is_missing_sql(name)}, NULL, {quoted(name)})"
        for name in _get_columns_by_type(df, StringType)
    }
    for name in _get_columns_by_type(df, (FloatType, DoubleType)):
        expressions[name] = (
            f"IF(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"
        )
    return replace_columns(
        df, {n: sql for n, sql in expressions.items() if n not in exclude}
    )


def nulls_to_blank(df: DataFrame, null_markers: tuple[str, ...] = ("",)) -> DataFrame:
    """Replace nulls and exact ``null_markers`` matches in string columns with empty strings."""
    return replace_columns(
        df,
        {
            name: f"IF({is_missing_sql(name, null_markers)}, '', {quoted(name)})"
            for name in _get_columns_by_type(df, StringType)
        },
    )


def apply_labels(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename columns to their display labels."""
    return rename_columns(df, spec.labels)


def strip_labels(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Undo :func:`apply_labels`."""
    return rename_columns(df, {label: name for name, label in spec.labels.items()})


def add_load_metadata(df: DataFrame, **metadata: date | str) -> DataFrame:
    """Add constant audit columns, such as the load date or timestamp."""
    return df.withColumns(
        {
            name: (
                timestamp_ntz_literal(value)
                if isinstance(value, datetime)
                else lit(value)
            )
            for name, value in metadata.items()
        }
    )


def fill_surrogate_key(lines: DataFrame, position_col: str) -> DataFrame:
    """Fill blank line ids with a surrogate key and flag those rows as ``key_repaired``.

    The key combines the order number, product number and position. The position comes from the
    data, so the key is deterministic across runs and independent of partitioning.
    """
    is_key_blank = is_blank("sub_trade_id")
    surrogate_key = concat_ws(
        "_",
        coalesce("trade_no", lit("")),
        coalesce("goods_no", lit("")),
        coalesce(position_col, lit(0)),
    )
    repaired_key = when(is_key_blank, surrogate_key).otherwise(col("sub_trade_id"))
    return lines.withColumns(
        {"sub_trade_id": repaired_key, "key_repaired": is_key_blank}
    )


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    if not expressions:
        return df
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def _get_columns_by_type(
    df: DataFrame, data_types: type | tuple[type, ...]
) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]
