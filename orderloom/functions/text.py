"""Predicates and cleaning functions for strings produced by upstream tools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Nulls as stringified by dataframe libraries, and the full set of exact-match null markers.
STRINGIFIED_NULLS = ("nan", "None", "NaT")
NULL_MARKERS = ("", *STRINGIFIED_NULLS, "\\N")


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def is_missing(column: Column | str) -> Column:
    """Check for null or a null marker. Matching is exact, so ``' '`` and ``NaN`` are not missing."""
    column = as_column(column)
    return column.isNull() | column.isin(*NULL_MARKERS)


def null_if_missing(column: Column | str) -> Column:
    """Replace null markers with null."""
    column = as_column(column)
    return when(~column.isin(*NULL_MARKERS), column)


def is_blank(column: Column | str) -> Column:
    """Check whether a string is null, empty or contains only Unicode whitespace."""
    column = as_column(column)
    return column.isNull() | ~column.rlike(r"(?U)\S")


def has_text(column: Column | str) -> Column:
    """Check whether a string is neither null nor empty."""
    column = as_column(column)
    return column.isNotNull() & (column != "")


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first non-null, non-empty string, falling back to the last column as is."""
    *preferred, fallback = map(as_column, columns)
    return coalesce(*(when(column != "", column) for column in preferred), fallback)
