"""Strict conversion of values to declared column types.

Spark's built-in casts are too lenient for exported data (``2025`` is a timestamp, ``inf`` a number),
so strings must first match a regex. Unparseable or overflowing values become null and never raise.

Expressions are built as SQL strings, so a table of fifty columns takes one call into the JVM
instead of thousands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from orderloom.functions.quoting import literal, quoted
from orderloom.functions.text import NULL_MARKERS

NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
TIME_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})? *\z"
)

# Epoch for spreadsheet serial dates; the range covers the years 1 to 9999.
SERIAL_EPOCH = "1899-12-30"
SERIAL_RANGE = ("-693593", "2958465.99999")


@dataclass(frozen=True)
class ColumnType:
    """A Spark data type and its conversion rules."""

    data_type: DataType
    ties_to_even: bool = False
    day_serials: bool = False


TEXT = ColumnType(StringType())
INTEGER = ColumnType(IntegerType())
BIGINT = ColumnType(LongType())
BOOLEAN = ColumnType(BooleanType())
AMOUNT = ColumnType(DecimalType(18, 4))
RATE = ColumnType(DecimalType(10, 6))
FRACTION = ColumnType(DecimalType(18, 6))
MONEY = ColumnType(DecimalType(18, 2))
QUANTITY = ColumnType(DecimalType(18, 0), ties_to_even=True)
DATE = ColumnType(DateType())
TIME = ColumnType(TimestampNTZType())
SHEET_TIME = ColumnType(TimestampNTZType(), day_serials=True)


def parse_column(name: str, target: ColumnType) -> Column:
    """Parse the string column ``name`` as ``target``."""
    return expr(conversion_sql(name, StringType(), target))


def conversion_sql(name: str, source: DataType, target: ColumnType) -> str:
    """Build SQL to convert column ``name``. Ties round away from zero unless ``ties_to_even`` is set."""
    value = quoted(name)
    target_type = target.data_type
    if source == target_type:
        return value
    family = _get_type_family(target_type)
    if family == _get_type_family(source):
        return _cast_sql(value, source, target)
    text = f"CAST({value} AS string)"
    if family == "number":
        return _cast_sql(_normalize_number_sql(text), StringType(), target)
    if family == "time":
        timestamp_sql = f"try_cast({text} AS timestamp_ntz)"
        fallback_sql = _serial_to_timestamp_sql(text) if target.day_serials else "NULL"
        text = f"IF({_rlike_sql(text, TIME_PATTERN)}, {timestamp_sql}, {fallback_sql})"
    return f"try_cast({text} AS {target_type.simpleString()})"


def cast_outcome_sql(name: str, target: ColumnType) -> str:
    """Build SQL to classify a string's cast as missing, converted, overflowing or unreadable."""
    value = quoted(name)
    accepts_numbers = isinstance(target.data_type, NumericType) or target.day_serials
    is_number = _rlike_sql(value, NUMBER_PATTERN) if accepts_numbers else "false"
    return (
        f"CASE WHEN {is_missing_sql(name)} THEN 'missing'"
        f" WHEN {conversion_sql(name, StringType(), target)} IS NOT NULL THEN 'converted'"
        f" WHEN {is_number} THEN 'overflowing' ELSE 'unreadable' END"
    )


def is_missing_sql(name: str, null_markers: tuple[str, ...] = NULL_MARKERS) -> str:
    """Build a SQL predicate for whether string column ``name`` is null or in ``null_markers``."""
    return f"({quoted(name)} IS NULL OR {quoted(name)} IN ({', '.join(map(literal, null_markers))}))"


def _rlike_sql(value: str, pattern: str) -> str:
    return f"{value} RLIKE {literal(pattern)}"


def _get_type_family(data_type: DataType) -> str:
    """Return the type family. Casts are direct within a family and go via string otherwise."""
    if isinstance(data_type, NumericType):
        return "number"
    is_time = isinstance(data_type, (DateType, TimestampNTZType, TimestampType))
    return "time" if is_time else "other"


def _normalize_number_sql(text: str) -> str:
    """Build SQL to null non-numeric strings and handle extreme exponents that break Spark's cast."""
    magnitude = f"abs(try_cast({text} AS double))"
    return (
        f"CASE WHEN NOT {_rlike_sql(text, NUMBER_PATTERN)} THEN NULL"
        f" WHEN NOT contains(lower({text}), 'e') THEN {text}"
        f" WHEN {magnitude} < 1e-40 THEN '0' WHEN {magnitude} < 1e40 THEN {text} END"
    )


def _cast_sql(value: str, source: DataType, target: ColumnType) -> str:
    target_type = target.data_type
    if target.ties_to_even:
        if isinstance(source, StringType):
            value = f"try_cast({value} AS decimal(38,20))"
        value = f"bround({value}, {getattr(target_type, 'scale', 0)})"
    elif isinstance(target_type, IntegralType) and not isinstance(source, IntegralType):
        # A direct cast would reject '50.0' and truncate 50.7 instead of rounding it.
        value = f"try_cast({value} AS decimal(19,0))"
    return f"try_cast({value} AS {target_type.simpleString()})"


def _serial_to_timestamp_sql(text: str) -> str:
    days = f"try_cast({_normalize_number_sql(text)} AS decimal(27,20))"
    return (
        f"CASE WHEN {days} BETWEEN {SERIAL_RANGE[0]} AND {SERIAL_RANGE[1]} THEN"
        f" TIMESTAMP_NTZ '{SERIAL_EPOCH}' + INTERVAL '1' SECOND * bigint(round({days} * 86400)) END"
    )
