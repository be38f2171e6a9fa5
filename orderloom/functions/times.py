"""Expressions over local timestamps (``timestamp_ntz``) that ignore the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hour, lit, make_dt_interval, trunc, when

from orderloom.functions.text import as_column


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``, which may be a date or a datetime."""
    return datetime.combine(day, time.min)


def timestamp_ntz_literal(timestamp: date) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def start_of_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def floor_time(timestamp: Column | str, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes``, which must divide an hour evenly."""
    timestamp = as_column(timestamp)
    minute = F.minute(timestamp)
    time_of_day = make_dt_interval(lit(0), hour(timestamp), minute - minute % minutes)
    return timestamp.cast("date").cast("timestamp_ntz") + time_of_day


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end).cast("double") / 3600


def bucket_days(days: Column, upper_bounds: Sequence[int] = (30, 90, 180)) -> Column:
    """Assign ``days`` to a bucket: ``0-30``, ``31-90``, ... ``over_180`` or ``unknown``."""
    bucket = when(days.isNull(), "unknown")
    lower = 0
    for upper in upper_bounds:
        bucket = bucket.when(days <= upper, f"{lower}-{upper}")
        lower = upper + 1
    return bucket.otherwise(f"over_{upper_bounds[-1]}")
