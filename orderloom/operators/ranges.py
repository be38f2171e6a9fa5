"""Half-open local time ranges and helpers for splitting them into windows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from orderloom.functions.measures import divide_truncated
from orderloom.functions.text import as_column
from orderloom.functions.times import timestamp_ntz_literal, start_of_day

DAY = timedelta(days=1)
# The longest order time range that the ERP accepts in one request.
FETCH_WINDOW = timedelta(days=7)
LOOKBACK_DAYS = 30


@dataclass(frozen=True)
class TimeRange:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"the range must start before it ends: {self.start} to {self.end}"
            )

    @classmethod
    def rolling_days(cls, as_of: date, days: int = LOOKBACK_DAYS) -> TimeRange:
        """Return the range covering ``as_of`` and the ``days`` full days before it."""
        return cls(start_of_day(as_of) - days * DAY, start_of_day(as_of) + DAY)

    @classmethod
    def month_to_date(cls, as_of: date) -> TimeRange:
        """Return the range from the first of the month through the end of ``as_of``."""
        return cls(start_of_day(as_of.replace(day=1)), start_of_day(as_of) + DAY)

    def unless_given(self, start: datetime | None, end: datetime | None) -> TimeRange:
        """Return a copy of this range with ``start`` and ``end`` overridden where provided."""
        return TimeRange(start or self.start, end or self.end)

    def contains(self, timestamp: Column | str) -> Column:
        """Return a predicate for ``timestamp`` being in this range; null for a null timestamp."""
        timestamp = as_column(timestamp)
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )

    def split(self, length: timedelta = FETCH_WINDOW) -> list[TimeRange]:
        """Split the range into consecutive windows of ``length``; the last may be shorter."""
        if length <= timedelta(0):
            raise ValueError(f"the window length must be positive: {length}")
        num_windows = -((self.start - self.end) // length)
        starts = (self.start + index * length for index in range(num_windows))
        return [TimeRange(start, min(start + length, self.end)) for start in starts]


def window_index(timestamp: Column | str, start: Column, length: timedelta) -> Column:
    """Return the zero-based index of the window of ``length`` that contains ``timestamp``.

    Windows begin at ``start``, which must not be after ``timestamp``. Computing the index
    arithmetically avoids a range join.
    """
    return divide_truncated(as_column(timestamp) - start, lit(length))


def split_ranges(ranges: DataFrame, length: timedelta = FETCH_WINDOW) -> DataFrame:
    """Split each ``range_start`` to ``range_end`` range into windows, like :meth:`TimeRange.split`.

    Adds ``window_no`` (one-based), ``window_start`` and ``window_end``. Empty or inverted ranges
    produce no rows.
    """
    start = col("range_start")
    end = col("range_end")
    last_index = window_index(end - lit(timedelta(microseconds=1)), start, length).cast(
        "int"
    )
    window_start = start + lit(length) * (col("window_no") - 1)
    return (
        ranges.filter(start < end)
        .withColumn("window_no", explode(sequence(lit(1), last_index + 1)))
        .withColumn("window_start", window_start)
        .withColumn("window_end", least(window_start + lit(length), end))
    )


def build_range_windows(
    spark: SparkSession, period: TimeRange, length: timedelta = FETCH_WINDOW
) -> DataFrame:
    """Build a DataFrame with one row per window of ``period``."""
    bounds = {
        "range_start": timestamp_ntz_literal(period.start),
        "range_end": timestamp_ntz_literal(period.end),
    }
    windows = split_ranges(spark.range(1, numPartitions=1).withColumns(bounds), length)
    return windows.select("window_no", "window_start", "window_end")


def resolve_run_ranges(sync_runs: DataFrame) -> DataFrame:
    """Add ``range_start``, ``range_end`` and a ``refused`` flag to each export run.

    Explicit bounds take precedence. Otherwise the ledger covers the month to date and other jobs
    the last 30 days. Empty or inverted ranges are flagged as ``refused``.
    """
    run_date = col("run_at").cast("date")
    default_start = when(
        col("job_name") == "order_ledger", trunc(run_date, "month")
    ).otherwise(date_sub(run_date, LOOKBACK_DAYS))
    start = coalesce("start_arg", default_start.cast("timestamp_ntz"))
    end = coalesce("end_arg", date_add(run_date, 1).cast("timestamp_ntz"))
    return sync_runs.withColumns(
        {"range_start": start, "range_end": end, "refused": start >= end}
    )
