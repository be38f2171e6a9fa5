"""Partitioning schemes for published tables. Loads rewrite data at partition granularity."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from orderloom.functions.quoting import literal, quoted
from orderloom.functions.times import timestamp_ntz_literal
from orderloom.operators.ranges import DAY, TimeRange

# The folder name Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by a date or integer ``column``, or by a timestamp in intervals of ``days``.

    A partition is identified by its value as a string; an interval's value is its start date.
    """

    column: str
    days: int | None = None

    @classmethod
    def named(cls, name: str, columns: Collection[str]) -> Partitioning:
        """Reconstruct a partitioning from its :attr:`name` and the table's ``columns``."""
        if name in columns:
            return cls(name)
        column, _, interval = name.rpartition("_")
        return cls(column, int(interval.removesuffix("d")))

    @property
    def name(self) -> str:
        return f"{self.column}_{self.days}d" if self.days else self.column

    def value(self) -> Column:
        if not self.days:
            return col(self.column)
        date_expr = f"CAST({quoted(self.column)} AS date)"
        return expr(f"date_sub({date_expr}, pmod(unix_date({date_expr}), {self.days}))")

    def selects(self, partitions: Collection[str]) -> Column:
        """Return a predicate that prunes a scan to the given ``partitions``."""
        return expr(self.test(partitions))

    def test(self, partitions: Collection[str]) -> str:
        """Return the :meth:`selects` predicate as a SQL string."""
        name = quoted(self.name)
        values = [literal(p) for p in sorted(partitions) if p != NULL_PARTITION]
        predicates = [f"{name} IN ({', '.join(values)})"] if values else []
        if NULL_PARTITION in partitions:
            predicates.append(f"{name} IS NULL")
        return " OR ".join(predicates) or "false"

    def since(self, start: datetime) -> Column:
        """Return a predicate for rows at or after ``start`` that also prunes earlier partitions."""
        partition_filter = col(self.name) >= self._span_start(start).date()
        return partition_filter & (col(self.column) >= timestamp_ntz_literal(start))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        values = df.select(self.value().cast("string")).distinct().collect()
        return {value or NULL_PARTITION for (value,) in values}

    def spans_of(self, window: TimeRange) -> tuple[set[str], set[str]]:
        """Return the partitions that ``window`` overlaps and the subset it only partly covers."""
        interval = self.days * DAY
        aligned_window = TimeRange(self._span_start(window.start), window.end)
        starts = [span.start for span in aligned_window.split(interval)]
        boundary_starts = [
            s for s in starts if s < window.start or s + interval > window.end
        ]
        return {str(s.date()) for s in starts}, {str(s.date()) for s in boundary_starts}

    def _span_start(self, timestamp: datetime) -> datetime:
        return timestamp - (timestamp - _EPOCH) % (self.days * DAY)
