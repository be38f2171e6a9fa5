"""Pure transformations for merging a batch into a table's existing rows.

:mod:`orderloom.sinks.loads` applies them only to the partitions affected by a batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from orderloom.functions.conversion import (
    BIGINT,
    BOOLEAN,
    DATE,
    FRACTION,
    TEXT,
    TIME,
    ColumnType,
)
from orderloom.operators.conform import (
    add_missing_columns,
    cast_to_schema,
    rename_columns,
    select_ordered,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranges import TimeRange
from orderloom.schemas.spec import Field, TableSpec
from orderloom.scratch import Scratch

# Key sets up to this estimated size are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_KEY = 48


def split_into_batches(rows: DataFrame, column: str) -> list[DataFrame]:
    """Return one batch per value of ``column``, such as a run or a month, in ascending order."""
    values = sorted(value for (value,) in rows.select(column).distinct().collect())
    return [rows.filter(rows[column] == value) for value in values]


def distinct_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        raise ValueError("name at least one key column")
    return batch.select(*keys).distinct()


class BatchKeys:
    """The distinct keys of a batch, materialized once for matching against existing rows.

    The first key column's min/max range is pushed down to the scan to skip row groups outside it.
    The ``metrics`` aggregates are observed during materialization and exposed in ``measured``.
    """

    def __init__(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        scratch: Scratch,
        nulls_match: bool = False,
        **metrics: Column,
    ):
        keys_df = distinct_keys(batch, keys)
        observation = Observation()
        first_key = col(keys[0])
        first_key_type = keys_df.schema[0].dataType
        metrics |= {
            "bytes": F.sum(octet_length(struct(*keys).cast("string")) + _BYTES_PER_KEY),
            "least": F.min(first_key).cast("string"),
            "greatest": F.max(first_key).cast("string"),
        }
        observed = keys_df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        self.rows = scratch.materialize(observed)
        self.measured = observation.get
        self.is_empty = not self.measured["bytes"]
        self.is_small = self.is_empty or self.measured["bytes"] <= BROADCAST_BYTES
        self._side = broadcast(self.rows) if self.is_small else self.rows
        self._nulls_match = nulls_match
        self._in_range = lit(True)
        if isinstance(first_key_type, (StringType, IntegralType)):
            bounds = (
                lit(self.measured[bound]).cast(first_key_type)
                for bound in ("least", "greatest")
            )
            self._in_range = first_key.between(*bounds) | (
                first_key.isNull() & nulls_match
            )

    def matching(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows of ``existing_df`` whose key is in the batch."""
        return self._join(existing_df.filter(self._in_range), "left_semi")

    def others(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows of ``existing_df`` whose key is not in the batch."""
        return self._join(existing_df, "left_anti")

    def _join(self, existing_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            existing_df, self._side, self.rows.columns, how, self._nulls_match
        )


def filter_outside_window(
    existing_df: DataFrame, column: str, window: TimeRange
) -> DataFrame:
    """Return the rows whose timestamp in ``column`` is outside ``window`` or null."""
    return existing_df.filter(~window.contains(column).eqNullSafe(True))


def infer_new_column_type(name: str, source_type: DataType) -> ColumnType:
    """Infer the target type of a new column from its name and source type."""
    if isinstance(source_type, IntegralType):
        return BIGINT
    if isinstance(source_type, FractionalType):
        return FRACTION
    if isinstance(source_type, (TimestampNTZType, TimestampType)):
        return TIME
    if isinstance(source_type, BooleanType):
        return BOOLEAN
    is_date = (
        isinstance(source_type, DateType) or "日期" in name or name.endswith("date")
    )
    return DATE if is_date else TEXT


def align_batch_to_schema(
    batch: DataFrame,
    schema: StructType,
    new_types: Mapping[str, ColumnType] | None = None,
) -> DataFrame:
    """Align ``batch`` to a table's ``schema``, allowing only additive schema evolution.

    The table's columns come first, keep their types and are null if missing from the batch. New
    columns follow in batch order, typed by ``new_types`` or :func:`infer_new_column_type`.
    """
    if [(f.name, f.dataType) for f in batch.schema] == [
        (f.name, f.dataType) for f in schema
    ]:
        return batch
    # Spark resolves names case-insensitively, so names differing only in case are the same column.
    canonical_names = {name.lower(): name for name in schema.names}
    batch = rename_columns(
        batch, {n: canonical_names.get(n.lower(), n) for n in batch.columns}
    )
    new_fields = [
        Field(
            f.name,
            type=(new_types or {}).get(f.name)
            or infer_new_column_type(f.name, f.dataType),
        )
        for f in batch.schema
        if f.name not in schema.names
    ]
    evolved_spec = TableSpec.from_schema("widened", schema).extended(*new_fields)
    batch = select_ordered(add_missing_columns(batch, schema), evolved_spec.names)
    return cast_to_schema(batch, evolved_spec.types)
