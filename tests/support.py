"""Test helpers for running reference SQL and comparing query results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, selecting only ``columns`` if given."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so rounding error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names, actual.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert actual_item.type == expected_item.type, (actual_item, expected_item)
    for actual_item, expected_item in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(map(_values_match, actual_item, expected_item)), (
            actual_item,
            expected_item,
        )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
