"""Tests that each built-in query with reference SQL returns the same rows as that SQL."""

import pytest

from orderloom.plain_sql import load_plain_sql
from orderloom.registry import discover_queries
from tests.support import assert_same_rows, run_duckdb_query

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if load_plain_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    expected = run_duckdb_query(load_plain_sql(QUERIES_WITH_SQL[name]), data_dir)
    assert expected.num_rows
    assert_same_rows(QUERIES_WITH_SQL[name](spark, data_dir).toArrow(), expected)
