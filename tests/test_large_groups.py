"""Operators that split large groups across partitions match pure-Python reference results."""

import random
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit

from orderloom.operators.chains import walk_chains
from orderloom.operators.components import connected_components
from orderloom.operators.sequences import (
    with_running_max,
    with_running_totals,
    with_previous_row,
)
from tests.builders import parse_datetime, make_df
from tests.support import sort_rows, to_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUP_SIZES = {"hot": 400, None: 90, "one": 1, "small": 7}


def make_grouped_values():
    rng = random.Random(1)
    return {
        group: [rng.choice([None, *range(-3, 50)]) for _ in range(size)]
        for group, size in GROUP_SIZES.items()
    }


def make_grouped_df(spark, groups):
    rows = [
        (group, n, v) for group, values in groups.items() for n, v in enumerate(values)
    ]
    return make_df(spark, "g string, n int, v int", *rows).repartition(5)


def test_running_totals(spark):
    groups = make_grouped_values()
    expected = [
        (group, n, sum(filter(None, values[n + 1 :])), sum(filter(None, values)))
        for group, values in groups.items()
        for n in range(len(values))
    ]
    result = with_running_totals(
        make_grouped_df(spark, groups), ["g"], [desc("n")], {"v": col("v")}
    )
    assert to_sorted_rows(result, "g", "n", "v_before", "v_total") == sort_rows(
        expected
    )


def test_running_totals_without_group_keys_give_global_row_numbers(spark):
    result = with_running_totals(spark.range(500), [], ["id"], {"rows": lit(1)})
    assert to_sorted_rows(result) == [(n, n, 500) for n in range(500)]


def test_running_max(spark):
    groups = make_grouped_values()

    def max_ignoring_nulls(acc, x):
        return max((value for value in (acc, x) if value is not None), default=None)

    expected = [
        (group, n, value)
        for group, values in groups.items()
        for n, value in enumerate(accumulate(values, max_ignoring_nulls))
    ]
    result = with_running_max(make_grouped_df(spark, groups), ["g"], ["n"], ["v"])
    assert to_sorted_rows(result, "g", "n", "v") == sort_rows(expected)


def test_previous_rows_are_found_within_and_across_hours(spark):
    rng = random.Random(2)
    rows = [
        (key, parse_datetime("2025-06-01") + timedelta(minutes=minute), n)
        for key, size in GROUP_SIZES.items()
        for n, minute in enumerate(sorted(rng.sample(range(3000), size)))
    ]
    result = with_previous_row(
        make_df(spark, "k string, t timestamp_ntz, n int", *rows), ["k"], "t", "n"
    )
    expected = [(key, n, n - 1 if n else None) for key, _, n in rows]
    assert to_sorted_rows(
        result.selectExpr("k", "n", "previous.n AS before")
    ) == sort_rows(expected)


def test_chain_traversal_stops_at_end_missing_node_or_cycle(spark):
    long_path = ["", *(f"n{n}" for n in range(16))]
    chains = {
        1: dict(pairwise([*long_path, None])),
        2: {"": "a", "a": "b", "b": "c", "c": "a", "stray": "b"},
        3: {"": "a", "a": "lost", "x": "y", "y": "x"},
        4: {"a": "b", "b": None},
        5: {"": "a", "a": "a"},
    }
    expected_paths = {1: long_path, 2: ["", "a", "b", "c"], 3: ["", "a"], 5: ["", "a"]}
    edges = [
        (chain, *edge)
        for chain, successors in chains.items()
        for edge in successors.items()
    ]
    edges_df = make_df(spark, "chain bigint, node string, successor string", *edges)
    expected = [
        (chain, node, n)
        for chain, path in expected_paths.items()
        for n, node in enumerate(path)
    ]
    assert to_sorted_rows(
        walk_chains(edges_df, ""), "chain", "node", "step"
    ) == sort_rows(expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = [f"n{n:03}" for n in range(260)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:120]
    star = nodes[120:250]
    cycle = nodes[250:259]
    isolated_node = nodes[259]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges_df = make_df(
        spark,
        "a string, b string",
        *edges,
        *edges[:9],
        (isolated_node, isolated_node),
        (isolated_node, None),
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert to_sorted_rows(connected_components(edges_df)) == sort_rows(expected)
