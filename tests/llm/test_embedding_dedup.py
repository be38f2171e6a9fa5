"""Test that the range join finds the same similar pairs as a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm.embedding_dedup import _find_cells, cluster_similar_vectors
from tests.builders import make_df
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import to_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    edges = [
        (a, b)
        for (a, vec_a, label_a), (b, vec_b, label_b) in combinations(rows, 2)
        if (label_a, len(vec_a)) == (label_b, len(vec_b))
        and np.dot(vec_a, vec_b) / (np.linalg.norm(vec_a) * np.linalg.norm(vec_b))
        >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_connected_components([row[0] for row in rows], edges)
    return [(node, degrees[node], root, node == root) for node, root in roots.items()]


@pytest.mark.parametrize("sizes", [{}, {"cell_size": 8, "block_size": 16}])
def test_clusters_match_brute_force_across_cells_and_blocks(spark, sizes):
    rng = np.random.default_rng(0)
    dense_cluster = np.ones(3) + 0.1 * rng.normal(size=(120, 3))
    vectors = [
        *rng.normal(size=(300, 3)),
        *dense_cluster,
        *dense_cluster[:20],
        *2 * dense_cluster[:5],
    ]
    vectors += [*rng.normal(size=(40, 2))]
    rows = [(n, vector.tolist(), n % 2) for n, vector in enumerate(vectors)]
    assert to_sorted_rows(
        cluster_similar_vectors(make_df(spark, SCHEMA, *rows), **sizes)
    ) == brute_force_dedup(rows)


def test_only_points_near_cell_boundary_are_replicated():
    pivots = np.array([[1.0, 0.0], [0.0, 1.0]])
    angles = np.radians([5, 43, 47, 85])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    assert _find_cells(unit_vectors, pivots, np.full(4, 2), radius=0.2) == [
        [0],
        [0],
        [1, 0],
        [1],
    ]


def test_invalid_rows_are_singletons_and_extreme_magnitudes_still_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    singletons = sorted(
        ((row[0], 0, row[0], True) for row in rows), key=lambda row: row[0] is not None
    )
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    result_df = cluster_similar_vectors(
        with_conflicting_columns(make_df(spark, SCHEMA, *rows))
    )
    assert to_sorted_rows(result_df) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_empty_result(spark):
    assert cluster_similar_vectors(make_df(spark, SCHEMA)).isEmpty()
