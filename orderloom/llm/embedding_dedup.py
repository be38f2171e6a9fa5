"""Near-duplicate vector detection using an exact range join on the unit sphere.

A cosine similarity threshold is equivalent to a distance threshold between unit vectors. Each
vector is assigned to the cell of its nearest pivot (its home cell), and is replicated to another
cell only if the triangle inequality allows a neighbour there. Replication between two cells goes in
one direction only, so each pair is compared once. Cells are joined independently, in bounded-size
tiles that emit link counts and node-to-root edges instead of all matching pairs.

The choice of pivots does not affect the result. As with any exact method, pruning is effective on
clustered vectors and weak on vectors spread uniformly over many dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    floor,
    forall,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.tables import store
from orderloom.llm.tiles import TILE_KEY, replicate_to_tiles, load_fraction
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join

# Tolerance so that rounding errors can only add a replica, never drop one.
_EPSILON = 1e-6
_ROW_BATCH_SIZE = 1024


def cluster_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    cell_size: int = 1024,
    max_pivots: int = 2048,
    block_size: int = 2048,
) -> DataFrame:
    """Cluster vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they have the same ``label`` and dimension, and the double-precision
    cosine similarity of their ``embedding`` is at least ``min_cosine``. A row is kept without links
    if its id or label is null, or if its vector is null, empty, zero or has a null or non-finite
    component. Duplicate rows count as one vector and all receive its result. Other columns are
    ignored. Empty input produces empty output.
    """
    vector = col("embedding").cast("array<double>").alias("vector")
    rows = vectors.select(col("vec_id").cast("long"), "label", vector)
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("vector", lambda value: F.abs(value) < math.inf)
        & exists("vector", lambda value: value != 0)
    )
    digest = array(*(xxhash64(lit(seed), "label", "vector") for seed in (1, 2)))
    grouped = rows.filter(is_valid).groupBy("label", "vector")
    points = grouped.agg(
        F.min("vec_id").alias("node"), count_distinct("vec_id").alias("copies")
    )
    space = struct("label", size("vector").alias("length")).alias("space")
    points = store(
        points.select(digest.alias("point"), "node", "copies", space, "vector")
    )

    memberships = _build_cell_memberships(
        points, math.sqrt(max(2 - 2 * min_cosine, 0)), cell_size, max_pivots
    )
    tiles = replicate_to_tiles(
        memberships, "point", col("is_home"), load_fraction(lit(1), block_size)
    )
    tile_results = store(
        tiles.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "point array<long>, node long, links long, root long",
        )
    )
    link_counts = tile_results.groupBy("point").agg(F.sum("links").alias("links"))
    roots = connected_components(tile_results.select("node", "root"))
    results = lookup_join(
        lookup_join(points, link_counts, ["point"]), roots, ["node"]
    ).select(
        "point",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
        coalesce("root", "node").alias("root"),
    )
    component_id = coalesce("root", "vec_id")
    keyed_rows = rows.select("vec_id", when(is_valid, digest).alias("point"))
    return lookup_join(keyed_rows, results, ["point"]).select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_cell_memberships(
    points: DataFrame, radius: float, cell_size: int, max_pivots: int
) -> DataFrame:
    """Return one row per point and ``cell``, covering its home cell and its replica cells.

    All spaces (label and dimension) share one bounded list of pivots; larger spaces use more of it.
    """
    pivot_count = least(floor(count("*") / cell_size) + 2, lit(max_pivots))
    spaces = store(points.groupBy("space").agg(pivot_count.alias("pivots")))
    num_pivots = spaces.agg(F.max("pivots")).first()[0] or 0
    pivots = [
        np.array(row.vector)
        for row in points.orderBy("point").select("vector").take(num_pivots)
    ]
    assignments = lookup_join(points, spaces, ["space"]).mapInArrow(
        lambda batches: _assign_cells(batches, pivots, radius),
        points.withColumn("cells", lit(None).cast("array<int>")).schema,
    )
    memberships = store(assignments).select(
        *points.columns, posexplode("cells").alias("visit", "pivot")
    )
    cell = struct("space", "pivot").alias("cell")
    is_home = (col("visit") == 0).alias("is_home")
    return memberships.select("point", "node", "copies", "vector", cell, is_home)


def _assign_cells(
    batches: Iterator[pa.RecordBatch], pivots: Sequence[np.ndarray], radius: float
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column listing each point's home cell, followed by its replica cells."""
    pivots_by_dim: dict[int, np.ndarray] = {}
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in pc.unique(dims).to_pylist():
            if dim not in pivots_by_dim:
                resized = np.stack([np.resize(pivot, dim) for pivot in pivots])
                pivots_by_dim[dim] = _prune_close_pivots(resized, radius)
            dim_batch = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(dim_batch), _ROW_BATCH_SIZE):
                chunk = dim_batch.slice(start, _ROW_BATCH_SIZE)
                unit_vectors = _l2_normalize(_to_scaled_matrix(chunk["vector"]))
                cells = _find_cells(
                    unit_vectors, pivots_by_dim[dim], chunk["pivots"].to_numpy(), radius
                )
                cells_array = pa.array(cells, pa.list_(pa.int32()))
                yield chunk.drop_columns("pivots").append_column("cells", cells_array)


def _prune_close_pivots(pivots: np.ndarray, radius: float) -> np.ndarray:
    """Normalize the pivots and drop those too close to an earlier pivot to separate any points."""
    unit_pivots = _l2_normalize(
        _scale_rows(np.where(pivots.any(axis=1, keepdims=True), pivots, 1.0))
    )
    return unit_pivots[
        ~np.tril(_pairwise_distances(unit_pivots, unit_pivots) <= 2 * radius, -1).any(
            axis=1
        )
    ]


def _find_cells(
    unit_vectors: np.ndarray,
    pivots: np.ndarray,
    pivot_counts: np.ndarray,
    radius: float,
) -> list[list[int]]:
    pivot_indices = np.arange(len(pivots))
    distances = np.where(
        pivot_indices < pivot_counts[:, None],
        _pairwise_distances(unit_vectors, pivots),
        np.inf,
    )
    home_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1, keepdims=True)
    # If x has a neighbour y in the cell of p, then d(x, p) <= r + d(y, p) <= r + d(y, home).
    within_triangle_bound = distances - min_distances <= 2 * radius + _EPSILON
    # The hyperplane bisecting the two pivots must also separate x and y.
    within_plane_bound = (
        distances**2 - min_distances**2
        <= 2 * radius * _pairwise_distances(pivots[home_cells], pivots) + _EPSILON
    )
    index_offsets = pivot_indices - home_cells[:, None]
    can_replicate = (index_offsets != 0) & (
        (index_offsets > 0) == (index_offsets % 2 == 0)
    )
    replica_mask = within_triangle_bound & within_plane_bound & can_replicate
    return [
        [home_cell, *np.flatnonzero(row).tolist()]
        for home_cell, row in zip(home_cells.tolist(), replica_mask)
    ]


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the link count and smallest connected node id for each linked point in a tile."""
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("left", "right")
    )
    is_self_join = tile["left"][0] == tile["right"][0]
    adjacency = np.zeros((len(left), len(right)), dtype=bool)
    if adjacency.size:
        left_matrix, right_matrix = (
            _to_scaled_matrix(side["vector"].combine_chunks()) for side in (left, right)
        )
        cosines = left_matrix @ right_matrix.T
        cosines /= np.outer(
            np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
        )
        adjacency = cosines >= min_cosine
    if is_self_join:
        adjacency = np.triu(adjacency, 1)
    link_counts = (
        adjacency @ right["copies"].to_numpy(),
        left["copies"].to_numpy() @ adjacency,
    )
    if is_self_join:
        np.fill_diagonal(adjacency, link_counts[0] + link_counts[1] > 0)
    roots = _min_reachable_nodes(
        adjacency, left["node"].to_numpy(), right["node"].to_numpy()
    )
    combined = pa.concat_tables(
        pa.table(
            {"point": side["point"], "node": side["node"], "links": links, "root": root}
        )
        for side, links, root in zip((left, right), link_counts, roots)
    )
    return combined.filter(pc.greater(combined["links"], 0))


def _min_reachable_nodes(
    adjacency: np.ndarray, row_nodes: np.ndarray, column_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the smallest node id reachable from each row and column of ``adjacency``, using BFS."""
    row_roots = row_nodes.copy()
    column_roots = column_nodes.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.arange(len(unvisited)) == unvisited.argmax()
        rows = frontier.copy()
        columns = np.zeros(len(column_nodes), dtype=bool)
        while frontier.any():
            column_frontier = adjacency[frontier].any(axis=0) & ~columns
            frontier = adjacency[:, column_frontier].any(axis=1) & ~rows
            rows |= frontier
            columns |= column_frontier
        min_node = min(row_nodes[rows].min(), column_nodes[columns].min())
        row_roots[rows], column_roots[columns] = min_node, min_node
        unvisited &= ~rows
    return row_roots, column_roots


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    return _scale_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _scale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact and keeps its squared norm within range."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(
    unit_vectors: np.ndarray, other_unit_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ other_unit_vectors.T, 0))
