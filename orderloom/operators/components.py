"""Connected components of a graph of any size and diameter.

Uses the alternating star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). They never increase the edge count, and the number of iterations is
logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from orderloom.operators.joins import lookup_join
from orderloom.scratch import IterationState


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` has two columns of node ids. Roots and isolated nodes are omitted from the result.
    """
    src, dst = (col(name) for name in edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    iteration = IterationState(edges.sparkSession)
    current_edges = iteration.advance(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = iteration.advance(_small_star(_large_star(current_edges)))
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_upper").alias("down"), count("*").alias("links")
    )
    return degrees.filter("down > 0 AND links > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_col)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "root"), ["root"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "node"), ["node"], "inner")
    larger_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        larger_node.alias("node"), col("least").alias("root")
    ).distinct()
