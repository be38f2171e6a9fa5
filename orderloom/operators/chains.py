"""Traverse linked lists in which each row references its successor, such as pagination cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from orderloom.operators.joins import lookup_join
from orderloom.scratch import IterationState

_LINK_KEY = ("chain", "node")


def walk_chains(links: DataFrame, start_node: str) -> DataFrame:
    """Return the links reachable from ``start_node`` in each chain, with a zero-based ``step``.

    ``links`` has one row per ``chain`` and ``node``, with its ``successor``, and is evaluated once.
    Traversal stops when the successor is null, has no row or has already been visited.

    Uses pointer jumping: each iteration doubles both the distance covered and the stride, so a
    chain of a million links takes twenty iterations and never has to fit into one task.
    """
    iteration = IterationState(links.sparkSession)
    first_step = when(col("node") == start_node, lit(0).cast("long"))
    state = iteration.advance(
        links.select(
            *_LINK_KEY,
            struct("*").alias("link"),
            col("successor").alias("jump"),
            first_step.alias("step"),
        )
    )
    stride, max_step = 1, 0
    while max_step == stride - 1:
        observation = Observation()
        state = iteration.advance(
            _pointer_jump(state, stride).observe(
                observation, F.max("step").alias("furthest")
            )
        )
        stride = 2 * stride
        max_step = observation.get["furthest"]
    return state.filter(col("step").isNotNull()).select("link.*", "step")


def _pointer_jump(state: DataFrame, stride: int) -> DataFrame:
    """Assign steps to the links ``stride`` hops past visited ones, and double the jump distance."""
    next_steps = state.groupBy("chain", col("jump").alias("node")).agg(
        (F.min("step") + stride).alias("arrival")
    )
    jump_targets = state.selectExpr("chain", "node AS jump", "jump AS target")
    joined = lookup_join(
        lookup_join(state, next_steps, _LINK_KEY), jump_targets, ["chain", "jump"]
    )
    return joined.selectExpr(
        *_LINK_KEY, "link", "target AS jump", "coalesce(step, arrival) AS step"
    )
