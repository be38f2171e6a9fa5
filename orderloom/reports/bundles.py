"""Component-level demand, with sold bundles expanded into their components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderloom.functions.measures import TOTAL_TYPE, sum_amounts, sum_or_zero
from orderloom.functions.text import has_text
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import get_current_lines
from orderloom.operators.reshape import union_batches
from orderloom.scratch import IterationState, materialize, materialize_with_count


def compute_component_demand(
    docs: DataFrame, bundle_components: DataFrame
) -> DataFrame:
    """Return each product's quantity sold directly and through bundles at any nesting depth.

    A bundle that leads to a cycle cannot be fully expanded, so it is left unexpanded and flagged
    ``cyclic``. Each iteration expands one level and aggregates by product, so the cost scales with
    the number of edges in the bundle graph rather than the number of paths.
    """
    edges = materialize(bundle_components.dropna().distinct())
    cyclic_bundles = _find_cyclic_bundles(edges)
    edges = materialize(
        lookup_join(edges, cyclic_bundles, ["bundle_goods_no"], "left_anti")
    )
    direct_sales = materialize(
        get_current_lines(docs, [], ["goods_no", "sell_count"])
        .filter(has_text("goods_no"))
        .groupBy("goods_no")
        .agg(sum_or_zero("sell_count").alias("quantity"))
    )
    levels = [direct_sales.withColumnRenamed("quantity", "direct")]
    level = direct_sales
    row_count = None
    while row_count != 0:
        level, row_count = materialize_with_count(_expand_bundles(level, edges))
        levels.append(level)
    demand = (
        union_batches(levels)
        .groupBy("goods_no")
        .agg(
            sum_or_zero("direct").alias("direct_qty"),
            sum_or_zero("quantity").alias("via_bundles_qty"),
        )
    )
    bundle_key = col("bundle_goods_no").alias("goods_no")
    leaf_demand = demand.join(
        edges.select(bundle_key).distinct(), "goods_no", "left_anti"
    )
    cyclic_flags = cyclic_bundles.select(bundle_key, lit(True).alias("cyclic"))
    return leaf_demand.join(cyclic_flags, "goods_no", "left").fillna({"cyclic": False})


def _expand_bundles(quantities: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand the bundles in ``quantities`` by one level and sum the quantity per component."""
    bundles = quantities.withColumnRenamed("goods_no", "bundle_goods_no")
    expanded_qty = (col("quantity") * col("component_qty")).cast(TOTAL_TYPE)
    return (
        lookup_join(edges, bundles, ["bundle_goods_no"], "inner")
        .groupBy(col("component_goods_no").alias("goods_no"))
        .agg(sum_amounts(expanded_qty).alias("quantity"))
    )


def _find_cyclic_bundles(edges: DataFrame) -> DataFrame:
    """Find the bundles that lead to a cycle by pruning edges to leaf nodes until convergence."""
    state = IterationState(edges.sparkSession)
    previous_count = None
    edge_count = -1
    while edge_count not in (previous_count, 0):
        non_leaf_nodes = edges.select(
            col("bundle_goods_no").alias("component_goods_no")
        ).distinct()
        edges = state.advance(
            lookup_join(edges, non_leaf_nodes, ["component_goods_no"], "left_semi")
        )
        previous_count = edge_count
        edge_count = edges.count()
    return edges.select("bundle_goods_no").distinct()
