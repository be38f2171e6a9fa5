"""Recommend products that a customer has not bought yet but similar customers have.

Customers are assigned to peer groups by their most distinctive purchase: the rarest product they
bought that has at least ``MIN_BUYERS`` buyers. A product's score is its purchase rate within the
peer group, smoothed towards its global purchase rate when the group is small.

Each customer is in one peer group, so the cost is linear in the number of purchases. No product or
customer pairs are generated, yet each customer's top-k is exact over the whole catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from orderloom.functions.text import has_text
from orderloom.functions.times import timestamp_ntz_literal
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import get_current_lines
from orderloom.operators.sequences import with_running_totals
from orderloom.scratch import Scratch, materialize
from orderloom.sinks.runs import JobRun

MIN_BUYERS = 20
# Smoothing strength: the global purchase rate is weighted as this many peers.
PRIOR_PEERS = 50

_PURCHASE_KEY = ["customer_code", "goods_no"]
_RANK_BLOCK_SIZE = 1000


def recommend_goods(
    docs: DataFrame, cutoff: datetime, run: JobRun, k: int = 5
) -> DataFrame:
    """Recommend the top ``k`` products to each customer with a purchase before ``cutoff``.

    Reports to ``run`` how many were ordered from ``cutoff`` onwards, along with the hit count of a
    best-seller baseline.
    """
    is_before_cutoff = col("trade_time") < timestamp_ntz_literal(cutoff)
    with Scratch(docs.sparkSession) as scratch:
        history = scratch.materialize(
            get_current_lines(docs, ["customer_code", "trade_time"], ["goods_no"])
            .filter(
                has_text("customer_code")
                & has_text("goods_no")
                & is_before_cutoff.isNotNull()
            )
            .groupBy(*_PURCHASE_KEY)
            .agg(bool_or(is_before_cutoff).alias("known"))
        )
        purchases = history.filter("known").drop("known")
        buyer_counts = purchases.groupBy("goods_no").agg(count("*").alias("buyers"))
        customers = scratch.materialize(_assign_peer_groups(purchases, buyer_counts, k))
        prior = col("buyers") * PRIOR_PEERS / max(customers.count(), 1)
        prior_weights = buyer_counts.select("goods_no", prior.alias("weight"))
        global_candidates = scratch.materialize(
            _get_unpurchased_candidates(customers, prior_weights, [], purchases)
        )
        peer_weights = _compute_peer_weights(purchases, customers, prior_weights)
        peer_candidates = _get_unpurchased_candidates(
            customers, peer_weights, ["peer_group"], purchases
        )
        grouped_candidates = global_candidates.unionByName(peer_candidates).groupBy(
            *_PURCHASE_KEY, "peer_group"
        )
        top_k = _select_top_k(
            grouped_candidates.agg(F.max("weight").alias("weight")), k
        )
        peer_counts = customers.groupBy("peer_group").agg(count("*").alias("peers"))
        score = col("weight") / (col("peers") + PRIOR_PEERS)
        recommendations = materialize(
            lookup_join(top_k, peer_counts, ["peer_group"]).select(
                "customer_code", "place", "goods_no", score.alias("score")
            )
        )
        run.score(
            **_count_hits(
                recommendations,
                _select_top_k(global_candidates, k),
                history.filter("NOT known"),
            )
        )
    return recommendations


def _assign_peer_groups(
    purchases: DataFrame, buyer_counts: DataFrame, k: int
) -> DataFrame:
    """Return each customer's peer group and the rank depth that covers ``k`` unpurchased products."""
    rarity_key = when(col("buyers") >= MIN_BUYERS, struct("buyers", "goods_no"))
    return (
        lookup_join(purchases, buyer_counts, ["goods_no"])
        .groupBy("customer_code")
        .agg(
            coalesce(F.min(rarity_key)["goods_no"], lit("")).alias("peer_group"),
            (count("*") + k).alias("depth"),
        )
    )


def _compute_peer_weights(
    purchases: DataFrame, customers: DataFrame, prior_weights: DataFrame
) -> DataFrame:
    peer_purchases = lookup_join(purchases, customers, ["customer_code"])
    counts = lookup_join(
        peer_purchases.groupBy("peer_group", "goods_no").count(),
        prior_weights,
        ["goods_no"],
    )
    return counts.selectExpr("peer_group", "goods_no", "count + weight AS weight")


def _get_unpurchased_candidates(
    customers: DataFrame,
    weights: DataFrame,
    group_cols: Sequence[str],
    purchases: DataFrame,
) -> DataFrame:
    """Return each customer's top ``depth`` products by weight, excluding those already bought."""
    order_by = [desc("weight"), "goods_no"]
    ranking = with_running_totals(
        weights, group_cols, order_by, {"goods": lit(1)}
    ).selectExpr(*group_cols, "goods_before AS rank", "goods_no", "weight")
    # The walk-in customer's depth spans most of the catalogue; partition by rank block to avoid skew.
    blocks = expr(f"explode(sequence(0, depth - 1, {_RANK_BLOCK_SIZE}))")
    ranks = expr(
        f"explode(sequence(block, least(block + {_RANK_BLOCK_SIZE}, depth) - 1))"
    )
    repartitioned = customers.withColumn("block", blocks).repartition(
        "customer_code", "block"
    )
    top_ranked = lookup_join(
        repartitioned.withColumn("rank", ranks), ranking, [*group_cols, "rank"], "inner"
    )
    candidates = top_ranked.select(*_PURCHASE_KEY, "peer_group", "weight")
    return candidates.join(purchases, _PURCHASE_KEY, "left_anti")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("customer_code").orderBy(desc("weight"), "goods_no")
    ranked = candidates.withColumn("place", row_number().over(window))
    return ranked.filter(col("place") <= k)


def _count_hits(
    recommendations: DataFrame, best_sellers: DataFrame, holdout: DataFrame
) -> dict[str, int]:
    combined = recommendations.selectExpr(*_PURCHASE_KEY, "true AS ours").union(
        best_sellers.selectExpr(*_PURCHASE_KEY, "false")
    )
    hits = combined.join(holdout, _PURCHASE_KEY, "left_semi")
    hit_counts = hits.selectExpr(
        "count_if(ours) AS hits", "count_if(NOT ours) AS best_seller_hits"
    )
    return hit_counts.first().asDict()
