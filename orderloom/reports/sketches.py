"""Distinct counts, quantiles and heavy hitters computed with bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    to_date,
)

from orderloom.functions.text import has_text
from orderloom.functions.times import start_of_month, seconds_between
from orderloom.operators.orders import get_current_orders
from orderloom.operators.reshape import LINES

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)


def build_daily_customer_sketches(docs: DataFrame) -> DataFrame:
    """Count orders and build a mergeable HyperLogLog sketch of customers per shop and day."""
    return (
        get_current_orders(docs, "shop_name", "trade_time", "customer_code")
        .filter(has_text("customer_code") & col("trade_time").isNotNull())
        .groupBy("shop_name", to_date("trade_time").alias("order_date"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_code", SKETCH_BITS).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers by shop and month, with subtotals."""
    dimensions = ("shop_name", "order_month")
    return (
        sketches.withColumn("order_month", start_of_month("order_date"))
        .cube(*dimensions)
        .agg(
            lit(["shop_month", "shop", "month", "total"])[grouping_id()].alias("level"),
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
        .select("level", *dimensions, "order_count", "customer_estimate")
    )


def estimate_shipping_quantiles(docs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 seconds from payment to shipping per warehouse."""
    wait_seconds = (
        floor(seconds_between("pay_time", "consign_time")).cast("long").alias("wait")
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summary = (
        get_current_orders(docs, "warehouse_name", wait_seconds)
        .filter("wait >= 0")
        .groupBy("warehouse_name")
        .agg(
            count("*").alias("order_count"),
            percentile_approx("wait", probabilities, QUANTILE_ACCURACY).alias("waits"),
        )
    )
    percentile_cols = {
        f"p{percent}_seconds": col("waits")[i] for i, percent in enumerate(PERCENTILES)
    }
    return summary.withColumns(percentile_cols).drop("waits")


def find_heavy_hitter_goods(docs: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return goods on at least ``1 / inverse_support`` of landed lines, with their line counts.

    The first pass uses a fixed number of counters (Misra-Gries) to find a superset of the heavy
    hitters. The second pass computes exact counts for those candidates only.
    """
    lines = docs.select(explode(f"{LINES}.goods_no").alias("goods_no"))
    lines = lines.filter(has_text("goods_no"))
    num_counters = 2 * inverse_support
    frequent_items = lines.stat.freqItems(["goods_no"], 1 / num_counters)
    candidates = frequent_items.select(explode("goods_no_freqItems").alias("candidate"))
    # The broadcast and collect_list are bounded: one entry per counter plus one for non-candidates.
    candidate_counts = (
        lines.join(broadcast(candidates), col("goods_no") == col("candidate"), "left")
        .groupBy(col("candidate").alias("goods_no"))
        .agg(count("*").alias("line_estimate"))
        .agg(
            collect_list(struct("goods_no", "line_estimate")).alias("goods"),
            F.sum("line_estimate").alias("total_lines"),
        )
        .select(inline("goods"), "total_lines")
    )
    is_heavy_hitter = col("line_estimate") * inverse_support >= col("total_lines")
    return candidate_counts.filter(col("goods_no").isNotNull() & is_heavy_hitter)
