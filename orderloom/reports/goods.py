"""Product reports: top sellers, ABC classification, price outliers and market basket analysis."""

from __future__ import annotations

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    lit,
    product,
    row_number,
    shiftright,
    size,
    sort_array,
    when,
)

from orderloom.functions.measures import safe_divide, sum_or_zero
from orderloom.functions.text import has_text
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import get_current_lines, exclude_gifts
from orderloom.operators.ranges import TimeRange
from orderloom.operators.sequences import with_running_totals
from orderloom.scratch import materialize, materialize_with_count

# ABC class cutoffs, compared with the cumulative percentage of net sales of higher-ranked goods.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_goods_per_channel(docs: DataFrame, as_of: date, top_n: int = 10) -> DataFrame:
    """Return each channel's ``top_n`` goods by net sales over the last 31 days."""
    is_recent = TimeRange.rolling_days(as_of).contains("trade_time")
    lines = get_current_lines(
        docs, ["shop_name"], ["goods_no", "sell_count", "net"], where=is_recent
    )
    sales = (
        lines.filter(has_text("goods_no"))
        .groupBy("shop_name", "goods_no")
        .agg(
            sum_or_zero("net").alias("net_amount"),
            sum_or_zero("sell_count").alias("sales_qty"),
            count_distinct("trade_no").alias("order_count"),
        )
    )
    # Spark pushes the rank limit down into each task before the shuffle by shop.
    rank_window = Window.partitionBy("shop_name").orderBy(
        desc("net_amount"), "goods_no"
    )
    ranked = sales.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select(
        "shop_name", "place", "goods_no", "net_amount", "sales_qty", "order_count"
    )


def assign_abc_classes(docs: DataFrame) -> DataFrame:
    """Rank all goods with positive net sales and assign ABC classes by cumulative share."""
    sales = (
        get_current_lines(docs, [], ["goods_no", "net"])
        .filter(has_text("goods_no"))
        .groupBy("goods_no")
        .agg(sum_or_zero("net").alias("net_amount"))
        .filter("net_amount > 0")
    )
    measures = {"net": col("net_amount"), "goods": lit(1)}
    ranked = with_running_totals(sales, [], [desc("net_amount"), "goods_no"], measures)
    net_before = col("net_before")
    net_total = col("net_total")
    abc_class = (
        when(net_before * 100 < net_total * CLASS_A_PERCENT, "A")
        .when(net_before * 100 < net_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "goods_no",
        "net_amount",
        (col("goods_before") + 1).alias("place"),
        safe_divide(net_before + col("net_amount"), net_total).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def unit_price_outliers(
    docs: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their SKU's exact lower median.

    The median is computed from line counts per price, which avoids collecting a SKU's lines.
    """
    sku_key = ["goods_no", "spec_name"]
    price = col("sell_price")
    sold_lines = exclude_gifts(
        get_current_lines(docs, [], [*sku_key, "sell_price", "is_gift"])
    )
    priced_lines = sold_lines.filter(has_text("goods_no") & (price > 0))
    lines = materialize(priced_lines.select("trade_no", "line_pos", *sku_key, price))
    prices = with_running_totals(
        lines.groupBy(*sku_key, price).count(), sku_key, [price], {"n": col("count")}
    )
    median_rank = shiftright(col("n_total") + 1, 1)
    is_median = (col("n_before") < median_rank) & (
        median_rank <= col("n_before") + col("count")
    )
    medians = prices.filter(is_median & (col("n_total") >= min_lines)).select(
        *sku_key, price.alias("median_price")
    )
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    lines_with_median = lookup_join(lines, medians, sku_key, "inner", nulls_match=True)
    return lines_with_median.withColumn("direction", direction).filter(
        "direction IS NOT NULL"
    )


def frequent_goods_sets(
    docs: DataFrame, min_baskets: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Return sets of goods frequently bought together, with their support and lift.

    An itemset needs at least ``min_baskets`` orders and a support of at least
    ``1 / support_denominator``. Gifts are excluded. FP-growth uses prefix trees, so it never
    enumerates a basket's subsets.
    """
    lines = exclude_gifts(get_current_lines(docs, [], ["goods_no", "is_gift"]))
    baskets, num_baskets = materialize_with_count(
        lines.filter(has_text("goods_no"))
        .groupBy("trade_no")
        .agg(collect_set("goods_no").alias("items"))
        .select("items")
    )
    num_baskets = max(num_baskets, 1)
    min_freq = max(min_baskets, -(-num_baskets // support_denominator))
    # Subtract 0.5 so that floating-point rounding of minSupport cannot shift the count threshold.
    model = FPGrowth(minSupport=min((min_freq - 0.5) / num_baskets, 1.0)).fit(baskets)
    itemsets = materialize(model.freqItemsets.filter(col("freq") >= min_freq))
    support = col("freq") / num_baskets
    item_supports = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("goods_no"), support.alias("own_support")
    )
    exploded_itemsets = itemsets.filter(size("items") > 1).withColumn(
        "goods_no", explode("items")
    )
    return (
        lookup_join(exploded_itemsets, item_supports, ["goods_no"], "inner")
        .groupBy("items", "freq")
        .agg(product("own_support").alias("expected"))
        .select(
            array_join(sort_array("items"), ",").alias("goods_set"),
            size("items").alias("set_size"),
            col("freq").alias("basket_count"),
            support.alias("support"),
            (support / col("expected")).alias("lift"),
        )
    )
