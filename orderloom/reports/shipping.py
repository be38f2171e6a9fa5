"""Shipping reports: fill rates, shipping times, SLA breaches and postage allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    row_number,
    when,
)

from orderloom.functions.measures import (
    or_zero,
    safe_divide,
    sum_amounts,
    sum_or_zero,
    divide_truncated,
)
from orderloom.functions.text import is_blank
from orderloom.functions.times import hours_between, timestamp_ntz_literal
from orderloom.operators.orders import (
    get_current_lines,
    get_current_orders,
    is_cancelled,
    select_line_fields,
    shipping_warehouse,
)
from orderloom.operators.ranges import DAY
from orderloom.operators.reshape import LINES


def shipped_versus_ordered(docs: DataFrame) -> DataFrame:
    """Compare ordered with shipped quantities per shipping warehouse and item.

    Shortfalls are computed per line, so over-shipping one line does not offset another's shortfall.
    """
    line_fields = [
        "inventory_warehouse_name",
        "goods_no",
        "sell_count",
        "actual_send_count",
    ]
    shortfall = col("sell_count") - or_zero("actual_send_count")
    return (
        get_current_lines(docs, ["warehouse_name"], line_fields)
        .filter("sell_count > 0")
        .groupBy(shipping_warehouse().alias("display_warehouse_name"), "goods_no")
        .agg(
            sum_amounts("sell_count").alias("ordered_qty"),
            sum_or_zero("actual_send_count").alias("shipped_qty"),
            count_if(shortfall > 0).alias("short_lines"),
            sum_or_zero(when(shortfall > 0, shortfall)).alias("short_qty"),
        )
        .withColumn("fill_rate", 1 - safe_divide("short_qty", "ordered_qty"))
    )


def compute_line_ship_times(docs: DataFrame) -> DataFrame:
    """Compute each line's first and last package shipping time, falling back to the order header.

    An order's lines and packages are concatenated into one array and matched by a window within
    the order, which avoids a join and any row fan-out.
    """
    orders = get_current_orders(
        docs,
        "consign_time",
        "package_detail",
        select_line_fields("sub_trade_id", "goods_no"),
    )
    lines_and_packages = expr(f"""flatten(array_compact(array(
            transform({LINES}, (line, line_pos) -> struct(
                line.sub_trade_id AS sub_trade_id, line_pos AS line_pos, line.goods_no AS goods_no,
                CAST(NULL AS timestamp_ntz) AS sent)),
            transform(package_detail, package -> struct(
                package.sub_trade_id AS sub_trade_id, int(NULL) AS line_pos,
                string(NULL) AS goods_no, package.consign_time AS sent)))))""")
    is_package = col("line_pos").isNull()
    sub_trade_window = Window.partitionBy("trade_no", "sub_trade_id")
    return (
        orders.select("trade_no", "consign_time", inline(lines_and_packages))
        .filter(~(is_package & is_blank("sub_trade_id")))
        .select(
            "trade_no",
            "line_pos",
            "sub_trade_id",
            "goods_no",
            count_if(is_package).over(sub_trade_window).alias("package_count"),
            coalesce(F.min("sent").over(sub_trade_window), "consign_time").alias(
                "first_consign_time"
            ),
            coalesce(F.max("sent").over(sub_trade_window), "consign_time").alias(
                "final_consign_time"
            ),
        )
        .filter(~is_package)
    )


def summarize_sla_breaches(docs: DataFrame, as_of: date) -> DataFrame:
    """Summarize late and unshipped orders due by the end of ``as_of``, by warehouse and carrier."""
    is_due = (
        col("last_ship_time") < timestamp_ntz_literal(as_of + DAY)
    ) & ~is_cancelled()
    group_cols = ("warehouse_name", "logistic_name")
    orders = get_current_orders(
        docs, *group_cols, "trade_status", "consign_time", "last_ship_time"
    )
    delay_hours = hours_between("last_ship_time", "consign_time")
    late_count = count_if(delay_hours > 0)
    unshipped_count = count_if(col("consign_time").isNull())
    return (
        orders.filter(is_due)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("due_orders"),
            late_count.alias("late_orders"),
            unshipped_count.alias("unshipped_orders"),
            safe_divide(late_count + unshipped_count, count("*")).alias("breach_rate"),
            avg(when(delay_hours > 0, delay_hours)).alias("mean_hours_late"),
        )
    )


def allocate_postage(docs: DataFrame) -> DataFrame:
    """Allocate each order's postage across its lines pro rata by net amount, exact to the cent.

    Uses the largest remainder method: shares are rounded down, and the remaining cents go to the
    lines with the largest remainders. If no line has a positive amount, all are weighted equally.
    The calculation uses integer arithmetic within each order, whose lines are already co-located.
    """
    order_window = Window.partitionBy("trade_no")
    scaled_net = (greatest("net", lit(0)) * 10_000).cast("decimal(18,0)")
    weighted_lines = (
        get_current_lines(docs, ["post_fee"], ["net"])
        .filter("post_fee IS NOT NULL")
        .withColumn(
            "weight",
            when(F.max(scaled_net).over(order_window) > 0, scaled_net).otherwise(1),
        )
    )
    postage_cents = (F.abs("post_fee") * 100).cast("decimal(17,0)")
    numerator = postage_cents * col("weight")
    total_weight = F.sum("weight").over(order_window)
    shares = weighted_lines.withColumns(
        {
            "base": divide_truncated(numerator, total_weight),
            "rest": numerator % total_weight,
        }
    )
    remaining_cents = postage_cents - F.sum("base").over(order_window)
    gets_extra_cent = (
        row_number().over(order_window.orderBy(desc("rest"), "line_pos"))
        <= remaining_cents
    )
    abs_share = (col("base") + gets_extra_cent.cast("int")).cast("decimal(18,0)") / 100
    share = (
        when(col("post_fee") < 0, -abs_share).otherwise(abs_share).cast("decimal(18,2)")
    )
    return shares.select("trade_no", "line_pos", share.alias("postage_share"))
