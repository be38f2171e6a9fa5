"""Sales, profit and payment reports for current orders, by channel, brand, date and city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    inline,
    lit,
    row_number,
    to_date,
    unix_date,
    when,
)

from orderloom.functions.measures import (
    TOTAL_TYPE,
    amounts_differ,
    or_zero,
    safe_divide,
    sum_amounts,
    sum_or_zero,
)
from orderloom.functions.text import has_text
from orderloom.functions.times import start_of_month
from orderloom.operators.dedupe import keep_last_per_key
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import (
    get_current_lines,
    get_current_orders,
    is_gift,
    is_refunded,
)
from orderloom.operators.ranges import TimeRange
from orderloom.operators.reshape import is_first_order_row


def summarize_sales(sales_detail: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate the published sales detail table by ``group_cols``.

    Returns ordered and shipped quantities, and amounts before and after discounts. Margin is a
    ratio of sums over the lines with a known profit, not an average of per-line margins.
    """
    net = col("share_favourable_after_fee")
    profit = col("gross_profit_amount")
    return sales_detail.groupBy(*group_cols).agg(
        sum_amounts("sales_qty").alias("ordered_qty"),
        sum_amounts("actual_send_count").alias("shipped_qty"),
        sum_amounts("sales_amount").alias("sales_amount"),
        sum_amounts(net).alias("net_amount"),
        sum_amounts(profit).alias("profit"),
        safe_divide(
            sum_amounts(profit), sum_amounts(when(profit.isNotNull(), net))
        ).alias("margin"),
    )


def valid_sales(docs: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the lines of orders whose status is marked as a valid sale in ``statuses``."""
    header_fields = ["trade_status", "trade_time", "shop_name"]
    lines = get_current_lines(docs, header_fields, ["goods_no", "sell_count", "net"])
    return lines.join(statuses.filter("is_valid"), "trade_status", "left_semi").select(
        "trade_no",
        "line_pos",
        "trade_status",
        col("trade_time").alias("order_time"),
        "shop_name",
        "goods_no",
        col("sell_count").alias("sales_qty"),
        col("net").alias("net_amount"),
    )


def sales_without_gifts(docs: DataFrame) -> DataFrame:
    """Aggregate sales and margin per brand excluding gifts, with gift cost shown separately."""
    lines = get_current_lines(
        docs, [], ["brand_name", "is_gift", "sell_count", "net", "cost"]
    )

    def sum_non_gift(amount: Column) -> Column:
        return sum_amounts(when(~is_gift(), amount))

    return lines.groupBy("brand_name").agg(
        count_if(is_gift()).alias("gift_lines"),
        sum_amounts(when(is_gift(), col("cost"))).alias("gift_cost"),
        count_if(~is_gift()).alias("line_count"),
        sum_non_gift(col("sell_count")).alias("sales_qty"),
        sum_non_gift(col("net")).alias("net_amount"),
        sum_non_gift(_profit()).alias("profit"),
        safe_divide(
            sum_non_gift(_profit()), sum_non_gift(_net_with_known_cost())
        ).alias("margin"),
    )


def refund_adjusted_sales(docs: DataFrame) -> DataFrame:
    """Compute monthly sales per channel, deducting refunds in the original order month."""
    lines = get_current_lines(
        docs, ["trade_time", "shop_name"], ["refund_status", "net"]
    )
    net = col("net")
    return (
        lines.groupBy(start_of_month("trade_time").alias("order_month"), "shop_name")
        .agg(
            count("*").alias("line_count"),
            sum_or_zero(net).alias("net_amount"),
            count_if(is_refunded()).alias("refunded_lines"),
            sum_or_zero(when(is_refunded(), net)).alias("refunded_amount"),
            sum_or_zero(when(~is_refunded(), net)).alias("adjusted_amount"),
        )
        .withColumn("refund_rate", safe_divide("refunded_amount", "net_amount"))
    )


def profit_by_channel_brand(docs: DataFrame) -> DataFrame:
    """Aggregate quantity, sales, profit and margin by channel and brand, with all subtotals.

    Margin is a ratio of sums over the lines whose profit is known. An order belongs to one shop,
    so counting it once per brand and once overall, while its lines are still co-located, makes the
    order counts additive. The cube then runs on the small shop-by-brand aggregate.
    """
    line_fields = ["brand_name", "sell_count", "sell_total", "net", "cost"]
    measures = {
        "sales_qty": col("sell_count"),
        "sales_amount": col("sell_total"),
        "net_amount": col("net"),
        "profit": _profit(),
        "costed_net": _net_with_known_cost(),
    }
    dimensions = ("shop_name", "brand_name")
    order_brand_window = Window.partitionBy("trade_no", "brand_name").orderBy(
        "line_pos"
    )
    shop_brand_totals = (
        get_current_lines(docs, ["shop_name"], line_fields)
        .withColumn("opens_brand", row_number().over(order_brand_window) == 1)
        .groupBy(*dimensions)
        .agg(
            count_if("opens_brand").alias("orders_with_brand"),
            count_if(is_first_order_row()).alias("orders"),
            count("*").alias("line_count"),
            count_if(_profit() < 0).alias("loss_lines"),
            *(sum_amounts(measure).alias(name) for name, measure in measures.items()),
        )
    )
    is_brand_level = grouping("brand_name") == 0
    order_count = when(is_brand_level, F.sum("orders_with_brand")).otherwise(
        F.sum("orders")
    )
    subtotals = shop_brand_totals.cube(*dimensions).agg(
        lit(["shop_brand", "shop", "brand", "total"])[grouping_id()].alias("level"),
        order_count.alias("order_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("loss_lines").alias("loss_lines"),
        *(sum_amounts(name).alias(name) for name in measures),
    )
    count_cols = ("order_count", "line_count", "loss_lines")
    margin = safe_divide("profit", "costed_net").alias("margin")
    return subtotals.select("level", *dimensions, *count_cols, *measures, margin).drop(
        "costed_net"
    )


def daily_channel_sales(docs: DataFrame) -> DataFrame:
    """Aggregate daily net sales per channel, with rolling 7-day and month-to-date totals."""
    lines = get_current_lines(
        docs, ["shop_name", "trade_time"], ["net"], keep_lineless=True
    )
    daily_sales = (
        lines.filter("trade_time IS NOT NULL")
        .groupBy("shop_name", to_date("trade_time").alias("order_date"))
        .agg(
            count_if(is_first_order_row()).alias("order_count"),
            sum_or_zero("net").alias("net_amount"),
        )
    )
    epoch_day = unix_date("order_date")
    shop_window = Window.partitionBy("shop_name").orderBy(epoch_day)
    windows = {
        "net_7d": shop_window.rangeBetween(-6, 0),
        "net_month_to_date": Window.partitionBy(
            "shop_name", start_of_month("order_date")
        ).orderBy(epoch_day),
        "net_week_before": shop_window.rangeBetween(-7, -7),
    }
    return daily_sales.withColumns(
        {
            name: or_zero(F.sum("net_amount").over(window)).cast(TOTAL_TYPE)
            for name, window in windows.items()
        }
    )


def category_city_sales(docs: DataFrame, channels: DataFrame, as_of: date) -> DataFrame:
    """Aggregate month-to-date orders and payments by channel category and city.

    ``channels`` is deduplicated by shop, keeping the category of the latest record.
    """
    is_month_to_date = TimeRange.month_to_date(as_of).contains("trade_time")
    header_fields = ("shop_id", "city", "pay_time", "customer_code", "payment")
    orders = get_current_orders(docs, *header_fields, where=is_month_to_date)
    sort_cols = ["gmt_modified", "channel_category"]
    categories = keep_last_per_key(
        channels.select("shop_id", *sort_cols), ["shop_id"], sort_cols
    )
    customer_code = when(has_text("customer_code"), col("customer_code"))
    return (
        lookup_join(orders, categories.drop("gmt_modified"), ["shop_id"])
        .groupBy("channel_category", "city")
        .agg(
            count("*").alias("order_count"),
            count("pay_time").alias("paid_orders"),
            count_distinct(customer_code).alias("customer_count"),
            sum_amounts("payment").alias("paid_amount"),
        )
    )


def payment_method_mix(docs: DataFrame) -> DataFrame:
    """Sum payments per channel and method, and count orders whose payments do not reconcile."""
    orders = get_current_orders(docs, "shop_name", "payment", "trade_order_pay_list")
    order_payments = (
        orders.select(
            "trade_no", "shop_name", "payment", inline("trade_order_pay_list")
        )
        .groupBy("trade_no", "shop_name", "payment", "pay_type")
        .agg(count("*").alias("payments"), sum_or_zero("pay_amount").alias("amount"))
        .withColumn("paid", F.sum("amount").over(Window.partitionBy("trade_no")))
    )
    payment_mix = order_payments.groupBy("shop_name", "pay_type").agg(
        F.sum("payments").alias("payment_count"),
        count("*").alias("order_count"),
        sum_amounts("amount").alias("amount"),
        count_if(amounts_differ("paid", or_zero("payment"))).alias("unbalanced_orders"),
    )
    shop_share = safe_divide(
        "amount", F.sum("amount").over(Window.partitionBy("shop_name"))
    )
    *leading_cols, last_col = payment_mix.columns
    return payment_mix.select(*leading_cols, shop_share.alias("shop_share"), last_col)


def _profit() -> Column:
    return col("net") - col("cost")


def _net_with_known_cost() -> Column:
    return when(col("cost").isNotNull(), col("net"))
