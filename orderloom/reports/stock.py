"""Stock reports: snapshot diffs, days of cover, ageing, valuation and profit at stock cost."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    when,
)

from orderloom.functions.conversion import DATE, parse_column
from orderloom.functions.measures import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    change_type,
    amounts_differ,
    gross_profit,
    or_zero,
    safe_divide,
    divide_rounded,
    sum_amounts,
    sum_or_zero,
)
from orderloom.functions.text import has_text
from orderloom.functions.times import bucket_days
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import get_current_lines, shipping_warehouse
from orderloom.operators.ranges import TimeRange
from orderloom.operators.reshape import union_batches
from orderloom.operators.stock import latest_pull

_INBOUND_COLUMNS = ("purchasing_quantity", "allocate_quantity", "sales_return_quantity")


def diff_snapshots(stock_records: DataFrame) -> DataFrame:
    """Return the stock added, removed or changed between consecutive snapshots.

    Each record is the new side of its own snapshot's diff and the old side of the next, so a
    single aggregation compares them without a self-join.
    """
    key_cols = ("warehouse_name", "goods_no", "sku_name")
    snapshot_dates = stock_records.agg(
        sort_array(collect_set("pulled_on")).alias("dates")
    )
    comparisons = snapshot_dates.select(
        "dates", posexplode("dates").alias("place", "compared_on")
    )
    date_pair = array(get("dates", col("place") - 1), "compared_on")
    comparison_sides = comparisons.filter("place > 0").select(
        "compared_on", posexplode(date_pair).alias("side", "pulled_on")
    )
    agg_exprs = {
        f"{prefix}_{name}": sum_amounts(when(col("side") == side, or_zero(column)))
        for name, column in (("qty", "current_quantity"), ("value", "cost_value"))
        for side, prefix in enumerate(("old", "new"))
    }
    return (
        # Safe to broadcast: at most two rows per snapshot date.
        stock_records.join(broadcast(comparison_sides), "pulled_on")
        .groupBy(col("compared_on").alias("pulled_on"), *key_cols)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .filter(
            "old_qty IS DISTINCT FROM new_qty OR old_value IS DISTINCT FROM new_value"
        )
        .select(
            "pulled_on",
            *key_cols,
            change_type("old_qty", "new_qty").alias("change_type"),
            *agg_exprs,
        )
    )


def compute_days_of_cover(
    stock_records: DataFrame, docs: DataFrame, as_of: date
) -> DataFrame:
    """Compute days of cover and reorder quantity per warehouse and item from trailing 31-day sales."""
    period = TimeRange.rolling_days(as_of)
    line_fields = ["inventory_warehouse_name", "goods_no", "sell_count"]
    sales = (
        get_current_lines(
            docs, ["warehouse_name"], line_fields, where=period.contains("trade_time")
        )
        .filter("sell_count > 0")
        .select(shipping_warehouse().alias("warehouse_name"), "goods_no", "sell_count")
    )
    stock = latest_pull(stock_records).select(
        "warehouse_name",
        "goods_no",
        "can_use_quantity",
        sum(map(or_zero, _INBOUND_COLUMNS)).alias("inbound"),
    )
    period_days = (period.end - period.start).days
    shortfall = col("sold_qty") - col("available_qty") - col("inbound_qty")
    return (
        union_batches([sales, stock])
        .filter(has_text("warehouse_name") & has_text("goods_no"))
        .groupBy("warehouse_name", "goods_no")
        .agg(
            sum_or_zero("sell_count").alias("sold_qty"),
            sum_or_zero("can_use_quantity").alias("available_qty"),
            sum_or_zero("inbound").alias("inbound_qty"),
        )
        .withColumn(
            "cover_days", safe_divide(col("available_qty") * period_days, "sold_qty")
        )
        .withColumn("reorder_qty", greatest(shortfall, lit(0)).cast(TOTAL_TYPE))
    )


def compute_stock_ageing(stock_records: DataFrame) -> DataFrame:
    """Bucket stock on hand by days since last receipt, with the value of stock unsold for 90 days."""
    age_days = datediff("pulled_on", parse_column("last_stock_in_time", DATE))
    return (
        latest_pull(stock_records)
        .filter("current_quantity > 0")
        .withColumn("age", age_days)
        .groupBy(
            "warehouse_name", "brand_name", bucket_days(col("age")).alias("age_band")
        )
        .agg(
            count("*").alias("record_count"),
            sum_amounts("current_quantity").alias("stock_qty"),
            sum_or_zero("cost_value").alias("stock_value"),
            sum_or_zero(when(col("field5") == 0, col("cost_value"))).alias(
                "idle_value"
            ),
        )
    )


def compute_stock_valuation(stock_records: DataFrame) -> DataFrame:
    """Reconcile stated stock value with quantity times cost price, per warehouse and snapshot."""
    computed_value = F.round(col("current_quantity") * col("cost_price"), 2)
    return (
        stock_records.withColumn("computed", computed_value)
        .groupBy("pulled_on", "warehouse_name")
        .agg(
            count("*").alias("record_count"),
            count_if(col("computed").isNull()).alias("unvalued_records"),
            sum_amounts("cost_value").alias("stated_value"),
            F.sum("computed").cast("decimal(38,2)").alias("computed_value"),
            count_if(amounts_differ("cost_value", "computed")).alias(
                "mismatched_records"
            ),
            count_if(col("current_quantity") < 0).alias("negative_records"),
        )
    )


def compute_profit_at_stock_cost(
    docs: DataFrame, stock_records: DataFrame
) -> DataFrame:
    """Compute each line's booked profit and its profit at the weighted average stock cost.

    This is an as-of join on the order date. Each SKU's cost history, at most one entry per day, is
    collected into an array, so a line joins to one row and selects the applicable entry from it.
    """
    sku_cols = ["goods_no", "spec_name"]
    quantity = col("current_quantity")
    unit_cost = divide_rounded(F.sum(col("cost_price") * quantity), F.sum(quantity))
    cost_histories = (
        stock_records.withColumnRenamed("sku_name", "spec_name")
        .filter(col("cost_price").isNotNull() & (quantity > 0))
        .groupBy(*sku_cols, col("pulled_on").alias("cost_date"))
        .agg(unit_cost.alias("unit_cost"))
        .groupBy(*sku_cols)
        .agg(collect_list(struct("cost_date", "unit_cost")).alias("history"))
    )
    ordered_on = to_date("trade_time").alias("ordered_on")
    lines = get_current_lines(
        docs, [ordered_on], [*sku_cols, "sell_count", "cost", "net"]
    )
    as_of_cost = array_max(
        F.filter("history", lambda entry: entry.cost_date <= col("ordered_on"))
    )
    restated_profit = col("net") - col("known.unit_cost") * col("sell_count")
    return (
        lookup_join(lines, cost_histories, sku_cols)
        .withColumn("known", as_of_cost)
        .select(
            "trade_no",
            "line_pos",
            "known.*",
            gross_profit(col("net"), "cost").alias("booked_profit"),
            restated_profit.try_cast(AMOUNT_TYPE).alias("restated_profit"),
        )
    )
