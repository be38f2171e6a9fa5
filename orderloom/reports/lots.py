"""Production lot reports: expiry exposure and first-expired, first-out (FEFO) allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    struct,
    when,
)

from orderloom.functions.measures import AMOUNT_TYPE, TOTAL_TYPE, is_finite, sum_amounts
from orderloom.functions.times import bucket_days
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import (
    READY_TO_SHIP,
    get_current_lines,
    shipping_warehouse,
)
from orderloom.operators.reshape import union_batches
from orderloom.operators.sequences import with_running_max, with_running_totals
from orderloom.operators.stock import latest_pull
from orderloom.scratch import materialize

_SKU_KEY = ["warehouse_name", "goods_no", "spec_name"]


def compute_expiry_exposure(
    lot_records: DataFrame, stock_records: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate lot quantity and cost by warehouse, category and days-to-expiry band."""
    prices = (
        latest_pull(stock_records)
        .withColumnRenamed("sku_name", "spec_name")
        .groupBy(*_SKU_KEY)
        .agg(F.max("cost_price").cast("double").alias("unit_cost"))
    )
    lots = lot_records.filter(is_finite("stock_qty") & (col("stock_qty") > 0))
    days_to_expiry = datediff("expiry_date", lit(as_of))
    expiry_band = when(days_to_expiry < 0, "expired").otherwise(
        bucket_days(days_to_expiry)
    )
    return (
        lookup_join(lots, prices, _SKU_KEY)
        .groupBy("warehouse_name", "category", expiry_band.alias("expiry_band"))
        .agg(
            count("*").alias("lot_count"),
            count_if(col("unit_cost").isNull()).alias("unpriced_lots"),
            F.sum("stock_qty").alias("stock_qty"),
            F.sum(col("stock_qty") * col("unit_cost")).alias("stock_cost"),
        )
    )


def allocate_by_expiry(
    docs: DataFrame, lot_records: DataFrame, as_of: date
) -> DataFrame:
    """Allocate unexpired lots to ready-to-ship lines, oldest order and earliest expiry first.

    Unmet demand is returned as rows with a null lot.

    Per warehouse and SKU, running totals map lines and lots to intervals of cumulative quantity.
    Each interval start opens an allocation segment, which belongs to the most recently started line
    and lot. The cost is therefore linear, and even a single SKU is distributed across many tasks.
    """
    sort_cols = ("trade_time", "trade_no", "line_pos", "expiry_date", "batch_no")
    demand = materialize(_get_demand_lines(docs))
    lines_and_lots = union_batches(
        [demand, _get_supply_lots(lot_records, demand, as_of)]
    )
    running_totals = with_running_totals(
        lines_and_lots,
        [*_SKU_KEY, "is_line"],
        [asc_nulls_last(n) for n in sort_cols],
        {"qty": col("qty")},
    )
    start = col("qty_before").cast(TOTAL_TYPE)
    end = (start + col("qty")).cast(TOTAL_TYPE)
    # Add an unbounded sentinel lot with null details after the last lot to absorb unmet demand.
    is_last_lot = ~col("is_line") & (end == col("qty_total"))
    starts = when(is_last_lot, array(start, end)).otherwise(array(start))
    events = running_totals.withColumn("end", end).withColumn("start", explode(starts))

    def build_interval(condition: Column, *detail_cols: str) -> Column:
        details = when(col("start") < col("end"), struct("end", *detail_cols))
        return when(condition, struct("start", details.alias("details")))

    intervals = events.select(
        *_SKU_KEY,
        "start",
        "is_line",
        build_interval(col("is_line"), "trade_no", "line_pos").alias("line"),
        build_interval(~col("is_line"), "batch_no", "expiry_date").alias("lot"),
    )
    segments = with_running_max(
        intervals, _SKU_KEY, ["start", "is_line"], ["line", "lot"]
    )
    quantity = least("line.details.end", "lot.details.end") - col("start")
    return segments.filter(col("line.details.end") > col("start")).select(
        "line.details.trade_no",
        "line.details.line_pos",
        "lot.details.batch_no",
        "lot.details.expiry_date",
        quantity.cast(AMOUNT_TYPE).alias("quantity"),
    )


def _get_demand_lines(docs: DataFrame) -> DataFrame:
    fields = ["inventory_warehouse_name", "goods_no", "spec_name", "sell_count"]
    is_ready_to_ship = col("trade_status") == READY_TO_SHIP
    lines = get_current_lines(
        docs, ["warehouse_name", "trade_time"], fields, where=is_ready_to_ship
    )
    return (
        lines.filter("sell_count > 0")
        .withColumns({"warehouse_name": shipping_warehouse(), "is_line": lit(True)})
        .selectExpr(
            *_SKU_KEY,
            "is_line",
            "trade_time",
            "trade_no",
            "line_pos",
            "sell_count AS qty",
        )
    )


def _get_supply_lots(
    lot_records: DataFrame, demand: DataFrame, as_of: date
) -> DataFrame:
    """Return unexpired lots for the SKUs in ``demand``.

    Each record's quantity is capped at its SKU's total demand so that sums cannot overflow.
    """
    demand_totals = demand.groupBy(*_SKU_KEY).agg(sum_amounts("qty").alias("wanted"))
    is_available = is_finite("available_qty") & (col("available_qty") > 0)
    lots = lot_records.filter(is_available & (col("expiry_date") >= lit(as_of)))
    quantity = least(col("available_qty").try_cast(TOTAL_TYPE), "wanted")
    return (
        lookup_join(lots, demand_totals, _SKU_KEY, "inner")
        .filter(quantity > 0)
        .groupBy(*_SKU_KEY, "expiry_date", "batch_no")
        .agg(sum_amounts(quantity).alias("qty"))
        .withColumn("is_line", lit(False))
    )
