"""Cross-source reconciliation and referential integrity checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from orderloom.functions.conversion import AMOUNT, parse_column
from orderloom.functions.measures import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    amounts_differ,
    or_zero,
    sum_amounts,
    sum_or_zero,
)
from orderloom.functions.text import is_missing, null_if_missing
from orderloom.operators.dedupe import keep_last_per_key
from orderloom.operators.orders import (
    get_current_lines,
    get_current_orders,
    is_deleted,
    select_line_fields,
    get_latest_documents,
)
from orderloom.operators.reshape import flatten_lines, union_batches
from orderloom.operators.stock import active_warehouse_codes, latest_pull
from orderloom.sources.paging import scan_feed
from orderloom.sources.responses import STOCK_FEED


def find_missing_master_values(
    docs: DataFrame, channels: DataFrame, warehouses: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Find shops, warehouses and statuses in current orders that are missing from master data."""
    master_tables = {
        "shop_id": channels,
        "warehouse_code": active_warehouse_codes(warehouses),
        "trade_status": statuses,
    }

    def build_name_value_cols(name: str) -> list[Column]:
        value = nullif(col(name).cast("string"), lit(""))
        return [lit(name).alias("field_name"), value.alias("field_value")]

    join_keys = ["field_name", "field_value"]
    referenced_values = (
        get_current_orders(docs, "trade_time", *master_tables)
        .select(
            "trade_time",
            inline(
                array(*(struct(*build_name_value_cols(name)) for name in master_tables))
            ),
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("order_count"),
            F.min("trade_time").alias("first_order_time"),
            F.max("trade_time").alias("last_order_time"),
        )
    )
    master_values = union_batches(
        df.select(*build_name_value_cols(name)) for name, df in master_tables.items()
    )
    return referenced_values.join(master_values, join_keys, "left_anti")


def reconcile_profit(docs: DataFrame) -> DataFrame:
    """Compare each order's summed line profit with the ERP's order-level profit."""
    lines = get_current_lines(
        docs, ["gross_profit"], ["net", "cost"], keep_lineless=True
    )
    profit = col("net") - col("cost")
    orders = lines.groupBy("trade_no").agg(
        count("line_pos").alias("line_count"),
        (count("line_pos") - count(profit)).alias("unknown_lines"),
        sum_amounts(profit).alias("line_profit"),
        # Order-level profit is repeated on every line and must not be summed.
        F.max("gross_profit").alias("api_gross_profit"),
    )
    difference = (col("line_profit") - col("api_gross_profit")).cast(TOTAL_TYPE)
    match_status = (
        when(difference.isNull() | (col("unknown_lines") > 0), "incomplete")
        .when(amounts_differ("line_profit", "api_gross_profit"), "mismatch")
        .otherwise("match")
    )
    return orders.withColumns({"difference": difference, "verdict": match_status})


def reconcile_ledger(ledger_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare each order's latest ledger export with its latest document."""
    ledger_totals = (
        ledger_rows.filter(~is_missing("trade_no"))
        .groupBy("trade_no", "run_id")
        .agg(
            count("*").alias("ledger_lines"),
            sum_or_zero(parse_column("sales_amount", AMOUNT)).alias("ledger_amount"),
        )
    )
    latest_docs = get_latest_documents(
        docs, is_deleted().alias("deleted"), select_line_fields("sell_total")
    )
    doc_totals = (
        flatten_lines(latest_docs, keep_lineless=True)
        .groupBy("trade_no", "deleted")
        .agg(
            count("line_pos").alias("doc_lines"),
            sum_or_zero("sell_total").alias("doc_amount"),
        )
    )
    match_status = (
        when(col("deleted").isNull(), "unknown")
        .when(col("deleted"), "deleted")
        .when(col("ledger_lines") != col("doc_lines"), "lines_differ")
        .when(amounts_differ("ledger_amount", "doc_amount"), "amount_differs")
        .otherwise("match")
    )
    latest_exports = keep_last_per_key(ledger_totals, ["trade_no"], ["run_id"])
    joined = latest_exports.join(doc_totals, "trade_no", "left")
    return joined.withColumn("verdict", match_status).drop("deleted")


def reconcile_total_stock(
    stock_pages: DataFrame, stock_records: DataFrame
) -> DataFrame:
    """Compare the ERP's reported total per SKU with the sum over warehouses in the latest pull."""
    sku_keys = ("goods_no", "sku_name")
    feed = STOCK_FEED.with_fields([*sku_keys, "current_quantity"])
    reported_stock = scan_feed(stock_pages.filter("feed = 'total'"), feed).select(
        *sku_keys, or_zero(parse_column("current_quantity", AMOUNT)).alias("feed_qty")
    )
    warehouse_stock = latest_pull(stock_records).select(
        *sku_keys, "warehouse_name", or_zero("current_quantity").alias("warehouse_qty")
    )
    return (
        union_batches([reported_stock, warehouse_stock])
        .groupBy(*(null_if_missing(name).alias(name) for name in sku_keys))
        .agg(
            sum_amounts("feed_qty").alias("feed_qty"),
            sum_amounts("warehouse_qty").alias("warehouse_qty"),
            count_distinct("warehouse_name").alias("warehouse_count"),
        )
        .withColumn("difference", _quantity_difference("feed_qty", "warehouse_qty"))
    )


def reconcile_lots(lot_records: DataFrame, stock_records: DataFrame) -> DataFrame:
    """Find SKUs whose lot quantities do not sum to the warehouse stock in the latest pull."""
    group_cols = ("warehouse_name", "goods_no", "spec_name")
    lot_qty = or_zero(col("stock_qty").try_cast(AMOUNT_TYPE))
    lots = lot_records.select(*group_cols, lot_qty.alias("lot_qty"))
    stock = latest_pull(stock_records).withColumnRenamed("sku_name", "spec_name")
    return (
        union_batches(
            [
                lots,
                stock.select(
                    *group_cols, or_zero("current_quantity").alias("stock_qty")
                ),
            ]
        )
        .groupBy(*group_cols)
        .agg(
            sum_amounts("lot_qty").alias("lot_qty"),
            sum_amounts("stock_qty").alias("stock_qty"),
        )
        .withColumn("difference", _quantity_difference("lot_qty", "stock_qty"))
        .filter("difference != 0")
    )


def _quantity_difference(left_col: str, right_col: str) -> Column:
    return (or_zero(left_col) - or_zero(right_col)).cast(TOTAL_TYPE)
