"""Report entry points that read from a directory of landed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import AS_OF
from orderloom.reports import (
    bundles,
    customers,
    goods,
    lots,
    orders,
    sales,
    shipping,
    sketches,
    stock,
)
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import publish
from orderloom.sources.tables import read_table, read_tables


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines whose status counts as a sale."""
    return sales.valid_sales(
        *read_tables(spark, data_dir, "order_docs", "trade_statuses")
    )


def sales_without_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and margin per brand excluding gifts, with gift cost shown separately."""
    return sales.sales_without_gifts(read_table(spark, data_dir, "order_docs"))


def refund_adjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per channel with refunds deducted."""
    return sales.refund_adjusted_sales(read_table(spark, data_dir, "order_docs"))


def profit_by_channel_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, profit and margin by channel and brand, with all subtotals."""
    return sales.profit_by_channel_brand(read_table(spark, data_dir, "order_docs"))


def daily_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's daily net sales with weekly and month-to-date totals."""
    return sales.daily_channel_sales(read_table(spark, data_dir, "order_docs"))


def category_city_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report month-to-date orders and payments by channel category and city."""
    docs, channels = read_tables(spark, data_dir, "order_docs", "channels")
    return sales.category_city_sales(docs, channels, as_of)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amounts and unreconciled order counts per channel and payment method."""
    return sales.payment_method_mix(read_table(spark, data_dir, "order_docs"))


def top_goods_per_channel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List each channel's ten best-selling goods of the last 31 days."""
    return goods.top_goods_per_channel(read_table(spark, data_dir, "order_docs"), as_of)


def goods_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank goods by net sales and assign ABC classes."""
    return goods.assign_abc_classes(read_table(spark, data_dir, "order_docs"))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines priced far from their SKU's median, which are likely typos."""
    return goods.unit_price_outliers(read_table(spark, data_dir, "order_docs"))


def frequent_goods_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of goods ordered together, as candidates for bundles."""
    return goods.frequent_goods_sets(read_table(spark, data_dir, "order_docs"))


def bundle_component_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sold bundles into their components to compute demand per item."""
    docs, components = read_tables(spark, data_dir, "order_docs", "bundle_components")
    return bundles.compute_component_demand(docs, components)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each order's versions into status validity periods."""
    return orders.build_status_history(read_table(spark, data_dir, "order_docs"))


def order_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the goods added, removed or changed between the versions of each order."""
    return orders.detect_line_changes(read_table(spark, data_dir, "order_docs"))


def refund_lines(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the lines with a refund claim, overwriting the previous table."""
    refunds = orders.refund_lines(read_table(spark, data_dir, "order_docs"))
    return publish(database or Database.scratch(spark), "refund_lines", refunds)


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders linked by splits and merges."""
    return orders.group_linked_orders(read_table(spark, data_dir, "order_docs"))


def shipped_versus_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered with shipped quantities per warehouse and item."""
    return shipping.shipped_versus_ordered(read_table(spark, data_dir, "order_docs"))


def line_ship_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order line's shipping times from the order's packages."""
    return shipping.compute_line_ship_times(read_table(spark, data_dir, "order_docs"))


def shipping_promise_breaches(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report shipping SLA breaches per warehouse and carrier."""
    return shipping.summarize_sla_breaches(
        read_table(spark, data_dir, "order_docs"), as_of
    )


def allocate_postage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's postage across its lines, exact to the cent."""
    return shipping.allocate_postage(read_table(spark, data_dir, "order_docs"))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track customer cohorts by month of first order."""
    return customers.build_monthly_cohorts(read_table(spark, data_dir, "order_docs"))


def stock_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each stock snapshot against the previous one."""
    return stock.diff_snapshots(read_table(spark, data_dir, "stock_records"))


def stock_cover_days(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute days of cover and reorder quantity per warehouse and item."""
    stock_records, docs = read_tables(spark, data_dir, "stock_records", "order_docs")
    return stock.compute_days_of_cover(stock_records, docs, as_of)


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket stock on hand by days since its last receipt."""
    return stock.compute_stock_ageing(read_table(spark, data_dir, "stock_records"))


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock value per warehouse and snapshot, and reconcile it with the stated value."""
    return stock.compute_stock_valuation(read_table(spark, data_dir, "stock_records"))


def profit_at_stock_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate line profit using the latest stock cost as of the order date."""
    return stock.compute_profit_at_stock_cost(
        *read_tables(spark, data_dir, "order_docs", "stock_records")
    )


def lot_expiry_exposure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the quantity and cost of expired and near-expiry stock."""
    lot_records, stock_records = read_tables(
        spark, data_dir, "lot_records", "stock_records"
    )
    return lots.compute_expiry_exposure(lot_records, stock_records, as_of)


def allocate_lots_by_expiry(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Allocate lots to lines awaiting shipment, earliest expiry first (FEFO)."""
    docs, lot_records = read_tables(spark, data_dir, "order_docs", "lot_records")
    return lots.allocate_by_expiry(docs, lot_records, as_of)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish HyperLogLog sketches per shop and day, and estimate distinct customers from them."""
    daily_sketches = sketches.build_daily_customer_sketches(
        read_table(spark, data_dir, "order_docs")
    )
    stored_sketches = publish(
        database or Database.scratch(spark), "daily_customer_sketches", daily_sketches
    )
    return sketches.estimate_distinct_customers(stored_sketches)


def approx_shipping_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time from payment to shipping per warehouse."""
    return sketches.estimate_shipping_quantiles(
        read_table(spark, data_dir, "order_docs")
    )


def approx_heavy_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent goods (heavy hitters) in the landed order lines."""
    return sketches.find_heavy_hitter_goods(read_table(spark, data_dir, "order_docs"))
