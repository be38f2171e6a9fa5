"""Predefined audit queries that run on a directory of landing tables."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.audits import feeds, loads, reconciliation, windows
from orderloom.defaults import AS_OF
from orderloom.functions.conversion import AMOUNT, TIME
from orderloom.operators.ranges import TimeRange
from orderloom.sinks.runs import JobRun
from orderloom.sources.exports import EXPORT_ROW_CAP
from orderloom.sources.responses import ORDER_FEED, STOCK_FEED
from orderloom.sources.tables import read_table, read_tables


def order_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each cursor chain of the order feed and report its end state."""
    audit = feeds.fetch_audit(read_table(spark, data_dir, "order_pages"), ORDER_FEED)
    return audit.withColumnRenamed("records_read", "orders_read").drop(
        "unused_responses"
    )


def stock_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fetch of the stock feeds for gaps, retries and pages past the last page."""
    audit = feeds.fetch_audit(read_table(spark, data_dir, "stock_pages"), STOCK_FEED)
    return audit.drop("end_state")


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses from both feeds and report their rejection reasons."""
    feeds_by_table = {"order_pages": ORDER_FEED, "stock_pages": STOCK_FEED}
    sources = {
        name: (read_table(spark, data_dir, name), feed)
        for name, feed in feeds_by_table.items()
    }
    return feeds.quarantine_rejected_responses(
        sources, JobRun.scratch(spark, "rejected_responses")
    )


def order_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and JSON types of every field in the order feed."""
    return feeds.profile_order_fields(read_table(spark, data_dir, "order_pages"))


def split_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sync run's range into windows of at most seven days and count their orders."""
    runs, docs = read_tables(spark, data_dir, "sync_runs", "order_docs")
    return windows.count_orders_per_fetch_window(
        runs, docs, JobRun.scratch(spark, "split_time_range")
    )


def sync_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders not covered by any run of an export job, to identify ranges to backfill."""
    return windows.find_uncovered_orders(
        *read_tables(spark, data_dir, "sync_runs", "order_docs")
    )


def split_oversized_windows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, exports: int = 50
) -> DataFrame:
    """Plan export windows for the last 31 days, each with under ``1 / exports`` of the rows."""
    period = TimeRange.rolling_days(as_of)
    docs = read_table(spark, data_dir, "order_docs")
    rows_per_export = math.ceil(
        docs.filter(period.contains("trade_time")).count() / exports
    )
    row_cap = max(1, min(EXPORT_ROW_CAP, rows_per_export))
    return windows.split_oversized_windows(docs, "trade_time", period, row_cap)


def sales_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of the sales load per landing date and warehouse."""
    return loads.sales_load_counts(read_table(spark, data_dir, "order_docs"))


def replace_by_keys_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, replaced and unchanged rows per ledger run when replacing by order key."""
    return loads.simulate_replace_by_key(read_table(spark, data_dir, "ledger_rows"))


def upsert_stale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger lines that an upsert would retain after they were removed from their order."""
    return loads.find_stale_upserted_lines(read_table(spark, data_dir, "ledger_rows"))


def ledger_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's cast outcomes per export run and column."""
    numeric_cols = ("sales_qty", "sales_price", "sales_amount", "cost_amount")
    column_types = {"order_time": TIME, **dict.fromkeys(numeric_cols, AMOUNT)}
    ledger = read_table(spark, data_dir, "ledger_rows")
    run = JobRun.scratch(spark, "ledger_cast_report")
    return loads.audit_casts(ledger, column_types, ["run_id"], "row_id", run)


def late_changes_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late order updates missed by a sync with a 30-day lookback window."""
    return loads.late_changes_missed(read_table(spark, data_dir, "order_docs"))


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shops, warehouses and statuses referenced by orders but missing from master data."""
    table_names = ("order_docs", "channels", "warehouses", "trade_statuses")
    return reconciliation.find_missing_master_values(
        *read_tables(spark, data_dir, *table_names)
    )


def reconcile_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's summed line profit with the profit that the ERP reports."""
    return reconciliation.reconcile_profit(read_table(spark, data_dir, "order_docs"))


def ledger_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order in the exported ledger against its latest document."""
    ledger, docs = read_tables(spark, data_dir, "ledger_rows", "order_docs")
    return reconciliation.reconcile_ledger(ledger, docs)


def total_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ERP's stock totals with the sum over warehouses."""
    pages, records = read_tables(spark, data_dir, "stock_pages", "stock_records")
    return reconciliation.reconcile_total_stock(pages, records)


def lot_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs whose lot quantities do not sum to the warehouse stock."""
    lots, records = read_tables(spark, data_dir, "lot_records", "stock_records")
    return reconciliation.reconcile_lots(lots, records)
