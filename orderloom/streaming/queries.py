"""Entry points that run the streaming jobs on a directory of landed tables.

Each function replays historical data through its job into a new database and returns the output
table. The job stops after every installment and restarts from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.sinks.catalog import Database
from orderloom.sources.tables import read_table, ensure_parallelism
from orderloom.streaming import bursts, ingest, monitoring, sales, stock
from orderloom.streaming.landing import replay


def incremental_sales_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sync the sales detail table and return its main columns."""
    docs = read_table(spark, data_dir, "order_docs", sales.SALES_SYNC_FIELDS)
    header_cols = ("shop_name", "trade_status", "order_time", "gmt_modified")
    amount_cols = ("sales_qty", "share_favourable_after_fee", "gross_profit_amount")
    sales_df = _replay_through(sales.sync_sales_detail, docs)
    return sales_df.select(
        "trade_no",
        "sub_trade_id",
        *header_cols,
        "goods_no",
        "refund_status",
        *amount_cols,
    )


def stream_daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales and profit per channel across order inserts, updates and deletes."""
    docs = read_table(spark, data_dir, "order_docs", sales.DAILY_PROFIT_FIELDS)
    return _replay_through(sales.maintain_daily_profit, docs)


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming order API responses into an orders table with exactly-once semantics."""
    responses_df = ensure_parallelism(read_table(spark, data_dir, "order_pages"))
    return _replay_through(ingest.ingest_order_pages, responses_df)


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the document stream so that each order version is emitted once."""
    docs = read_table(
        spark, data_dir, "order_docs", [*ingest.VERSION_FIELDS, "landed_at"]
    )
    return _replay_through(ingest.pass_distinct_versions, docs)


def stream_stale_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the exported ledger rows whose order changed within a week of the export."""
    database = Database.scratch(spark)
    ledger_df = read_table(
        spark, data_dir, "ledger_rows", ["row_id", "run_id", "trade_no"]
    )
    docs = read_table(spark, data_dir, "order_docs", ingest.CHANGE_FIELDS)
    runs_df = read_table(spark, data_dir, "sync_runs")
    for streams in replay((ledger_df, "row_id"), (docs, "doc_id")):
        stale_df = ingest.flag_stale_ledger_rows(*streams, runs_df, database)
    return stale_df


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts of orders and late-arriving documents per channel and hour."""
    docs = read_table(spark, data_dir, "order_docs", monitoring.HOURLY_FIELDS)
    return _replay_through(monitoring.count_hourly_orders, docs)


def stream_overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear alerts for paid orders that pass their shipping deadline."""
    docs = read_table(spark, data_dir, "order_docs", monitoring.OVERDUE_FIELDS)
    return _replay_through(monitoring.alert_overdue_shipments, docs)


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect customers who place several orders in quick succession."""
    docs = read_table(
        spark, data_dir, "order_docs", [*bursts.EVENT_FIELDS, "landed_at"]
    )
    return _replay_through(bursts.detect_order_bursts, docs)


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current stock levels from a stream of stock snapshots."""
    records_df = read_table(spark, data_dir, "stock_records", stock.STOCK_FIELDS)
    return _replay_through(stock.maintain_latest_stock, records_df, by="pulled_on")


def _replay_through(
    job: Callable[[DataFrame, Database], DataFrame],
    rows: DataFrame,
    by: str = "landed_at",
) -> DataFrame:
    database = Database.scratch(rows.sparkSession)
    for (stream_df,) in replay((rows, by)):
        result_df = job(stream_df, database)
    return result_df
