"""Queries that read raw feed records from a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources import responses
from orderloom.sources.paging import scan_feed
from orderloom.sources.responses import ORDER_FEED, STOCK_FEED
from orderloom.sources.tables import read_table


def scan_cursor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders on reachable pages as raw strings, with their page and position."""
    feed = ORDER_FEED.with_fields(
        ["trade_no", "trade_time", "gmt_modified", "is_delete"]
    )
    return scan_feed(read_table(spark, data_dir, "order_pages"), feed)


def scan_offset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock records on reachable pages as raw strings, with their page and position."""
    feed = STOCK_FEED.with_fields(
        ["warehouse_name", "goods_no", "sku_name", "sku_barcode"]
    )
    return scan_feed(read_table(spark, data_dir, "stock_pages"), feed)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order feed's semi-structured records with one column per distinct key."""
    return responses.read_records(
        read_table(spark, data_dir, "order_pages"), ORDER_FEED
    )
