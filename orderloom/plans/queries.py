"""Entry points that run the jobs on a directory of landed tables.

Each function runs its job against a new database in the session's shared directory and returns the
published data. Landed history usually includes a failed fetch or corrupt file, so these publish
whatever is readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import AS_OF, HISTORY_START, LOAD_TIME
from orderloom.functions.conversion import BIGINT, DATE, FRACTION
from orderloom.functions.times import timestamp_ntz_literal, start_of_day
from orderloom.operators import reshape
from orderloom.operators.conform import (
    add_missing_columns,
    conform,
    nulls_to_blank,
    rename_columns,
    select_ordered,
)
from orderloom.operators.orders import get_current_lines
from orderloom.operators.ranges import DAY, TimeRange
from orderloom.plans import (
    backfill,
    inventory,
    ledger_loads,
    order_history,
    sales_detail,
    warehouse_stock,
    window_sync,
)
from orderloom.schemas.spec import Field
from orderloom.scratch import new_scratch_folder
from orderloom.sinks.catalog import Database
from orderloom.sinks.compaction import compact
from orderloom.sinks.csv_export import read_csv, write_csv
from orderloom.sinks.runs import JobRun
from orderloom.sources.tables import read_export_files, read_table, table_path

_LINE_MEASURES = ("sales_qty", "share_favourable_after_fee", "gross_profit_amount")
_ORDER_SUMMARY_FIELDS = (
    "doc_id",
    "trade_no",
    "trade_time",
    "shop_name",
    "goods_detail.sub_trade_id",
    "goods_detail.goods_no",
    "goods_detail.brand_name",
)


def sales_backfill_resume(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, since: date = HISTORY_START
) -> DataFrame:
    """Backfill five windows of order history, resume for the rest and return totals per window."""
    database = Database.scratch(spark)
    docs = read_table(spark, data_dir, "order_docs")
    period = TimeRange(start_of_day(since), start_of_day(as_of) + DAY)
    backfill.backfill_sales(docs, database, period, max_windows=5)
    backfill.backfill_sales(docs, database, period)
    return backfill.summarize_windows(database.read(backfill.SALES_HISTORY), period)


def project_order_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = _ORDER_SUMMARY_FIELDS
) -> DataFrame:
    """Select dotted field paths from order documents, serializing the order lines as JSON."""
    docs = read_table(spark, data_dir, "order_docs", fields)
    return reshape.nested_to_json(
        reshape.project_fields(docs, fields), blank_if_empty=False
    )


def order_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten order documents using their merged schema and return the main columns."""
    docs = spark.read.parquet(table_path(data_dir, "order_docs"), mergeSchema=True)
    declared_schema = reshape.build_wide_table(
        read_table(spark, data_dir, "order_docs")
    ).schema
    wide_df = nulls_to_blank(
        add_missing_columns(reshape.build_wide_table(docs), declared_schema)
    )
    header_cols = (
        "trade_no",
        "source_trade_no",
        "shop_name",
        "trade_time",
        "is_delete",
        "flag_names",
    )
    line_cols = (
        "sub_trade_id",
        "source_trade_no",
        "goods_no",
        "goods_tags",
        "sell_count",
        "sell_total",
    )
    return wide_df.select(
        "doc_id",
        "line_pos",
        *header_cols,
        *(reshape.LINE_PREFIX + n for n in line_cols),
    )


def replace_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger run by run, replacing all existing lines of the orders in each run."""
    database = Database.scratch(spark)
    ledger_loads.replace_ledger_orders(
        read_table(spark, data_dir, "ledger_rows"), database
    )
    return database.read(ledger_loads.LEDGER_LINES.name)


def dedupe_collated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each run's ledger rows by key, using a case- and accent-insensitive collation."""
    fields = ("row_id", "run_id", *ledger_loads.LINE_KEY, "sales_amount")
    run = JobRun.scratch(spark, "dedupe_collated_keys")
    return ledger_loads.enforce_ledger_key(
        read_table(spark, data_dir, "ledger_rows", fields), run
    )


def compact_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append order documents in weekly batches, compact small files and summarize by order date."""
    docs = read_table(spark, data_dir, "order_docs")
    table = order_history.append_order_history(docs, Database.scratch(spark))
    compact(table)
    return order_history.summarize_history_by_date(table.read())
