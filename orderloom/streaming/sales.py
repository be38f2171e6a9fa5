"""Maintain sales tables from the order document stream, using the latest version of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, struct, to_date, when

from orderloom.functions.measures import (
    NET_FIELDS,
    net_amount,
    sum_amounts,
    sum_or_zero,
)
from orderloom.operators.conform import select_ordered
from orderloom.operators.dedupe import keep_last_per_key
from orderloom.operators.merge import BatchKeys
from orderloom.operators.orders import (
    VERSION_ORDER,
    exclude_deleted,
    select_line_fields,
    get_latest_documents,
)
from orderloom.operators.reshape import LINES, flatten_lines, is_first_order_row
from orderloom.operators.sales_rows import (
    ORDER_FIELDS,
    has_fate,
    sales_inputs,
    sales_rows,
)
from orderloom.schemas.sales import SALES_DETAIL
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database, Table
from orderloom.sinks.loads import append_rows, merge_batch, replace_by_keys
from orderloom.sinks.partitioning import Partitioning
from orderloom.streaming.runner import for_each_batch

# Order document fields required by each job.
SALES_SYNC_FIELDS = ("doc_id", "landed_at", *ORDER_FIELDS)
DAILY_PROFIT_FIELDS = (
    *VERSION_ORDER,
    "landed_at",
    "trade_no",
    "is_delete",
    "trade_time",
    "shop_name",
    *(f"{LINES}.{name}" for name in (*NET_FIELDS, "cost")),
)

_DAY_AND_SHOP_SCHEMA = "order_date date, shop_name string"
_COUNT_COLUMNS = ("order_count", "line_count", "costed_lines")
_AMOUNT_COLUMNS = ("net_amount", "profit")
_MEASURES_SCHEMA = ", ".join(
    [
        *(f"{n} bigint" for n in _COUNT_COLUMNS),
        *(f"{n} decimal(28,4)" for n in _AMOUNT_COLUMNS),
    ]
)
_VERSION_SCHEMA = "trade_no string, gmt_modified timestamp_ntz, doc_id bigint"


def sync_sales_detail(
    docs: DataFrame,
    database: Database,
    every: str | None = None,
    table: str = SALES_DETAIL.name,
) -> DataFrame:
    """Sync the sales detail table, replacing all rows of an order with its latest version.

    Only the affected daily partitions are rewritten. A version log records every applied version,
    including deletes, so that a late-arriving older document cannot restore stale rows. The log is
    written last, so a partially applied batch is retried on the tables that are still missing it.
    Rows with a missing key are written to a separate rejected table.
    """
    sales_table = database.table(
        table, SALES_DETAIL.schema, Partitioning("order_time", days=1)
    )
    rejected_table = database.table(f"{table}_rejected", SALES_DETAIL.schema)
    versions_table = database.table(
        f"{table}_versions", f"{_VERSION_SCHEMA}, order_time timestamp_ntz"
    )
    dedup_window = Window.partitionBy(*SALES_DETAIL.key).orderBy("line_pos")
    merge_keys = ["trade_no", "order_time"]

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        logged_df = _get_latest_log_entries(versions_table, batch_df, scratch)
        orders_df = _filter_new_or_updated(
            get_latest_documents(batch_df, *batch_df.columns), logged_df
        )
        flattened_df = sales_rows(orders_df, to_date("landed_at"), ["doc_id", "stored"])
        helper_cols = {
            "copy": row_number().over(dedup_window),
            "replaces": col("stored").isNotNull(),
        }
        staged_df = scratch.materialize(
            flattened_df.withColumns(helper_cols), "fate", "replaces"
        )
        append_rows(
            rejected_table,
            _select_published_columns(staged_df.filter(has_fate("rejected"))),
            batch_id=batch_id,
        )
        headers_df = staged_df.filter(is_first_order_row())
        delete_keys_df = _select_stored_rows(headers_df.filter("replaces")).select(
            *merge_keys
        )
        write_batch_id = batch_id
        if _has_rows_without_batch_id(sales_table):
            # Backfilled rows may be missing from the log, so any incoming key may already exist.
            delete_keys_df = delete_keys_df.union(headers_df.select(*merge_keys))
            write_batch_id = None
        lines_df = _select_published_columns(
            staged_df.filter(has_fate("loaded") & (col("copy") == 1))
        )
        replace_by_keys(
            sales_table,
            lines_df,
            merge_keys,
            deleting=delete_keys_df,
            nulls_match=True,
            batch_id=write_batch_id,
        )
        append_rows(
            versions_table,
            _prepare_log_entries(headers_df.select(logged_df.columns)),
            batch_id,
        )

    for_each_batch(
        database, table, sales_inputs(docs, "doc_id", "landed_at"), process_batch, every
    )
    return sales_table.read()


def maintain_daily_profit(
    docs: DataFrame, database: Database, every: str | None = None
) -> DataFrame:
    """Maintain sales and profit per day and channel, retracting old values when an order changes.

    A log table records each order's contribution. Each micro-batch adds the new contributions to
    the totals and subtracts the previous ones exactly once, then appends the new ones to the log.
    """
    totals_table = database.table(
        "daily_profit", f"{_DAY_AND_SHOP_SCHEMA}, {_MEASURES_SCHEMA}"
    )
    contributions_table = database.table(
        "daily_profit_orders",
        f"{_VERSION_SCHEMA}, is_delete int, {_DAY_AND_SHOP_SCHEMA}, {_MEASURES_SCHEMA}",
    )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        logged_df = _get_latest_log_entries(contributions_table, batch_df, scratch)
        changed_df = scratch.materialize(
            _filter_new_or_updated(_compute_order_contributions(batch_df), logged_df)
        )
        new_df = changed_df.drop("stored")
        old_df = _select_stored_rows(changed_df)
        retractions_df = old_df.withColumns(
            {name: -col(name) for name in (*_COUNT_COLUMNS, *_AMOUNT_COLUMNS)}
        )
        deltas_df = exclude_deleted(new_df.unionByName(retractions_df))
        merge_batch(
            totals_table,
            batch_id,
            lambda existing_df: _merge_totals(existing_df, deltas_df),
        )
        append_rows(contributions_table, _prepare_log_entries(new_df), batch_id)

    for_each_batch(database, totals_table.name, docs, process_batch, every)
    return totals_table.read()


def _select_published_columns(df: DataFrame) -> DataFrame:
    return select_ordered(df, SALES_DETAIL.names)


def _has_rows_without_batch_id(table: Table) -> bool:
    """Return True if ``table`` has data but no recorded batch ID, e.g. after a backfill."""
    version = table.version()
    return bool(version.paths) and "batch" not in version.notes


def _prepare_log_entries(df: DataFrame) -> DataFrame:
    return df.hint("rebalance").sortWithinPartitions("trade_no")


def _get_latest_log_entries(
    log_table: Table, batch_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the latest log entry per order in ``batch_df``, without shuffling other orders."""
    logged_df = log_table.read()
    if log_table.version().paths:
        logged_df = BatchKeys(batch_df, ["trade_no"], scratch).matching(logged_df)
    return keep_last_per_key(logged_df, ["trade_no"], VERSION_ORDER)


def _filter_new_or_updated(orders_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return new or updated orders, with any previous ``versions_df`` row in column ``stored``."""
    stored_df = versions_df.select("trade_no", struct("*").alias("stored"))
    stored_version = struct(*(f"stored.{name}" for name in VERSION_ORDER))
    is_newer = col("stored").isNull() | (struct(*VERSION_ORDER) > stored_version)
    return orders_df.join(stored_df, "trade_no", "left").filter(is_newer)


def _select_stored_rows(orders_df: DataFrame) -> DataFrame:
    return orders_df.filter("stored IS NOT NULL").select("stored.*")


def _compute_order_contributions(docs: DataFrame) -> DataFrame:
    header_cols = ("is_delete", to_date("trade_time").alias("order_date"), "shop_name")
    orders_df = get_latest_documents(
        docs, *header_cols, select_line_fields(*NET_FIELDS, "cost")
    )
    profit = net_amount() - col("cost")
    return (
        flatten_lines(orders_df, keep_lineless=True)
        .groupBy(*orders_df.drop(LINES).columns)
        .agg(
            lit(1).cast("long").alias("order_count"),
            count("line_pos").alias("line_count"),
            count(profit).alias("costed_lines"),
            sum_or_zero(net_amount()).alias("net_amount"),
            sum_amounts(profit).alias("profit"),
        )
    )


def _merge_totals(totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    return (
        totals_df.unionByName(deltas_df.select(totals_df.columns))
        .groupBy("order_date", "shop_name")
        .agg(
            *(F.sum(n).alias(n) for n in _COUNT_COLUMNS),
            *(sum_amounts(n).alias(n) for n in _AMOUNT_COLUMNS),
        )
        .filter("order_count > 0")
        .withColumn("profit", when(col("costed_lines") > 0, col("profit")))
    )
