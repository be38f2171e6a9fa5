"""Resumable backfill of a long range of order history, one time window at a time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, to_date

from orderloom.functions.measures import or_zero, sum_amounts
from orderloom.functions.times import timestamp_ntz_literal
from orderloom.operators.conform import select_ordered
from orderloom.operators.orders import get_current_orders
from orderloom.operators.ranges import (
    FETCH_WINDOW,
    TimeRange,
    build_range_windows,
    window_index,
)
from orderloom.plans.sales_detail import sales_inputs, sales_rows
from orderloom.schemas.sales import SALES_DETAIL
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import replace_time_window
from orderloom.sinks.partitioning import Partitioning
from orderloom.sinks.progress import Progress
from orderloom.sinks.runs import JobRun

SALES_HISTORY = "sales_history"


def backfill_sales(
    docs: DataFrame,
    database: Database,
    period: TimeRange,
    length: timedelta = FETCH_WINDOW,
    max_windows: int | None = None,
    table: str = SALES_HISTORY,
) -> JobRun:
    """Load the lines of the current orders placed in ``period``, including duplicate lines.

    Each window of ``length`` overwrites its time range in the table and is then checkpointed.
    Rerunning with the same range skips completed windows. ``max_windows`` limits the windows
    loaded per run, for example to fit within off-peak hours.
    """
    run = JobRun(database, "sales_backfill")
    checkpoint_name = (
        f"{table}_{_format_window_id(period)}_every_{length.total_seconds():.0f}s"
    )
    progress = Progress(database, checkpoint_name)
    attempt = progress.begin_attempt()
    finished = progress.finished()
    target = database.table(
        table, SALES_DETAIL.schema, Partitioning("order_time", days=1)
    )
    pending_windows = [
        (n, w)
        for n, w in enumerate(period.split(length))
        if _format_window_id(w) not in finished
    ]
    windows_to_load = pending_windows[:max_windows]
    run.count(
        skipped_windows=len(finished),
        postponed_windows=len(pending_windows) - len(windows_to_load),
    )
    if not windows_to_load:
        return run
    load_range = TimeRange(windows_to_load[0][1].start, windows_to_load[-1][1].end)
    window_no_expr = window_index(
        "order_time", timestamp_ntz_literal(period.start), length
    )
    with Scratch(database.spark) as scratch:
        # Scan the documents once for all windows in this run and cluster the lines by day.
        partition_columns = {"window_no": window_no_expr, "day": to_date("order_time")}
        lines = (
            _build_sales_lines(docs, load_range)
            .withColumns(partition_columns)
            .hint("rebalance", "day")
            .drop("day")
        )
        staged = scratch.materialize(lines, "window_no")
        for window_no, window in windows_to_load:
            batch = staged.filter(col("window_no") == window_no).drop("window_no")
            published_count = replace_time_window(target, batch, "order_time", window)
            progress.finish(_format_window_id(window), attempt)
            run.count(loaded_windows=1, published_rows=published_count)
    return run


def summarize_windows(
    lines: DataFrame, period: TimeRange, length: timedelta = FETCH_WINDOW
) -> DataFrame:
    """Return order count, row count and net amount per backfill window, including empty ones."""
    window_no_expr = (
        window_index("order_time", timestamp_ntz_literal(period.start), length) + 1
    )
    totals = (
        lines.filter(period.contains("order_time"))
        .groupBy(window_no_expr.alias("window_no"))
        .agg(
            count_distinct("trade_no").alias("order_count"),
            count("*").alias("row_count"),
            sum_amounts("share_favourable_after_fee").alias("net_amount"),
        )
    )
    windows = build_range_windows(lines.sparkSession, period, length)
    return windows.join(totals, "window_no", "left").select(
        "window_start",
        "window_end",
        or_zero("order_count").alias("order_count"),
        or_zero("row_count").alias("row_count"),
        "net_amount",
    )


def _build_sales_lines(docs: DataFrame, load_range: TimeRange) -> DataFrame:
    inputs = sales_inputs(docs, "doc_id", "landed_at")
    orders = get_current_orders(
        inputs, *inputs.columns, where=load_range.contains("trade_time")
    )
    return select_ordered(sales_rows(orders, to_date("landed_at")), SALES_DETAIL.names)


def _format_window_id(window: TimeRange) -> str:
    return f"{window.start:%Y%m%dT%H%M%S}_{window.end:%Y%m%dT%H%M%S}"
