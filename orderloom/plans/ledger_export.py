"""End-to-end ledger job: request workbooks by time window, then save and load them."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, to_date

from orderloom.operators.dedupe import keep_last_per_key
from orderloom.operators.ranges import (
    FETCH_WINDOW,
    TimeRange,
    resolve_run_ranges,
    split_ranges,
)
from orderloom.plans.window_sync import load_exports, build_single_run
from orderloom.schemas.sales import ORDER_LEDGER
from orderloom.sinks.catalog import Database
from orderloom.sinks.runs import JobRun
from orderloom.sources.export_requests import Exporter, request_exports
from orderloom.sources.exports import EXPORT_ROW_CAP

_WINDOW_KEY = ("run_id", "window_start", "window_end")


def export_ledger(
    exporter: Exporter,
    windows: DataFrame,
    database: Database,
    run_at: datetime,
    row_limit: int = EXPORT_ROW_CAP,
    connections: int = 8,
) -> JobRun:
    """Export ``windows`` and atomically overwrite the contiguous ledger range they cover.

    The windows come from :func:`~orderloom.operators.ranges.build_range_windows` or from a plan.
    A workbook that is unreadable or lacks the order time fails the job and leaves existing rows
    unchanged. The ``requests`` report lists every request, and the quarantine lists exports that
    may be truncated.
    """
    bounds = sorted(windows.select("window_start", "window_end").collect())
    if not bounds or any(prev[1] != curr[0] for prev, curr in pairwise(bounds)):
        raise ValueError("the windows must cover one range, without gaps or overlaps")
    period = TimeRange(bounds[0].window_start, bounds[-1].window_end)
    runs = build_single_run(database.spark, "order_ledger", run_at, period)
    run_windows = windows.withColumn("run_id", lit(runs.first().run_id))
    return _export(exporter, run_windows, runs, database, row_limit, connections)


def export_ledger_runs(
    exporter: Exporter,
    sync_runs: DataFrame,
    database: Database,
    row_limit: int = EXPORT_ROW_CAP,
    connections: int = 8,
    length: timedelta = FETCH_WINDOW,
) -> JobRun:
    """Export the ledger runs in ``sync_runs`` in order, using windows of ``length``.

    See :func:`export_ledger` for how each run is loaded.
    """
    runs = sync_runs.filter("job_name = 'order_ledger'")
    windows = split_ranges(resolve_run_ranges(runs), length)
    return _export(exporter, windows, runs, database, row_limit, connections)


def summarize_stored_by_request(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each request with the totals of its rows that remain in ``ledger``.

    Each stored row is attributed to the latest run that covered its order time.
    """
    totals_by_time = ledger.groupBy("order_time").agg(
        count("*").alias("rows"), F.sum("sales_amount").alias("amount")
    )
    days = explode(sequence(to_date("window_start"), to_date("window_end"))).alias(
        "day"
    )
    request_days = requests.filter("outcome != 'split'").select(*_WINDOW_KEY, days)
    matched = totals_by_time.join(
        request_days, to_date("order_time") == col("day")
    ).filter("order_time >= window_start AND order_time < window_end")
    stored_totals = (
        keep_last_per_key(matched, ["order_time"], ["run_id"])
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.sum("amount").cast("decimal(28,2)").alias("stored_amount"),
            F.max("order_time").alias("last_order_time"),
        )
    )
    return requests.join(stored_totals, list(_WINDOW_KEY), "left").fillna(
        {"stored_rows": 0}
    )


def _export(
    exporter: Exporter,
    windows: DataFrame,
    runs: DataFrame,
    database: Database,
    row_limit: int,
    connections: int,
) -> JobRun:
    run = JobRun(database, "ledger_export")
    workbook_dir = (run.folder / "workbooks").path
    requests = request_exports(
        windows.select(*_WINDOW_KEY), exporter, row_limit, workbook_dir, connections
    )
    run.report("requests", requests.drop("file_name", "file_bytes"))
    files = requests.filter("outcome != 'split'").select(
        "run_id", "file_name", "file_bytes"
    )
    return load_exports(files, runs, ORDER_LEDGER, run, row_cap=row_limit)
