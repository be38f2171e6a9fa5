"""Sync the order header and order ledger tables from exports that cover an order time window.

Each export run overwrites its window: orders missing from the export are deleted, history outside
the window is preserved, and reruns are idempotent. The orders in an unusable file would be deleted
too, so ``strict`` mode rejects an export with an unusable file or in which every row is rejected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from orderloom.functions.conversion import parse_column
from orderloom.operators.conform import (
    conform,
    count_failed_conversions,
    select_ordered,
    add_load_metadata,
)
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranges import TimeRange, resolve_run_ranges
from orderloom.plans.intake import IncompleteInputError, ingest_files
from orderloom.schemas.sales import ORDER_HEADERS, ORDER_LEDGER
from orderloom.schemas.spec import TableSpec
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import replace_time_window
from orderloom.sinks.partitioning import Partitioning
from orderloom.sinks.runs import JobRun
from orderloom.sources.exports import EXPORT_ROW_CAP

BY_ORDER_WEEK = Partitioning("order_time", days=7)
_SINGLE_RUN_ID = 0


def sync_order_headers(
    files: DataFrame,
    database: Database,
    run_at: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    strict: bool = True,
) -> JobRun:
    """Load one export of order header workbooks. The window defaults to the last 30 days."""
    window = TimeRange.rolling_days(run_at).unless_given(start, end)
    runs = build_single_run(database.spark, "order_header", run_at, window)
    run_files = files.withColumn("run_id", lit(_SINGLE_RUN_ID))
    return apply_header_runs(run_files, runs, database, strict)


def sync_order_ledger(
    files: DataFrame,
    database: Database,
    run_at: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
    strict: bool = True,
    spec: TableSpec = ORDER_LEDGER,
) -> JobRun:
    """Load one ledger export whose headers match ``spec``. The window defaults to month to date."""
    window = TimeRange.month_to_date(run_at).unless_given(start, end)
    runs = build_single_run(database.spark, "order_ledger", run_at, window)
    run_files = files.withColumn("run_id", lit(_SINGLE_RUN_ID))
    return load_exports(
        run_files, runs, spec, JobRun(database, "order_ledger_sync"), strict
    )


def apply_header_runs(
    files: DataFrame,
    sync_runs: DataFrame,
    database: Database,
    strict: bool = True,
    row_cap: int = EXPORT_ROW_CAP,
) -> JobRun:
    """Load the workbooks of several export runs, oldest run first."""
    run = JobRun(database, "order_header_sync")
    runs = sync_runs.filter("job_name = 'order_header'")
    return load_exports(files, runs, ORDER_HEADERS, run, strict, row_cap)


def load_exports(
    files: DataFrame,
    sync_runs: DataFrame,
    spec: TableSpec,
    run: JobRun,
    strict: bool = True,
    row_cap: int = EXPORT_ROW_CAP,
) -> JobRun:
    """Overwrite each sync run's window, in order, with the ``files`` that match its ``run_id``."""
    with Scratch(run.database.spark) as scratch:
        raw_rows = ingest_files(files, spec, run, scratch, strict, row_cap).records
        _replace_windows(raw_rows, sync_runs, spec.in_sheets(), run, scratch, strict)
    return run


def apply_ledger_runs(
    rows: DataFrame, sync_runs: DataFrame, database: Database
) -> JobRun:
    """Load the ledger rows of several export runs, oldest run first."""
    run = JobRun(database, "order_ledger_sync")
    runs = sync_runs.filter("job_name = 'order_ledger'")
    with Scratch(database.spark) as scratch:
        _replace_windows(rows, runs, ORDER_LEDGER, run, scratch, strict=False)
    return run


def build_single_run(
    spark: SparkSession, job: str, run_at: datetime, window: TimeRange
) -> DataFrame:
    """Build a sync runs DataFrame with a single run covering ``window``."""
    run_df = spark.range(1).select(lit(_SINGLE_RUN_ID).alias("run_id"))
    return add_load_metadata(
        run_df, job_name=job, run_at=run_at, start_arg=window.start, end_arg=window.end
    )


def _replace_windows(
    raw_rows: DataFrame,
    sync_runs: DataFrame,
    spec: TableSpec,
    run: JobRun,
    scratch: Scratch,
    strict: bool,
) -> None:
    runs = resolve_run_ranges(sync_runs).select(
        "run_id", "run_at", "range_start", "range_end", "refused"
    )
    staged = scratch.materialize(_stage_rows(raw_rows, runs, spec), "batch")
    counts = staged.selectExpr(
        "count(*) AS delivered_rows", "sum(failed_cells) AS failed_cells"
    )
    run.count(**counts.fillna(0).first().asDict())
    run.quarantine("rejected_rows", staged.filter("batch IS NULL").select("rejected.*"))
    if strict:
        _require_loadable_rows(staged, run)
    table = run.database.table(spec.name, spec.schema, BY_ORDER_WEEK)
    for export in sorted(runs.collect()):
        if export.refused:
            run.count(refused_runs=1)
            continue
        batch = select_ordered(staged.filter(col("batch") == export.run_id), spec.names)
        window = TimeRange(export.range_start, export.range_end)
        run.count(
            published_rows=replace_time_window(table, batch, "order_time", window)
        )


def _require_loadable_rows(staged: DataFrame, run: JobRun) -> None:
    """Raise if an export would clear its window only because all of its rows were rejected."""
    invalid_rows = staged.filter(
        ~col("rejected.reason").isin("unknown_run", "refused_run")
    )
    unloadable_runs = invalid_rows.select("rejected.run_id").subtract(
        staged.select("batch").distinct()
    )
    if not unloadable_runs.isEmpty():
        raise IncompleteInputError(
            f"no row of an export can be loaded; they are listed under {run.folder.path}"
        )


def _stage_rows(raw_rows: DataFrame, runs: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform rows to ``spec``, count their ``failed_cells`` and set ``batch`` to their run id.

    Rejected rows have a null ``batch`` and a ``rejected`` struct with the raw values and the reason.
    """
    order_time = parse_column("order_time", spec.types["order_time"])
    reason = (
        when(col("refused").isNull(), "unknown_run")
        .when(col("refused"), "refused_run")
        .when(order_time.isNull(), "no_order_time")
        .when(order_time < col("range_start"), "before_window")
        .when(order_time >= col("range_end"), "after_window")
    )
    rejected = when(
        reason.isNotNull(), struct(*raw_rows.columns, reason.alias("reason"))
    )
    validation_cols = {
        "batch": when(reason.isNull(), col("run_id")),
        "rejected": rejected,
        "failed_cells": count_failed_conversions(raw_rows, spec.types),
    }
    validated_rows = lookup_join(raw_rows, runs, ["run_id"]).withColumns(
        validation_cols
    )
    return conform(
        validated_rows.withColumn("updatetime", col("run_at")),
        spec,
        keep=validation_cols,
    )
