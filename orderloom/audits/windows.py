"""Audit the order volume and coverage of fetch and export windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    to_date,
)

from orderloom.functions.measures import or_zero, divide_truncated
from orderloom.functions.times import timestamp_ntz_literal
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import get_current_orders
from orderloom.operators.ranges import (
    FETCH_WINDOW,
    TimeRange,
    build_range_windows,
    resolve_run_ranges,
    split_ranges,
    window_index,
)
from orderloom.sinks.runs import JobRun
from orderloom.sources.exports import EXPORT_ROW_CAP

_TICK = timedelta(microseconds=1)


def count_orders_per_fetch_window(
    sync_runs: DataFrame,
    docs: DataFrame,
    run: JobRun,
    window_size: timedelta = FETCH_WINDOW,
) -> DataFrame:
    """Split each run's range into fetch windows and count the distinct orders placed in each.

    Runs with a reversed range are written to the quarantine of ``run``.
    """
    ranges = resolve_run_ranges(sync_runs)
    run.quarantine("refused_ranges", ranges, col("refused"))
    window_keys = ["run_id", "window_no"]
    windows = split_ranges(ranges, window_size).select(
        *window_keys, "window_start", "window_end"
    )
    # Using the day as a join key turns the range join into an equi-join.
    days = sequence(to_date("window_start"), to_date("window_end"))
    orders = docs.select("trade_no", "trade_time", to_date("trade_time").alias("day"))
    counts = (
        orders.join(windows.withColumn("day", explode(days)), "day")
        .filter("trade_time >= window_start AND trade_time < window_end")
        .groupBy(*window_keys)
        .agg(count_distinct("trade_no").alias("order_count"))
    )
    return windows.join(counts, window_keys, "left").withColumn(
        "order_count", or_zero("order_count")
    )


def find_uncovered_orders(sync_runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Count current orders not covered by any of a job's runs, per export job and order date.

    A run covers only the orders in its range that were placed by the time it ran. A month-to-date
    job that runs at 23:00 therefore permanently misses the last hour of every month.
    """
    runs = resolve_run_ranges(sync_runs)
    coverage_end = least("range_end", col("run_at") + lit(_TICK))
    days = sequence(to_date("range_start"), to_date(coverage_end))
    # One row per day, with the intervals covered by the few runs that overlap it.
    daily_coverage = (
        runs.filter(col("range_start") < coverage_end)
        .select(
            "job_name",
            "range_start",
            coverage_end.alias("until"),
            explode(days).alias("day"),
        )
        .groupBy(col("day").alias("order_date"))
        .agg(collect_list(struct("job_name", "range_start", "until")).alias("seen"))
    )
    jobs = sorted(job for (job,) in runs.select("job_name").distinct().collect())
    is_covered = expr(
        "exists(seen, run -> run.job_name = job_name"
        " AND trade_time >= run.range_start AND trade_time < run.until)"
    )
    orders = get_current_orders(docs, "trade_time").withColumn(
        "order_date", to_date("trade_time")
    )
    return (
        lookup_join(orders.dropna(subset="trade_time"), daily_coverage, ["order_date"])
        .withColumn("job_name", explode(lit(jobs).cast("array<string>")))
        .filter(~is_covered.eqNullSafe(True))
        .groupBy("job_name", "order_date")
        .agg(
            count("*").alias("missed_orders"),
            F.min("trade_time").alias("first_missed"),
            F.max("trade_time").alias("last_missed"),
        )
    )


def split_oversized_windows(
    df: DataFrame,
    time_col: str,
    period: TimeRange,
    row_cap: int = EXPORT_ROW_CAP,
    window_size: timedelta = FETCH_WINDOW,
    min_window_size: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Plan windows over ``period`` that each contain fewer than ``row_cap`` rows.

    Windows that reach the cap are bisected until the halves would be under ``min_window_size``;
    any that still reach it are flagged ``oversized``. The input is scanned once and pre-aggregated
    to the smallest possible windows, so later steps scale with the time range, not the row count.
    """
    start, span = col("window_start"), col("span")
    max_depth = length(F.bin(divide_truncated(span, lit(min_window_size // _TICK)))) - 1
    root_windows = (
        build_range_windows(df.sparkSession, period, window_size)
        .withColumn("span", window_index("window_end", start, _TICK))
        .withColumn("max_depth", max_depth)
    )
    root_window_no = (
        window_index(time_col, timestamp_ntz_literal(period.start), window_size) + 1
    )
    leaf_index = divide_truncated(
        window_index(time_col, start, _TICK) * _pieces("max_depth"), span
    )
    leaf_counts = (
        df.filter(period.contains(time_col))
        .select(time_col, root_window_no.alias("window_no"))
        .join(root_windows, "window_no")
        .groupBy("window_no", leaf_index.alias("cell"))
        .count()
    )
    leaf_windows = root_windows.withColumn(
        "cell", explode(sequence(lit(0), _pieces("max_depth") - 1))
    )
    tree = (
        leaf_windows.join(leaf_counts, ["window_no", "cell"], "left")
        .withColumn("depth", explode(sequence(lit(0), "max_depth")))
        .withColumn("piece", expr("shiftright(cell, max_depth - depth)"))
        .groupBy("window_start", "span", "max_depth", "depth", "piece")
        .agg(or_zero(F.sum("count")).alias("row_count"))
    )
    siblings = Window.partitionBy("window_start", "depth", shiftright("piece", 1))
    is_reached = (col("depth") == 0) | (F.sum("row_count").over(siblings) >= row_cap)

    def get_boundary(index: Column) -> Column:
        offset_micros = divide_truncated(
            index * span + _pieces("depth") - 1, _pieces("depth")
        )
        return start + lit(_TICK) * offset_micros

    return (
        tree.withColumns(
            {"is_reached": is_reached, "oversized": col("row_count") >= row_cap}
        )
        .filter("is_reached AND (NOT oversized OR depth = max_depth)")
        .select(
            get_boundary(col("piece")).alias("window_start"),
            get_boundary(col("piece") + 1).alias("window_end"),
            "depth",
            "row_count",
            "oversized",
        )
    )


def _pieces(depth_col: str) -> Column:
    return expr(f"shiftleft(1L, {depth_col})")
