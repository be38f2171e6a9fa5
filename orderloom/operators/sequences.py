"""Window calculations over groups that may be far too large for one task.

A plain window sends all of a group's rows to a single task. These operators split each group into
ordered partitions, process them in parallel and exchange only per-partition summaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from orderloom.functions.measures import or_zero
from orderloom.functions.times import floor_time
from orderloom.scratch import materialize


def boundary_partition_key(hour: Column, is_boundary: Column) -> Column:
    """Return the partition key for a second window pass that links a key's hourly partitions.

    The first and last row of every hour (``is_boundary``) share one partition, whose size is
    bounded by the number of hours. All other rows remain partitioned by hour.
    """
    return when(~is_boundary, hour)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], time_column: str, *columns: str
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, or null if none.

    ``time_column`` must be unique within a key and never null. The result is partitioned by
    ``keys`` and an added ``lane`` column, so grouping by a superset of those needs no shuffle.
    """
    values = struct(*columns)
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(time_column)
    boundary_window = Window.partitionBy(*keys, "lane").orderBy(time_column)
    is_boundary = (
        lag(time_column).over(hour_window).isNull()
        | lead(time_column).over(hour_window).isNull()
    )
    return (
        df.withColumn("_hour", floor_time(time_column, 60))
        .withColumn("previous", lag(values).over(hour_window))
        .withColumn("lane", boundary_partition_key(col("_hour"), is_boundary))
        .withColumn("previous", coalesce("previous", lag(values).over(boundary_window)))
        .drop("_hour")
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the running total of preceding rows and the group total for each of ``amounts``.

    The new columns are ``<name>_before`` and ``<name>_total``. If ``group_by`` is empty, the whole
    DataFrame is one group. Summing ``lit(1)`` gives zero-based row numbers.
    """
    partitioned = _range_partition(df, group_by, order_by)
    partition_totals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    local_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    summaries, sums = {}, {}
    for name, amount in amounts.items():
        summaries[f"_{name}_before"] = F.sum(name).over(
            _preceding_frame(summary_window)
        )
        summaries[f"_{name}_total"] = F.sum(name).over(_unbounded_frame(summary_window))
        prefix_sum = or_zero(
            F.sum(amount).over(_preceding_frame(local_window))
        ) + or_zero(f"_{name}_before")
        total = or_zero(
            coalesce(
                f"_{name}_total", F.sum(amount).over(_unbounded_frame(local_window))
            )
        )
        sum_type = partition_totals.schema[name].dataType
        sums[f"{name}_before"], sums[f"{name}_total"] = prefix_sum.cast(
            sum_type
        ), total.cast(sum_type)
    joined = _join_partition_summaries(partitioned, partition_totals, summaries)
    return joined.withColumns(sums).drop("_group", "_slice", *summaries)


def with_running_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Replace each of ``columns`` with its running maximum within the group.

    For values that increase along ``order_by``, this forward-fills nulls.
    """
    partitioned = _range_partition(df, group_by, order_by)
    partition_maxima = partitioned.groupBy("_group", "_slice").agg(
        *(F.max(n).alias(n) for n in columns)
    )
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    summaries = {
        f"_{name}_before": F.max(name).over(_preceding_frame(summary_window))
        for name in columns
    }
    local_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    maxima = {
        name: greatest(F.max(name).over(running_window), f"_{name}_before")
        for name in columns
    }
    joined = _join_partition_summaries(partitioned, partition_maxima, summaries)
    return joined.withColumns(maxima).drop("_group", "_slice", *summaries)


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows by group and sort order into numbered partitions of similar size.

    The boundaries come from sampling, so the result is materialized to keep them stable.
    """
    group_key = struct(*group_by) if group_by else lit(0)
    partitioned = df.repartitionByRange(*group_by, *order_by)
    return materialize(
        partitioned.withColumns({"_group": group_key, "_slice": spark_partition_id()})
    )


def _join_partition_summaries(
    partitioned: DataFrame, partition_aggs: DataFrame, summaries: Mapping[str, Column]
) -> DataFrame:
    """Join cross-partition ``summaries`` to the rows of groups that span multiple partitions.

    Only a partition's first and last group can span other partitions, so the broadcast holds at
    most two rows per shuffle partition, regardless of data size.
    """
    group_window = _unbounded_frame(Window.partitionBy("_group").orderBy("_slice"))
    split_group_summaries = (
        partition_aggs.withColumns(
            {**summaries, "_is_split": count("*").over(group_window) > 1}
        )
        .filter("_is_split")
        .select("_group", "_slice", *summaries)
    )
    return partitioned.join(
        broadcast(split_group_summaries), ["_group", "_slice"], "left"
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
