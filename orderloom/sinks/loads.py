"""Load strategies for applying a batch to a published table.

Every load is atomic and adds any new batch columns to the table schema in the same commit.
On a partitioned table, only the affected partitions are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    count,
    count_if,
    lit,
)

from orderloom.functions.conversion import ColumnType
from orderloom.operators.dedupe import keep_last_per_key
from orderloom.operators.merge import (
    BatchKeys,
    distinct_keys,
    align_batch_to_schema,
    filter_outside_window,
)
from orderloom.operators.ranges import TimeRange
from orderloom.operators.reshape import union_batches
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database, Load, Table, parse_partition
from orderloom.sinks.compaction import select_folders_to_compact
from orderloom.sinks.partitioning import NULL_PARTITION, Partitioning

_IS_NEW_COLUMN = "_is_new"
# Up to this many partitions, writing one file per task and partition is cheaper than a shuffle.
_FEW_PARTITIONS_THRESHOLD = 8


def replace_snapshot(
    table: Table,
    batch: DataFrame,
    allow_empty: bool = False,
    new_types: Mapping[str, ColumnType] | None = None,
) -> int:
    """Overwrite the table with ``batch`` and return the number of rows written.

    An empty batch usually indicates a source failure, so the existing rows are retained unless
    ``allow_empty`` is set.
    """
    with table.load() as load:
        row_count = load.write(align_batch_to_schema(batch, load.schema, new_types))[
            "rows"
        ]
        if row_count or allow_empty:
            load.commit()
    return row_count


def publish(database: Database, name: str, df: DataFrame) -> DataFrame:
    """Create or overwrite a derived table with ``df``, even if empty, and read it back."""
    table = database.table(name, df.schema)
    replace_snapshot(table, df, allow_empty=True)
    return table.read()


def append_rows(table: Table, batch: DataFrame, batch_id: int | None = None) -> int:
    """Append ``batch`` to the table and return the number of rows added.

    Appends are idempotent only if batches have an increasing ``batch_id``. Small appends are
    compacted periodically, so the folder count does not grow with the number of batches.
    """
    with table.load() as load:
        if _is_batch_applied(load, batch_id):
            return 0
        aligned_df = align_batch_to_schema(batch, load.schema)
        has_new_columns = len(aligned_df.columns) > len(load.schema)
        flagged_df = aligned_df.withColumn(_IS_NEW_COLUMN, lit(True))
        if paths_to_compact := select_folders_to_compact(table, load.base.paths):
            flagged_df = union_batches(
                [flagged_df, load.stored_in(paths_to_compact)]
            ).hint("rebalance")
        row_count = load.write(
            flagged_df, omit=[_IS_NEW_COLUMN], added=count(_IS_NEW_COLUMN)
        )["added"]
        if row_count or has_new_columns:
            load.commit(
                (),
                paths_to_compact,
                **({} if batch_id is None else {"batch": str(batch_id)}),
            )
    return row_count


def merge_batch(
    table: Table,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
    partitions: Collection[str] | None = None,
    **notes: str,
) -> None:
    """Overwrite the table with ``merge_fn(existing rows)``, exactly once per ``batch_id``.

    Batch IDs must increase. The ID is committed with the data, so a replayed batch is skipped.
    If ``partitions`` is given, only those partitions are read and replaced.
    """
    with table.load() as load:
        if not _is_batch_applied(load, batch_id):
            load.write(
                align_batch_to_schema(merge_fn(load.stored(partitions)), load.schema)
            )
            load.commit(partitions, batch=str(batch_id), **notes)


def replace_by_keys(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    deleting: DataFrame | None = None,
    nulls_match: bool = False,
    batch_id: int | None = None,
    into: set[str] | None = None,
) -> int:
    """Delete all existing rows that match the batch on ``keys``, then insert the batch.

    This also deletes lines that were removed from an order. ``deleting`` overrides the keys to
    delete, which is needed for fully deleted orders. Null keys match only if ``nulls_match`` is
    set. Including the partition column in ``keys`` avoids scanning the table for affected
    partitions. With an increasing ``batch_id``, a replayed batch is skipped. Returns the number of
    rows inserted.

    ``into`` optionally lists the batch's target partitions. Other partitions only have deletes,
    so they are rewritten without a shuffle as long as the set of matched keys is small.
    """
    partitioning, key_metrics = table.partitioning, {}
    if partitioning and partitioning.column in keys:
        partition_value = coalesce(
            partitioning.value().cast("string"), lit(NULL_PARTITION)
        )
        key_metrics["partitions"] = array_join(collect_set(partition_value), " ")
    with table.load() as load, Scratch(table.spark) as scratch:
        if _is_batch_applied(load, batch_id):
            return 0
        batch = align_batch_to_schema(batch, load.schema)
        keys_df = distinct_keys(batch if deleting is None else deleting, keys)
        affected, retained_df, carry_over_df = set(), load.stored(()), None
        if load.base.paths:
            aligned_keys_df = align_batch_to_schema(keys_df, batch.schema)
            delete_keys = BatchKeys(
                aligned_keys_df, keys, scratch, nulls_match, **key_metrics
            )
            matched_df = delete_keys.matching(load.stored())
            if into is not None:
                lookup_cols = dict.fromkeys([*keys, partitioning.column])
                matched_df = scratch.materialize(matched_df.select(*lookup_cols))
                delete_keys = BatchKeys(
                    matched_df, keys, scratch, nulls_match, **key_metrics
                )
            affected = to_rebalance = _find_affected_partitions(
                delete_keys, matched_df, partitioning
            )
            if into is not None and delete_keys.is_small and affected - into:
                to_rebalance, carry_over_df = affected & into, delete_keys.others(
                    load.stored(affected - into)
                )
            retained_df = delete_keys.others(load.stored(to_rebalance))
        unaffected_paths = [
            p
            for p in load.base.paths
            if not (affected is None or parse_partition(p) in affected)
        ]
        if paths_to_compact := select_folders_to_compact(table, unaffected_paths):
            retained_df = retained_df.union(load.stored_in(paths_to_compact))
        output_df = _union_with_new_flag(batch, retained_df)
        metrics = load.write(
            output_df,
            omit=[_IS_NEW_COLUMN],
            sort_by=keys,
            inserted=count(_IS_NEW_COLUMN),
        )
        if carry_over_df is not None:
            load.carry_over(carry_over_df)
        if metrics["inserted"] or affected != set():
            load.commit(
                affected,
                paths_to_compact,
                **({} if batch_id is None else {"batch": str(batch_id)}),
            )
    return metrics["inserted"]


def upsert_by_key(
    table: Table, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> int:
    """Upsert whole rows by primary ``key``, keeping the batch's last row per key by ``order_by``.

    Unmatched existing rows are retained. Ordering columns not in the table schema are dropped.
    """
    schema = table.read().schema
    target_partitions = None
    deduped_df = keep_last_per_key(batch, key, order_by).drop(
        *(set(order_by) - set(schema.names))
    )
    if table.partitioning and table.version().paths:
        target_partitions = table.partitioning.partitions_of(
            align_batch_to_schema(batch, schema)
        )
    return replace_by_keys(
        table, deduped_df, key, deleting=batch, into=target_partitions
    )


def replace_time_window(
    table: Table, batch: DataFrame, column: str, window: TimeRange
) -> int:
    """Delete existing rows whose ``column`` falls within ``window``, then insert the batch.

    An empty batch clears the window. A batch with rows outside the window is rejected, because
    each rerun would duplicate them. Returns the number of rows inserted.
    """
    affected = boundary_partitions = None
    partitioning = table.partitioning
    if partitioning and partitioning.column == column and partitioning.days:
        # Partitions fully inside the window are dropped without being read.
        affected, boundary_partitions = partitioning.spans_of(window)
    with table.load() as load:
        retained_df = filter_outside_window(
            load.stored(boundary_partitions), column, window
        )
        metrics = load.write(
            _union_with_new_flag(
                align_batch_to_schema(batch, load.schema), retained_df
            ),
            omit=[_IS_NEW_COLUMN],
            gather=affected is None or len(affected) > _FEW_PARTITIONS_THRESHOLD,
            inserted=count(_IS_NEW_COLUMN),
            inside=count_if(window.contains(column)),
        )
        outside_count = metrics["inserted"] - metrics["inside"]
        if outside_count:
            raise ValueError(
                f"{outside_count} batch rows lie outside {window.start} to {window.end}"
            )
        load.commit(replacing=affected)
    return metrics["inserted"]


def _find_affected_partitions(
    keys: BatchKeys, matched_df: DataFrame, partitioning: Partitioning | None
) -> set[str] | None:
    """Return the partitions to rewrite when deleting ``keys``, or ``None`` for the whole table."""
    if keys.is_empty:
        return set()
    if "partitions" in keys.measured:
        return set(keys.measured["partitions"].split())
    # Reads only the key and partition columns.
    return partitioning and partitioning.partitions_of(matched_df)


def _is_batch_applied(load: Load, batch_id: int | None) -> bool:
    """Check for a replay of the last batch. An older ID implies a lost checkpoint and raises."""
    last_batch_id = int(load.base.notes.get("batch", -1))
    if batch_id is not None and batch_id < last_batch_id:
        raise ValueError(
            f"batch {batch_id} arrived after batch {last_batch_id} had been applied"
        )
    return batch_id == last_batch_id


def _union_with_new_flag(batch: DataFrame, retained_df: DataFrame) -> DataFrame:
    return union_batches([batch.withColumn(_IS_NEW_COLUMN, lit(True)), retained_df])
