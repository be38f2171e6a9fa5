"""Streaming order monitoring: hourly counts and overdue shipment alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, max_by, struct

from orderloom.functions.times import floor_time, timestamp_ntz_literal, seconds_between
from orderloom.operators.orders import VERSION_ORDER, is_cancelled, is_deleted
from orderloom.operators.reshape import union_batches
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import merge_batch, replace_by_keys
from orderloom.sinks.partitioning import Partitioning
from orderloom.streaming.dedupe import deduplicate_stream
from orderloom.streaming.runner import for_each_batch

_ALERT_FIELDS = ("trade_no", "warehouse_name", "trade_status", "last_ship_time")

# Order document fields required by each job.
HOURLY_FIELDS = ("trade_no", "shop_name", "trade_time", "landed_at")
OVERDUE_FIELDS = (
    *_ALERT_FIELDS,
    *VERSION_ORDER,
    "landed_at",
    "pay_time",
    "consign_time",
    "is_delete",
)


def count_hourly_orders(
    docs: DataFrame,
    database: Database,
    every: str | None = None,
    late_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Maintain counts of documents and distinct orders per channel and order hour.

    Streaming aggregations do not support distinct counts, so the documents are unioned with a
    deduplicated order stream. Each micro-batch rewrites only the affected weekly partitions.
    """
    group_keys = ["shop_name", "hour_start"]
    hourly_df = docs.withColumn("hour_start", floor_time("trade_time", 60)).dropna(
        subset="trade_time"
    )
    is_late = col("landed_at") - col("trade_time") > lit(late_after)
    documents_df = hourly_df.select(*group_keys, "landed_at", is_late.alias("is_late"))
    distinct_orders_df = deduplicate_stream(hourly_df.select(*group_keys, "trade_no"))
    counts_df = (
        union_batches([documents_df, distinct_orders_df])
        .groupBy(*group_keys)
        .agg(
            count("landed_at").alias("documents"),
            count("trade_no").alias("order_count"),
            count_if("is_late").alias("late_documents"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    table = database.table(
        "hourly_orders", counts_df.schema, Partitioning("hour_start", days=7)
    )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        replace_by_keys(
            table, scratch.materialize(batch_df), group_keys, nulls_match=True
        )

    for_each_batch(database, table.name, counts_df, process_batch, every)
    return table.read()


def alert_overdue_shipments(
    docs: DataFrame, database: Database, every: str | None = None
) -> DataFrame:
    """Maintain a table of paid, unshipped orders that are past their shipping deadline.

    Deadlines are evaluated as of the latest ``landed_at`` seen. Streaming state tracks the latest
    version of each order, and a small table holds the orders awaiting shipment. That table is
    rechecked after every micro-batch, so an alert fires even if the order is never updated again.
    """
    is_paid_unshipped = col("pay_time").isNotNull() & col("consign_time").isNull()
    state = struct(
        *_ALERT_FIELDS,
        (is_paid_unshipped & ~is_cancelled() & ~is_deleted()).alias("awaits"),
    )
    latest_df = docs.groupBy("trade_no").agg(
        max_by(state, struct(*VERSION_ORDER)).alias("state"),
        F.max("landed_at").alias("landed_at"),
    )
    schema = docs.select(*_ALERT_FIELDS).schema
    pending_table = database.table("awaiting_shipment", schema)
    alerts_table = database.table(
        "overdue_shipments", f"{schema.toDDL()}, seconds_overdue bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        changed_df = scratch.materialize(batch_df.select("state.*", "landed_at"))
        pending_df = changed_df.filter("awaits").select(*_ALERT_FIELDS)
        replace_by_keys(pending_table, pending_df, ["trade_no"], deleting=changed_df)
        max_landed_at = changed_df.agg(F.max("landed_at")).first()[0]
        if max_landed_at:
            previous_as_of = alerts_table.version().notes.get("clock")
            as_of = (
                max(max_landed_at, datetime.fromisoformat(previous_as_of))
                if previous_as_of
                else max_landed_at
            )
            overdue_df = _filter_overdue(pending_table.read(), as_of)
            merge_batch(
                alerts_table,
                batch_id,
                lambda existing_df: overdue_df,
                clock=as_of.isoformat(),
            )

    for_each_batch(database, alerts_table.name, latest_df, process_batch, every)
    return alerts_table.read()


def _filter_overdue(pending_df: DataFrame, as_of: datetime) -> DataFrame:
    seconds = seconds_between("last_ship_time", timestamp_ntz_literal(as_of))
    return pending_df.filter(seconds > 0).withColumn(
        "seconds_overdue", floor(seconds).cast("long")
    )
