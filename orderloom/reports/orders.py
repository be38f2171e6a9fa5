"""Order reports: status history, line changes, refunds and linked orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    inline,
    lag,
    lead,
    max_by,
    posexplode,
    row_number,
    split,
    struct,
    transform,
    trim,
    when,
)

from orderloom.functions.measures import AMOUNT_TYPE, change_type, or_zero, sum_amounts
from orderloom.functions.text import is_missing
from orderloom.functions.times import floor_time
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import (
    REFUND_CLAIMS,
    get_current_lines,
    get_current_orders,
    is_deleted,
    is_refunded,
    select_line_fields,
    get_order_versions,
)
from orderloom.operators.reshape import LINES, flatten_lines
from orderloom.operators.sequences import boundary_partition_key, with_previous_row
from orderloom.scratch import materialize


def build_status_history(docs: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping validity periods for each order's status and delete flag.

    Consecutive versions with the same state are first collapsed into runs within each hour. Only
    an hour's first and last run can be part of a longer period, so only those are merged per order.
    """
    state = struct("trade_status", is_deleted().alias("deleted")).alias("state")
    state_changed = ~col("state").eqNullSafe(col("state_before"))
    hour_window = Window.partitionBy("trade_no", "hour").orderBy("gmt_modified")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = get_order_versions(docs, state).withColumn(
        "hour", floor_time("gmt_modified", 60)
    )
    numbered_versions = versions.withColumns(
        {
            "state_before": lag("state").over(hour_window),
            "number": row_number().over(hour_window),
            "past_last": count("*").over(full_hour_window) + 1,
        }
    )
    runs = numbered_versions.filter(state_changed).withColumns(
        {
            "until": lead("gmt_modified").over(hour_window),
            "versions": coalesce(lead("number").over(hour_window), "past_last")
            - col("number"),
        }
    )
    is_boundary = (col("number") == 1) | col("until").isNull()
    boundary_window = Window.partitionBy("trade_no", "lane").orderBy("gmt_modified")
    linked_runs = runs.withColumn(
        "lane", boundary_partition_key(col("hour"), is_boundary)
    ).withColumns(
        {
            "state_before": coalesce(
                "state_before", lag("state").over(boundary_window)
            ),
            "until": coalesce("until", lead("gmt_modified").over(boundary_window)),
        }
    )
    period_start = F.max(when(state_changed, col("gmt_modified"))).over(boundary_window)
    return (
        linked_runs.withColumn("valid_from", period_start)
        .groupBy(
            "trade_no", "lane", "valid_from", "state.trade_status", "state.deleted"
        )
        .agg(
            max_by("until", "gmt_modified").alias("valid_to"),
            F.sum("versions").alias("version_count"),
        )
        .select(
            "trade_no",
            "valid_from",
            "valid_to",
            "trade_status",
            "deleted",
            "version_count",
        )
    )


def detect_line_changes(docs: DataFrame) -> DataFrame:
    """Return the goods added, removed or changed in quantity by each order version."""
    versions = get_order_versions(docs, select_line_fields("goods_no", "sell_count"))
    version_pairs = with_previous_row(versions, ["trade_no"], "gmt_modified", LINES)
    old_lines = col(f"previous.{LINES}")
    new_lines = col(LINES)
    key_cols = ("trade_no", "gmt_modified")
    lines = (
        version_pairs.filter(
            col("previous").isNotNull() & ~old_lines.eqNullSafe(new_lines)
        )
        .select(
            *key_cols,
            "lane",
            posexplode(array(old_lines, new_lines)).alias("side", "lines"),
        )
        .select(*key_cols, "lane", "side", inline("lines"))
    )
    old_qty, new_qty = (
        sum_amounts(when(col("side") == side, or_zero("sell_count"))) for side in (0, 1)
    )
    return (
        lines.groupBy(*key_cols, "lane", "goods_no")
        .agg(old_qty.alias("old_qty"), new_qty.alias("new_qty"))
        .filter("old_qty IS DISTINCT FROM new_qty")
        .withColumn("change_type", change_type("old_qty", "new_qty"))
        .select(*key_cols, "goods_no", "change_type", "old_qty", "new_qty")
    )


def refund_lines(docs: DataFrame) -> DataFrame:
    """Return current lines with a refund claim, including its amount and first-seen time."""
    has_refund_claim = col("refund_status").isin(*REFUND_CLAIMS)
    line_fields = ["goods_no", "refund_status"]
    first_claims = (
        flatten_lines(
            docs.select("trade_no", "gmt_modified", select_line_fields(*line_fields))
        )
        .filter(has_refund_claim)
        .groupBy("trade_no", "goods_no")
        .agg(F.min("gmt_modified").alias("first_seen"))
    )
    lines = get_current_lines(
        docs, ["shop_name", "trade_time"], [*line_fields, "net"]
    ).filter(has_refund_claim)
    refunded_amount = when(is_refunded(), col("net")).otherwise(0).cast(AMOUNT_TYPE)
    return lookup_join(
        lines, first_claims, ["trade_no", "goods_no"], nulls_match=True
    ).select(
        "trade_no",
        "line_pos",
        "shop_name",
        *line_fields,
        col("net").alias("claimed_amount"),
        refunded_amount.alias("refunded_amount"),
        "first_seen",
        datediff("first_seen", "trade_time").alias("days_to_claim"),
    )


def group_linked_orders(docs: DataFrame) -> DataFrame:
    """Group orders that share an online order number, directly or transitively.

    These links come from order splits and merges. Each order is connected only to the minimum
    ``trade_no`` for each of its online numbers. This gives the same connected components as
    linking all pairs, with just one edge per reference.
    """
    raw_numbers = concat_ws(",", "online_trade_no", f"{LINES}.source_trade_no")
    online_numbers = array_distinct(
        transform(split(raw_numbers, ","), lambda x: trim(x))
    )
    orders_with_numbers = get_current_orders(docs, online_numbers.alias("numbers"))
    orders = materialize(orders_with_numbers.select("trade_no", "numbers"))
    references = orders.select("trade_no", explode("numbers").alias("number"))
    references = references.filter(~is_missing("number"))
    shared_numbers = (
        references.groupBy("number")
        .agg(F.min("trade_no").alias("least"), count("*").alias("orders"))
        .filter("orders > 1")
    )
    edges = lookup_join(references, shared_numbers, ["number"], "inner").select(
        "trade_no", "least"
    )
    roots = connected_components(edges).withColumnRenamed("node", "trade_no")
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("others")
    )
    order_groups = orders.join(roots, "trade_no", "left").select(
        "trade_no", coalesce("root", "trade_no").alias("group_id")
    )
    return lookup_join(order_groups, group_sizes, ["group_id"]).select(
        "trade_no", "group_id", (or_zero("others") + 1).alias("group_size")
    )
