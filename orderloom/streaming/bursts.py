"""Detect bursts of orders from the same customer as candidates for a consolidated shipment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lag, lit, sequence, when

from orderloom.functions.text import has_text
from orderloom.functions.times import floor_time
from orderloom.operators.joins import lookup_join
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import append_rows, replace_by_keys
from orderloom.sinks.partitioning import Partitioning
from orderloom.streaming.runner import for_each_batch

EVENT_FIELDS = ("customer_code", "trade_no", "trade_time")
# An inactivity gap of at least this many minutes ends a session.
GAP_MINUTES = 30

_GAP = timedelta(minutes=GAP_MINUTES)
_CUSTOMER_KEY = ["customer_code"]
_SLOT_KEY = [*_CUSTOMER_KEY, "slot"]
_SESSION_SCHEMA = (
    "customer_code string, first_order_time timestamp_ntz, last_order_time timestamp_ntz,"
    " order_count bigint"
)


def sessionize_orders(events: DataFrame) -> DataFrame:
    """Group each customer's orders into sessions and count the distinct orders per session.

    Time slots are as long as the gap, so orders in one slot always share a session and only slots
    need comparing. This limits skew: a customer has at most 48 slots per day, even a hot key such
    as the walk-in customer code.
    """
    slotted_events = _with_time_slot(events)
    slot_bounds = slotted_events.groupBy(*_SLOT_KEY).agg(
        F.min("trade_time").alias("earliest"), F.max("trade_time").alias("latest")
    )
    customer_window = Window.partitionBy(*_CUSTOMER_KEY).orderBy("slot")
    continues_session = (
        col("earliest") - lag("latest").over(customer_window) < lit(_GAP)
    ).eqNullSafe(True)
    session_starts = slot_bounds.withColumn(
        "start", when(~continues_session, col("earliest"))
    ).select(
        *_CUSTOMER_KEY,
        "slot",
        F.max("start").over(customer_window).alias("first_order_time"),
    )
    return (
        lookup_join(slotted_events, session_starts, _SLOT_KEY, "inner")
        .groupBy(*_CUSTOMER_KEY, "first_order_time")
        .agg(
            F.max("trade_time").alias("last_order_time"),
            count_distinct("trade_no").alias("order_count"),
        )
    )


def detect_order_bursts(
    docs: DataFrame, database: Database, every: str | None = None
) -> DataFrame:
    """Maintain the ``order_bursts`` view of sessions with at least two distinct orders.

    A late-arriving order may merge two sessions, so all events are retained. Each micro-batch
    recomputes only the sessions its events could affect, and reads only the weekly event
    partitions that cover those sessions.
    """
    event_stream = docs.select(*EVENT_FIELDS).filter(has_text("customer_code")).dropna()
    events = database.table(
        "order_events", event_stream.schema, Partitioning("trade_time", days=7)
    )
    sessions = database.table(
        "order_sessions", _SESSION_SCHEMA, Partitioning("last_order_time", days=7)
    )
    database.create_view(
        "order_bursts", f"SELECT * FROM {sessions.qualified_name} WHERE order_count > 1"
    )

    def process_batch(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        new_events = scratch.materialize(batch.distinct())
        min_trade_time = new_events.agg(F.min("trade_time")).first()[0]
        if not min_trade_time:
            return
        affected_sessions = scratch.materialize(
            _find_candidate_sessions(
                sessions.read_since(min_trade_time - _GAP), new_events
            )
        )
        affected_slots = _explode_session_slots(affected_sessions, timedelta(0))
        partitions = events.partitioning.partitions_of(
            affected_slots.selectExpr("slot AS trade_time")
        )
        existing_events = lookup_join(
            _with_time_slot(events.read_partitions(partitions)),
            affected_slots,
            _SLOT_KEY,
            "left_semi",
        )
        recomputed_sessions = sessionize_orders(
            new_events.unionByName(existing_events.drop("slot"))
        )
        append_rows(events, new_events, batch_id)
        replace_by_keys(
            sessions,
            recomputed_sessions,
            [*_CUSTOMER_KEY, "last_order_time"],
            deleting=affected_sessions,
        )

    for_each_batch(database, sessions.name, event_stream, process_batch, every)
    return database.read("order_bursts")


def _with_time_slot(events: DataFrame) -> DataFrame:
    return events.withColumn("slot", floor_time("trade_time", GAP_MINUTES))


def _explode_session_slots(sessions: DataFrame, margin: timedelta) -> DataFrame:
    """Explode each session into one row per time slot within ``margin`` of it.

    With a zero margin, a customer's sessions never share a slot.
    """
    bounds = {
        "start": col("first_order_time") - margin,
        "end": col("last_order_time") + margin,
    }
    slots = sequence(*(floor_time(bound, GAP_MINUTES) for bound in bounds), lit(_GAP))
    return sessions.withColumns(bounds).withColumn("slot", explode(slots)).drop(*bounds)


def _find_candidate_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the sessions that any of ``events`` could fall within or extend."""
    event_slots = _with_time_slot(events).select(*_SLOT_KEY).distinct()
    return (
        lookup_join(
            _explode_session_slots(sessions, _GAP), event_slots, _SLOT_KEY, "left_semi"
        )
        .drop("slot")
        .distinct()
    )
