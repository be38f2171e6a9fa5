"""Append-only streams: parsed orders, deduplicated order versions and stale ledger rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, to_date

from orderloom.functions.conversion import INTEGER, TIME, parse_column
from orderloom.operators.orders import element_count, is_deleted
from orderloom.operators.reshape import LINES
from orderloom.scratch import Scratch
from orderloom.session import default_settings
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import append_rows
from orderloom.sources.responses import (
    ORDER_FEED,
    is_valid_response,
    explode_page_records,
    unwrap_pages,
)
from orderloom.streaming.dedupe import deduplicate_stream
from orderloom.streaming.runner import (
    append_to_tables,
    for_each_batch,
    get_stream_join_settings,
)

# Deduplication key: documents that match on these fields are the same version of an order.
VERSION_FIELDS = ("trade_no", "gmt_modified", "trade_status", "is_delete", "payment")
CHANGE_FIELDS = ("doc_id", "trade_no", "gmt_modified", "trade_status", "is_delete")

_FEED = ORDER_FEED.with_fields(
    ["trade_no", "trade_id", "gmt_modified", "is_delete", f"{LINES}.sub_trade_id"]
)
# The salt is part of the join's state key, so this value cannot change for an existing job.
_SALT_BUCKETS = 8


def ingest_order_pages(
    responses: DataFrame, database: Database, every: str | None = None
) -> DataFrame:
    """Parse incoming responses into ``landed_orders``; invalid ones go to ``failed_responses``."""
    pages = unwrap_pages(responses, _FEED)
    orders_table = database.table("landed_orders", _extract_orders(pages).schema)
    failures_table = database.table(
        "failed_responses", pages.select(*responses.columns, "reason").schema
    )

    def process_batch(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        parsed = scratch.materialize(batch)
        append_rows(orders_table, _extract_orders(parsed), batch_id)
        append_rows(
            failures_table,
            parsed.filter(~is_valid_response()).select(*responses.columns, "reason"),
            batch_id,
        )

    for_each_batch(database, orders_table.name, pages, process_batch, every)
    return orders_table.read()


def pass_distinct_versions(
    docs: DataFrame, database: Database, every: str | None = None
) -> DataFrame:
    """Append each order version once, dropping duplicates no matter how late they arrive."""
    versions = deduplicate_stream(docs.select(*VERSION_FIELDS))
    append_to_tables(database, {"order_versions": versions}, every)
    return database.read("order_versions")


def flag_stale_ledger_rows(
    ledger_rows: DataFrame,
    docs: DataFrame,
    sync_runs: DataFrame,
    database: Database,
    every: str | None = None,
    lookahead: timedelta = timedelta(days=7),
) -> DataFrame:
    """Join each exported ledger row to its order's changes within ``lookahead`` after the export.

    ``sync_runs`` is static. Each document is first matched to the runs whose lookahead window
    contains it, so the stream-stream join is a pure equi-join: documents that match no run never
    enter the state store, and every key match is an output row. An order's ledger rows are salted
    across several state partitions. A change is replicated only to the salts those rows use, so it
    is never replicated more times than it appears in the output.
    """
    modified_at = col("gmt_modified")
    window_end = col("run_at") + lit(lookahead)
    days = sequence(to_date("run_at"), to_date(window_end))
    run_days = (
        sync_runs.select("run_id", "run_at").distinct().withColumn("day", explode(days))
    )
    is_same_day = to_date(modified_at) == col("day")
    in_run_window = (
        is_same_day & (modified_at > col("run_at")) & (modified_at <= window_end)
    )
    matched_docs = docs.select(*CHANGE_FIELDS).join(
        run_days, in_run_window, "left_semi"
    )
    distinct_docs = deduplicate_stream(
        matched_docs.withColumn("deleted", is_deleted()).drop("is_delete")
    )
    changes = distinct_docs.join(run_days, in_run_window)
    salt = pmod(F.hash("row_id"), _SALT_BUCKETS).alias("salt")
    salted_ledger_rows = ledger_rows.select("row_id", "run_id", "trade_no", salt)
    salts_in_use = deduplicate_stream(salted_ledger_rows.drop("row_id"))
    salted_changes = changes.join(salts_in_use, ["trade_no", "run_id"])
    stale_rows = salted_ledger_rows.join(salted_changes, ["trade_no", "run_id", "salt"])
    output_columns = (
        "doc_id",
        "trade_no",
        "run_at",
        "gmt_modified",
        "trade_status",
        "deleted",
    )
    with default_settings(database.spark, get_stream_join_settings(database.spark)):
        append_to_tables(
            database,
            {"stale_ledger_rows": stale_rows.select("row_id", *output_columns)},
            every,
        )
    return database.read("stale_ledger_rows")


def _extract_orders(pages: DataFrame) -> DataFrame:
    return explode_page_records(pages, _FEED, "response_id").select(
        "response_id",
        col("record_pos").alias("order_pos"),
        "trade_no",
        "trade_id",
        parse_column("gmt_modified", TIME).alias("gmt_modified"),
        parse_column("is_delete", INTEGER).alias("is_delete"),
        element_count(LINES).alias("line_count"),
    )
