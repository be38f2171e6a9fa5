"""The sales detail table: one row per order line, with net amount, unit price, profit and margin.

It can be built from the order feed, from landed order documents or from its own CSV exports, and
loaded by snapshot or by upsert. See :mod:`orderloom.streaming.sales` for the streaming load.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date

from orderloom.functions.conversion import TIME
from orderloom.functions.text import STRINGIFIED_NULLS
from orderloom.functions.times import start_of_month
from orderloom.operators import conform
from orderloom.operators.merge import BatchKeys, split_into_batches
from orderloom.operators.orders import get_latest_documents
from orderloom.operators.reshape import LINES, is_first_order_row
from orderloom.operators.sales_rows import (
    ORDER_FIELDS,
    has_fate,
    is_recent,
    lacks_key,
    sales_inputs,
    sales_rows,
    table_rows,
)
from orderloom.plans.intake import ingest_feed, ingest_files
from orderloom.schemas.sales import SALES_DETAIL
from orderloom.schemas.spec import Field
from orderloom.scratch import Scratch
from orderloom.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import replace_snapshot, upsert_by_key
from orderloom.sinks.partitioning import Partitioning
from orderloom.sinks.runs import JobRun
from orderloom.sources.paging import extract_fetched_records
from orderloom.sources.responses import ORDER_FEED

# The subset of document fields needed to validate a line or trace it to its source.
_VALIDATION_FIELDS = (
    "trade_no",
    "trade_time",
    "trade_status",
    "gmt_modified",
    "is_delete",
    f"{LINES}.sub_trade_id",
    f"{LINES}.goods_no",
)


def sync_sales_orders(
    responses: DataFrame,
    database: Database,
    load_date: date,
    strict: bool = True,
    table: str = SALES_DETAIL.name,
) -> JobRun:
    """Overwrite the table with the orders in the landed ``responses`` of the order feed.

    Orders are deduplicated, keeping the first delivery. If a fetch is incomplete, ``strict`` mode
    fails without publishing; otherwise the partial data is published.
    """
    run = JobRun(database, "sales_order_sync")
    feed = ORDER_FEED.with_fields(ORDER_FIELDS)
    lineage_cols = ("fetch_id", "page_no", "record_pos")
    with Scratch(database.spark) as scratch:
        pages, fetched_pages = ingest_feed(responses, feed, run, scratch, strict)
        rows = sales_rows(
            extract_fetched_records(pages, fetched_pages, feed),
            lit(load_date),
            lineage_cols,
        )
        _audit_projected_rows(rows, lineage_cols, run)
        _publish_snapshot(table_rows(rows, [*lineage_cols, "line_pos"]), run, table)
    return run


def snapshot_sales_detail(
    docs: DataFrame, database: Database, load_date: date, table: str = SALES_DETAIL.name
) -> JobRun:
    """Overwrite the table with the current orders placed on ``load_date`` or the 30 days before."""
    run = JobRun(database, "sales_detail_snapshot")
    versions = sales_inputs(
        docs, "doc_id", fields=("trade_no", "gmt_modified", "trade_time")
    )
    with Scratch(database.spark) as scratch:
        latest_versions = get_latest_documents(versions, "trade_time").filter(
            is_recent(load_date)
        )
        latest_doc_ids = BatchKeys(latest_versions, ["doc_id"], scratch)

        def build_rows(fields: Sequence[str]) -> DataFrame:
            matched_docs = latest_doc_ids.matching(
                sales_inputs(docs, "doc_id", fields=fields)
            )
            orders = get_latest_documents(matched_docs, *matched_docs.columns)
            return sales_rows(orders, lit(load_date), ["doc_id"])

        _audit_projected_rows(build_rows(_VALIDATION_FIELDS), ["doc_id"], run)
        _publish_snapshot(table_rows(build_rows(ORDER_FIELDS)), run, table)
    return run


def reimport_sales_csv(
    files: DataFrame,
    database: Database,
    strict: bool = True,
    table: str = SALES_DETAIL.name,
) -> JobRun:
    """Rebuild the table from its exported CSV ``files``, which may have been edited since.

    Measures and the load date are kept as written, never recomputed. Rows are deduplicated by key,
    keeping the first by ``file_id`` and position in the file. If a file is unreadable, ``strict``
    mode fails without publishing.
    """
    run = JobRun(database, "sales_csv_reimport")
    with Scratch(database.spark) as scratch:
        records = ingest_files(files, SALES_DETAIL, run, scratch, strict).records.drop(
            "extras"
        )
        cleaned_rows = conform.nulls_to_blank(records, STRINGIFIED_NULLS)
        rows = conform.fill_surrogate_key(cleaned_rows, "record_no")
        run.quarantine(
            "rejected_rows",
            rows.withColumn(
                "failed_cells",
                conform.count_failed_conversions(rows, SALES_DETAIL.types),
            ),
            lacks_key(),
            repaired_keys=count_if("key_repaired"),
            failed_cells=F.sum("failed_cells"),
        )
        valid_rows = rows.filter(~lacks_key()).withColumn("fate", lit("loaded"))
        typed_rows = conform.cast_to_schema(valid_rows, SALES_DETAIL.types)
        _publish_snapshot(
            table_rows(conform.normalize_nulls(typed_rows), ["file_id", "record_no"]),
            run,
            table,
        )
    return run


def upsert_sales_detail(
    docs: DataFrame,
    database: Database,
    load_time: datetime,
    table: str = SALES_DETAIL.name,
) -> JobRun:
    """Upsert documents as full rows, one batch per month of ``landed_at``, oldest first.

    The most recently landed row is kept for each key. Deletions are skipped, and lines removed from
    an order remain in the table. Rows get their landing date and a ``dw_insert_time`` timestamp.
    """
    run = JobRun(database, "sales_detail_upsert_load")
    spec = SALES_DETAIL.extended(Field("dw_insert_time", type=TIME))
    target = database.table(table, spec.schema, Partitioning("data_date"))
    lineage_cols = ("landed_at", "doc_id")
    sort_cols = [*lineage_cols, "line_pos"]
    # Each task sorts its rows to stage them by month, and decoded rows take over ten times their
    # on-disk size. Rebalance so that the data per task is fixed instead of growing with the input.
    orders = sales_inputs(docs, *lineage_cols).hint("rebalance", "doc_id")
    rows = sales_rows(orders, to_date("landed_at"), lineage_cols)
    rows_with_metadata = conform.add_load_metadata(rows, dw_insert_time=load_time)
    with Scratch(database.spark) as scratch, default_settings(
        database.spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        rows_with_month = rows_with_metadata.withColumn(
            "month", start_of_month("landed_at")
        )
        staged = scratch.materialize(rows_with_month, "fate", "month")
        _audit_staged_rows(staged, run)
        for month_rows in split_into_batches(
            staged.filter(has_fate("loaded")), "month"
        ):
            batch = conform.select_ordered(month_rows, [*spec.names, *sort_cols])
            run.count(
                loads=1,
                published_rows=upsert_by_key(target, batch, spec.key, sort_cols),
            )
    return run


def _stage_counts() -> dict[str, Column]:
    return {
        "orders": count_if(is_first_order_row()),
        "flattened_rows": F.count("*"),
        "deleted_rows": count_if(has_fate("deleted")),
        "repaired_keys": count_if(~has_fate("deleted") & col("key_repaired")),
    }


def _audit_projected_rows(
    rows: DataFrame, lineage_cols: Sequence[str], run: JobRun
) -> None:
    """Record stage counts and quarantine rejected rows, projecting first to avoid storing wide rows."""
    audit_cols = (
        *lineage_cols,
        "line_pos",
        *SALES_DETAIL.key,
        "order_time",
        "trade_status",
        "goods_no",
    )
    projected_rows = rows.select(*audit_cols, "key_repaired", "fate")
    run.quarantine(
        "rejected_rows", projected_rows, has_fate("rejected"), **_stage_counts()
    )


def _audit_staged_rows(staged: DataFrame, run: JobRun) -> None:
    """Record stage counts and quarantine rejected rows from staged data partitioned by ``fate``."""
    counts = staged.agg(*(count.alias(name) for name, count in _stage_counts().items()))
    run.count(**counts.first().asDict())
    run.quarantine("rejected_rows", staged.filter(has_fate("rejected")))


def _publish_snapshot(rows: DataFrame, run: JobRun, table_name: str) -> None:
    """Overwrite, label and export the table, unless another job stores its history there."""
    table = run.database.table(table_name, SALES_DETAIL.schema)
    table.require_layout()
    table.offer_labelled(SALES_DETAIL.labels)
    run.count(published_rows=replace_snapshot(table, rows))
    if run.counts["published_rows"]:
        run.export(table.read(), SALES_DETAIL)
