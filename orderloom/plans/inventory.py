"""The four inventory snapshots, and the workflow that refreshes them together.

Each is fully overwritten, with the load time in ``updatetime``. Quantities are rounded half to even
to whole numbers, and monetary amounts have two decimal places. The stock tables are also exposed
with Chinese column labels.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from orderloom.operators.conform import cast_to_schema, conform, add_load_metadata
from orderloom.operators.joins import lookup_join
from orderloom.operators.reshape import union_batches
from orderloom.operators.stock import active_warehouse_codes, latest_pull
from orderloom.plans.intake import ingest_feed
from orderloom.schemas.inventory import CHANNELS, LOT_STOCK, ROUNDED_STOCK, TOTAL_STOCK
from orderloom.schemas.spec import TableSpec
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import replace_snapshot
from orderloom.sinks.progress import Progress
from orderloom.sinks.runs import JobRun
from orderloom.sources.extract import (
    RequestPolicy,
    PageReader,
    extract_feed,
    build_warehouse_fetches,
    build_full_feed_fetch,
)
from orderloom.sources.paging import audit_fetches, extract_fetched_records
from orderloom.sources.responses import STOCK_FEED, WAREHOUSE_FEED, Feed
from orderloom.sources.tables import read_tables

# Workflow steps in execution order, mapped to the table each one publishes.
STEPS = {
    "channel_snapshot": CHANNELS,
    "total_stock_snapshot": TOTAL_STOCK,
    "warehouse_stock_rounded_snapshot": ROUNDED_STOCK,
    "batch_stock_snapshot": LOT_STOCK,
}
_PULL_KEY = ("feed", "warehouse_code")


@dataclass(frozen=True)
class InventoryInputs:
    channels: DataFrame
    stock_pages: DataFrame
    stock_records: DataFrame
    lot_records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> InventoryInputs:
        return cls(
            *read_tables(spark, data_dir, *(field.name for field in fields(cls)))
        )


def snapshot_channels(
    channels: DataFrame,
    database: Database,
    load_time: datetime,
    spec: TableSpec = CHANNELS,
) -> JobRun:
    """Overwrite the sales channel list. Pass a different ``spec`` to load other master data."""
    return _publish_snapshot(
        channels, spec, JobRun(database, "channel_snapshot"), load_time
    )


def snapshot_total_stock(
    responses: DataFrame, database: Database, load_time: datetime, strict: bool = True
) -> JobRun:
    """Overwrite per-SKU stock with the ERP-reported totals from the landed feed responses."""
    run = JobRun(database, "total_stock_snapshot")
    feed = STOCK_FEED.for_table(TOTAL_STOCK)
    with Scratch(database.spark) as scratch:
        pages, pages_read = ingest_feed(
            responses.filter("feed = 'total'"), feed, run, scratch, strict
        )
        return _publish_snapshot(
            extract_fetched_records(pages, pages_read, feed),
            TOTAL_STOCK,
            run,
            load_time,
        )


def snapshot_rounded_stock(
    stock_records: DataFrame, database: Database, load_time: datetime
) -> JobRun:
    """Overwrite per-warehouse stock with the latest pull."""
    run = JobRun(database, "warehouse_stock_rounded_snapshot")
    return _publish_snapshot(latest_pull(stock_records), ROUNDED_STOCK, run, load_time)


def snapshot_lot_stock(
    lot_records: DataFrame, database: Database, load_time: datetime
) -> JobRun:
    """Overwrite per-lot stock, adding the remaining shelf life in days and as a percentage."""
    days_left = datediff("expiry_date", lit(load_time.date()))
    shelf_life = datediff("expiry_date", "production_date")
    days_left_pct = when(
        shelf_life > 0, days_left.cast("decimal(10,0)") * 100 / shelf_life
    )
    lots = lot_records.withColumns(
        {"days_left": days_left, "days_left_pct": days_left_pct}
    )
    return _publish_snapshot(
        lots, LOT_STOCK, JobRun(database, "batch_stock_snapshot"), load_time
    )


def pull_inventory(
    reader: PageReader,
    database: Database,
    load_time: datetime,
    strict: bool = True,
    request_policy: RequestPolicy = RequestPolicy(),
    fetch_plan: DataFrame | None = None,
) -> JobRun:
    """Fetch the warehouse list, then fetch and publish per-warehouse stock and stock totals.

    Responses are saved in the run's folder, and the ``pulls`` report summarizes each pull. If
    ``strict``, nothing is published when a fetch is incomplete. Each pull is one fetch, unless
    ``fetch_plan`` lists the fetches that the service supports. Fetches for warehouses missing
    from the warehouse list are never requested.
    """
    spark = database.spark
    run = JobRun(database, "inventory_feed_sync")
    stock_feed = STOCK_FEED.for_table(ROUNDED_STOCK)
    with Scratch(spark) as scratch:

        def fetch_and_ingest(
            name: str, fetches: DataFrame, feed: Feed
        ) -> tuple[DataFrame, DataFrame]:
            responses = extract_feed(
                fetches, feed, reader, (run.folder / name).path, request_policy
            )
            return ingest_feed(responses, feed, run, scratch, strict)

        warehouse_result = fetch_and_ingest(
            "warehouse_pages",
            build_full_feed_fetch(spark, "warehouse_list"),
            WAREHOUSE_FEED,
        )
        warehouse_codes = active_warehouse_codes(
            parse_warehouse_list(
                extract_fetched_records(*warehouse_result, WAREHOUSE_FEED)
            )
        )
        totals_fetch = build_full_feed_fetch(spark, "total")
        pulls = scratch.materialize(
            build_warehouse_fetches(warehouse_codes).union(totals_fetch)
        )
        if fetch_plan is not None:
            fetch_plan = lookup_join(
                fetch_plan,
                pulls.select(*_PULL_KEY),
                _PULL_KEY,
                "left_semi",
                nulls_match=True,
            )
        pages, pages_read = fetch_and_ingest(
            "stock_pages", pulls if fetch_plan is None else fetch_plan, stock_feed
        )
        records = extract_fetched_records(pages, pages_read, stock_feed, *_PULL_KEY)
        run.report("pulls", _summarize_pulls(pulls, pages, pages_read, records))
        for feed, spec in (("warehouse", ROUNDED_STOCK), ("total", TOTAL_STOCK)):
            _publish_snapshot(records.filter(col("feed") == feed), spec, run, load_time)
    return run


def parse_warehouse_list(records: DataFrame) -> DataFrame:
    """Cast warehouse list feed records to the schema of the landed ``warehouses`` table."""
    spec = TableSpec.from_schema("warehouses", WAREHOUSE_FEED.record)
    return cast_to_schema(records.select(spec.names), spec.types)


def refresh_inventory(
    inputs: InventoryInputs,
    database: Database,
    load_time: datetime,
    strict: bool = True,
) -> None:
    """Run the four snapshots in order. If a step raises, the remaining steps do not run.

    Rerunning with the same ``load_time`` resumes from the failed step.
    """
    jobs = (
        partial(snapshot_channels, inputs.channels),
        partial(snapshot_total_stock, inputs.stock_pages, strict=strict),
        partial(snapshot_rounded_stock, inputs.stock_records),
        partial(snapshot_lot_stock, inputs.lot_records),
    )
    progress = _get_refresh_progress(database, load_time)
    attempt = progress.begin_attempt()
    finished = progress.finished()
    for step, job in zip(STEPS, jobs):
        if step not in finished:
            job(database, load_time)
            progress.finish(step, attempt)


def get_inventory_status(database: Database, load_time: datetime) -> DataFrame:
    """Return each refresh step's successful attempt, if any, and its table's current totals."""
    finished = _get_refresh_progress(database, load_time).finished()

    def get_step_status(step_no: int, step: str, spec: TableSpec) -> DataFrame:
        quantity = F.sum("stock_qty") if "stock_qty" in spec.names else lit(None)
        return (
            database.table(spec.name, spec.schema)
            .read()
            .agg(
                lit(step_no).alias("step_no"),
                lit(step).alias("step_name"),
                lit(finished.get(step)).cast("int").alias("attempt"),
                count("*").alias("row_count"),
                quantity.cast("decimal(28,0)").alias("stock_qty"),
            )
        )

    return union_batches(
        get_step_status(n, *step) for n, step in enumerate(STEPS.items(), start=1)
    )


def _summarize_pulls(
    pulls: DataFrame, pages: DataFrame, pages_read: DataFrame, records: DataFrame
) -> DataFrame:
    fetch_to_pull = pages.select("fetch_id", *_PULL_KEY).distinct()
    fetches = audit_fetches(pages, pages_read).join(fetch_to_pull, "fetch_id")
    amounts = conform(
        records, ROUNDED_STOCK.narrowed("stock_qty", "stock_value"), keep=_PULL_KEY
    )
    summary_inputs = (
        pulls.select(*_PULL_KEY),
        fetches.select(*_PULL_KEY, "complete"),
        amounts.withColumn("is_record", lit(True)),
    )
    return (
        union_batches(summary_inputs)
        .groupBy(*_PULL_KEY)
        .agg(
            count("complete").alias("fetches"),
            count_if(~col("complete")).alias("broken_fetches"),
            count("is_record").alias("row_count"),
            F.sum("stock_qty").alias("stock_qty"),
            F.sum("stock_value").alias("stock_value"),
        )
    )


def _get_refresh_progress(database: Database, load_time: datetime) -> Progress:
    return Progress(database, f"inventory_{load_time:%Y%m%dT%H%M%S}")


def _publish_snapshot(
    df: DataFrame, spec: TableSpec, run: JobRun, load_time: datetime
) -> JobRun:
    table = run.database.table(spec.name, spec.schema)
    if any(field.label for field in spec.fields):
        table.offer_labelled(spec.labels)
    batch = conform(add_load_metadata(df, updatetime=load_time), spec)
    run.count(published_rows=replace_snapshot(table, batch))
    return run
