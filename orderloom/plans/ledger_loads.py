"""Load exported ledger rows by key rather than by time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderloom.functions.conversion import AMOUNT, BIGINT
from orderloom.functions.text import is_blank, is_missing
from orderloom.operators.conform import conform
from orderloom.operators.dedupe import keep_first_per_collated_key
from orderloom.operators.merge import split_into_batches
from orderloom.schemas.spec import Field, TableSpec
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import replace_by_keys
from orderloom.sinks.partitioning import Partitioning
from orderloom.sinks.runs import JobRun

LINE_KEY = ("trade_no", "sub_trade_id")

LEDGER_LINES = TableSpec(
    "ledger_lines",
    (
        Field("row_id", type=BIGINT),
        Field("run_id", type=BIGINT),
        Field("trade_no"),
        Field("sub_trade_id"),
        Field("goods_no"),
        Field("sales_amount", type=AMOUNT),
        Field("refund_status"),
    ),
)


def replace_ledger_orders(
    ledger_rows: DataFrame,
    database: Database,
    keys: Sequence[str] = ("trade_no",),
    spec: TableSpec = LEDGER_LINES,
) -> JobRun:
    """Load one batch per run, oldest first, replacing all existing rows that match on ``keys``.

    The table is partitioned by run. Only consecutive exports overlap, so a batch rewrites few
    partitions regardless of the length of the history.
    """
    if not keys:
        raise ValueError("name at least one key column")
    run = JobRun(database, "replace_by_keys")
    table = database.table(spec.name, spec.schema, Partitioning("run_id"))
    with Scratch(database.spark) as scratch:
        staged = scratch.materialize(conform(ledger_rows, spec), "run_id")
        for batch in split_into_batches(staged, "run_id"):
            run.count(batches=1, published_rows=replace_by_keys(table, batch, keys))
    return run


def enforce_ledger_key(ledger_rows: DataFrame, run: JobRun) -> DataFrame:
    """Deduplicate each export run by order and line id, keeping the first row.

    Keys are case- and accent-insensitive. Rows with a missing or blank key are quarantined in ``run``.
    """
    has_invalid_key = lit(False)
    for name in LINE_KEY:
        has_invalid_key |= is_missing(name) | is_blank(name)
    run.quarantine("rows_without_key", ledger_rows, has_invalid_key)
    return keep_first_per_collated_key(
        ledger_rows.filter(~has_invalid_key), ["run_id", *LINE_KEY], ["row_id"]
    )
