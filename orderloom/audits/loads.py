"""Load audits: rows that are added, dropped, repaired or missed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from orderloom.functions.conversion import ColumnType, cast_outcome_sql
from orderloom.functions.measures import or_zero, sum_or_zero
from orderloom.functions.text import is_blank, is_missing, null_if_missing
from orderloom.operators.dedupe import keep_last_per_key
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import (
    is_deleted,
    select_line_fields,
    get_latest_documents,
)
from orderloom.operators.ranges import LOOKBACK_DAYS
from orderloom.operators.reshape import flatten_lines, is_first_order_row
from orderloom.schemas.spec import TableSpec
from orderloom.sinks.runs import JobRun
from orderloom.sources.exports import check_header_labels, summarise_exports

_CAST_OUTCOMES = ("converted", "missing", "unreadable", "overflowing")


def audit_export_files(files: DataFrame, specs: Mapping[str, TableSpec]) -> DataFrame:
    """Report each export file's record count and missing or extra header labels before loading.

    ``specs`` maps each ``export_kind`` to its table spec. The label columns are null for files
    that are unreadable or have no spec.
    """
    header_checks = {kind: check_header_labels(spec) for kind, spec in specs.items()}

    def format_labels(name: str) -> Column:
        cases = (
            when(col("export_kind") == kind, checks[name])
            for kind, checks in header_checks.items()
        )
        return array_join(coalesce(*cases), ",").alias(name)

    return summarise_exports(files).select(
        "file_id",
        "export_kind",
        col("summary.problem").isNull().alias("readable"),
        "summary.record_count",
        format_labels("missing_labels"),
        format_labels("extra_labels"),
        "summary.ignored_cells",
    )


def sales_load_counts(docs: DataFrame) -> DataFrame:
    """Count rows at each stage of the sales load, per landing date and warehouse."""
    projected_docs = docs.select(
        to_date("landed_at").alias("landed_on"),
        "warehouse_name",
        "trade_no",
        "is_delete",
        select_line_fields("sub_trade_id", "cost"),
    )
    is_active = ~is_deleted()
    return (
        flatten_lines(projected_docs, keep_lineless=True)
        .groupBy("landed_on", "warehouse_name")
        .agg(
            count_if(is_first_order_row()).alias("documents"),
            count_distinct("trade_no").alias("order_count"),
            count_if(col("line_pos").isNull()).alias("lineless_documents"),
            count("*").alias("flattened_rows"),
            count_if(~is_active).alias("deleted_rows"),
            count_if(is_active).alias("kept_rows"),
            count_if(is_active & is_blank("sub_trade_id")).alias("repaired_keys"),
            count_if(is_active & col("cost").isNull()).alias("unknown_costs"),
        )
    )


def simulate_replace_by_key(df: DataFrame, key_col: str = "trade_no") -> DataFrame:
    """Count the rows each successive run would load, replace by ``key_col`` or leave unchanged.

    This is a dry run: each run replaces exactly the rows from the key's previous run. Both window
    functions see one row per run in each partition, so partitions do not grow with the ledger.
    """
    key_counts = df.groupBy("run_id", null_if_missing(key_col).alias("key")).count()
    has_key = col("key").isNotNull()
    previous_count = when(
        has_key, lag("count").over(Window.partitionBy("key").orderBy("run_id"))
    )
    run_counts = (
        key_counts.withColumn("earlier", previous_count)
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("loaded_rows"),
            count("key").alias("distinct_keys"),
            count_if(has_key & col("earlier").isNull()).alias("new_keys"),
            or_zero(F.sum("earlier")).alias("replaced_rows"),
        )
    )
    running_total = F.sum(col("loaded_rows") - col("replaced_rows")).over(
        Window.orderBy("run_id")
    )
    return run_counts.withColumns(
        {
            "untouched_rows": running_total - col("loaded_rows"),
            "rows_after": running_total,
        }
    )


def find_stale_upserted_lines(ledger_rows: DataFrame) -> DataFrame:
    """Find lines that an upsert would retain although their order's latest run omits them."""
    line_keys = ["trade_no", "sub_trade_id"]
    keyed_rows = ledger_rows.filter(
        ~is_missing("trade_no") & ~is_missing("sub_trade_id")
    )
    lines = keyed_rows.select(*line_keys, "row_id", "run_id", "goods_no")
    latest_lines = keep_last_per_key(lines, line_keys, ["run_id", "row_id"])
    latest_runs = lines.groupBy("trade_no").agg(F.max("run_id").alias("latest_run_id"))
    return lookup_join(latest_lines, latest_runs, ["trade_no"], "inner").filter(
        "run_id < latest_run_id"
    )


def audit_casts(
    df: DataFrame,
    column_types: Mapping[str, ColumnType],
    group_cols: Sequence[str],
    id_col: str,
    run: JobRun,
) -> DataFrame:
    """Count converted, missing, unreadable and overflowing values per group and typed column.

    Values that fail to cast are written to the quarantine of ``run`` with their row id and raw text.
    """
    outcome_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("text"),
            expr(cast_outcome_sql(name, column_type)).alias("outcome"),
        )
        for name, column_type in column_types.items()
    ]
    outcomes = df.select(id_col, *group_cols, inline(array(*outcome_structs)))
    run.quarantine(
        "failed_cells", outcomes, col("outcome").isin("unreadable", "overflowing")
    )
    return outcomes.groupBy(*group_cols, "column_name").agg(
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in _CAST_OUTCOMES
        )
    )


def late_changes_missed(
    docs: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count orders last modified after leaving the sync's lookback window, per order date."""
    orders = get_latest_documents(docs, "trade_time", "is_delete", "payment")
    age_days = datediff("gmt_modified", "trade_time")
    is_missed = age_days > lookback_days
    return (
        orders.filter(age_days.isNotNull())
        .groupBy(to_date("trade_time").alias("order_date"))
        .agg(
            count("*").alias("order_count"),
            count_if(is_missed).alias("missed_orders"),
            count_if(is_missed & is_deleted()).alias("missed_deletions"),
            sum_or_zero(when(is_missed, col("payment"))).alias("missed_payment"),
            F.max(age_days).alias("max_age_days"),
        )
    )
