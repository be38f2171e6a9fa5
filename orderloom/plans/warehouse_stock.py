"""The warehouse stock snapshot: one row per warehouse and SKU, fully overwritten by every load."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    explode,
    lower,
    sort_array,
)
from pyspark.sql.types import DoubleType, LongType, StringType

from orderloom.functions.conversion import NUMBER_PATTERN, TEXT, ColumnType
from orderloom.functions.measures import or_zero
from orderloom.functions.text import null_if_missing
from orderloom.operators.conform import (
    conform,
    count_failed_conversions,
    add_load_metadata,
)
from orderloom.operators.merge import infer_new_column_type
from orderloom.operators.reshape import discover_columns, union_batches
from orderloom.operators.stock import active_warehouse_codes, restrict_to_warehouses
from orderloom.plans.intake import ingest_feed, ingest_files
from orderloom.schemas.inventory import WAREHOUSE_STOCK
from orderloom.schemas.spec import Field, TableSpec
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import replace_snapshot
from orderloom.sinks.runs import JobRun
from orderloom.sources.exports import Exports
from orderloom.sources.paging import extract_fetched_records
from orderloom.sources.responses import STOCK_FEED

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(\.0+)? *\z"
# Extra columns that hold codes, which would lose their leading zeros if inferred as numeric.
CODE_COLUMNS = {"bin_code": TEXT}


def sync_warehouse_stock(
    responses: DataFrame,
    warehouses: DataFrame,
    database: Database,
    load_date: date,
    strict: bool = True,
    table: str = WAREHOUSE_STOCK.name,
) -> JobRun:
    """Overwrite and export the snapshot from the landed ``responses`` of the active warehouses.

    Reports ``records_per_warehouse``. If a fetch is incomplete, ``strict`` mode fails without
    publishing.
    """
    run = JobRun(database, "warehouse_stock_sync")
    codes = active_warehouse_codes(warehouses)
    active_responses = restrict_to_warehouses(
        responses.filter("feed = 'warehouse'"), codes
    )
    target = database.table(table, WAREHOUSE_STOCK.schema)
    target.offer_labelled(WAREHOUSE_STOCK.labels)
    feed = STOCK_FEED.for_table(WAREHOUSE_STOCK)
    with Scratch(database.spark) as scratch:
        pages, fetched_pages = ingest_feed(active_responses, feed, run, scratch, strict)
        run.report(
            "records_per_warehouse",
            _count_records_per_warehouse(codes, pages, fetched_pages),
        )
        records = add_load_metadata(
            extract_fetched_records(pages, fetched_pages, feed), data_date=load_date
        )
        run.count(
            published_rows=replace_snapshot(target, conform(records, WAREHOUSE_STOCK))
        )
    if run.counts["published_rows"]:
        run.export(target.read(), WAREHOUSE_STOCK)
    return run


def import_stock_files(
    files: DataFrame,
    database: Database,
    load_date: date,
    strict: bool = True,
    extra_types: Mapping[str, ColumnType] = CODE_COLUMNS,
    table: str = WAREHOUSE_STOCK.name,
) -> JobRun:
    """Overwrite the snapshot from exported workbooks and CSV files, dated ``load_date``.

    New columns are added to the schema under their header names, with types taken from
    ``extra_types`` or else inferred from the values in all files. Cells that fail conversion are
    loaded as null and their rows are copied to the quarantine. If a file is unreadable or has none
    of the stock labels, ``strict`` mode fails without publishing.
    """
    run = JobRun(database, "stock_file_import")
    target = database.table(table, WAREHOUSE_STOCK.schema)
    with Scratch(database.spark) as scratch:
        exports = ingest_files(files, WAREHOUSE_STOCK, run, scratch, strict)
        existing_spec = TableSpec.from_schema(table, target.read().schema)
        raw_rows, spec = _expand_extra_columns(exports, existing_spec, extra_types)
        raw_rows = add_load_metadata(raw_rows, data_date=load_date)
        run.quarantine(
            "rows_with_failed_cells",
            raw_rows.withColumn(
                "failed_cells", count_failed_conversions(raw_rows, spec.types)
            ),
            col("failed_cells") > 0,
            failed_cells=F.sum("failed_cells"),
        )
        batch = conform(raw_rows, spec)
        run.count(published_rows=replace_snapshot(target, batch, new_types=spec.types))
    return run


def _count_records_per_warehouse(
    codes: DataFrame, pages: DataFrame, fetched_pages: DataFrame
) -> DataFrame:
    record_counts = (
        pages.join(fetched_pages, "response_id", "left_semi")
        .groupBy("warehouse_code")
        .agg(F.sum("record_count").alias("records"))
    )
    return codes.join(record_counts, "warehouse_code", "left").withColumn(
        "records", or_zero("records")
    )


def _expand_extra_columns(
    exports: Exports, existing_spec: TableSpec, extra_types: Mapping[str, ColumnType]
) -> tuple[DataFrame, TableSpec]:
    """Expand extra headers into columns; return the records and the spec extended with new fields.

    Headers that differ only in case are merged, matching Spark's case-insensitive column names.
    """
    value = null_if_missing("value")
    is_scientific_integer = value.ilike("%e%") & (value.try_cast("double") % 1 == 0)
    is_integer = value.rlike(_INTEGER_PATTERN) | is_scientific_integer
    values = exports.records.select(explode("extras").alias("header", "value"))
    profiles = (
        union_batches(
            [values, exports.files.select(explode("extra_labels").alias("header"))]
        )
        .groupBy(lower("header").alias("folded"))
        .agg(
            sort_array(collect_set("header")).alias("headers"),
            bool_and(value.rlike(NUMBER_PATTERN)).alias("numbers"),
            bool_and(is_integer).alias("whole"),
        )
    )
    existing_names = {name.lower(): name for name in existing_spec.names}
    new_fields, source_cols = [], defaultdict(list)
    for lower_name, headers, all_numeric, all_integer in discover_columns(profiles):
        name = existing_names.get(lower_name, headers[0])
        if name in WAREHOUSE_STOCK.names:
            source_cols[name].append(col(name))
        source_cols[name] += [col("extras")[header] for header in headers]
        if lower_name not in existing_names:
            dtype = (
                (LongType() if all_integer else DoubleType())
                if all_numeric
                else StringType()
            )
            new_fields.append(
                Field(
                    name,
                    type=extra_types.get(name) or infer_new_column_type(name, dtype),
                )
            )
    columns = {name: coalesce(*cols) for name, cols in source_cols.items()}
    return exports.records.withColumns(columns), existing_spec.extended(*new_fields)
