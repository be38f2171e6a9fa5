"""Tests for the four load modes of published tables and their failure handling."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from orderloom.operators import merge
from orderloom.operators.ranges import TimeRange
from orderloom.sinks import loads
from orderloom.sinks.catalog import Database, Load
from orderloom.sinks.partitioning import Partitioning
from orderloom.sinks.progress import Progress
from tests.builders import parse_datetime, make_df
from tests.support import to_sorted_rows

LINES_SCHEMA = "trade_no string, line int, order_time timestamp_ntz, note string"
EXISTING_ROWS = [
    (None, 1, None, "stored"),
    ("A", 1, parse_datetime("2025-06-01"), "stored"),
    ("A", 2, parse_datetime("2025-06-01"), "stored"),
    ("B", 1, parse_datetime("2025-06-13 20:05"), "stored"),
    ("C", 1, parse_datetime("2025-03-01"), "stored"),
]
WINDOW = TimeRange(parse_datetime("2025-06-01"), parse_datetime("2025-06-13 20:05"))
WEEKLY_PARTITIONING = Partitioning("order_time", days=7)
PARTITION_LAYOUTS = {
    "whole": None,
    "by_week": WEEKLY_PARTITIONING,
    "by_line": Partitioning("line"),
}


def create_seeded_table(spark, database, partitioning):
    table = database.table("lines", LINES_SCHEMA, partitioning)
    loads.replace_snapshot(table, make_df(spark, LINES_SCHEMA, *EXISTING_ROWS))
    return table


@pytest.fixture(params=PARTITION_LAYOUTS)
def table(request, spark, database):
    return create_seeded_table(spark, database, PARTITION_LAYOUTS[request.param])


@pytest.fixture
def weekly(spark, database):
    return create_seeded_table(spark, database, WEEKLY_PARTITIONING)


def test_replace_by_keys_deletes_obsolete_lines_and_keeps_null_keys(spark, table):
    batch_rows = [(None, 9, None, "new"), ("A", 1, parse_datetime("2025-04-01"), "new")]
    assert (
        loads.replace_by_keys(
            table, make_df(spark, LINES_SCHEMA, *batch_rows), ["trade_no"]
        )
        == 2
    )
    assert to_sorted_rows(table.read()) == [
        EXISTING_ROWS[0],
        *batch_rows,
        *EXISTING_ROWS[3:],
    ]


def test_upsert_keeps_unmatched_lines_and_takes_all_columns_from_latest_row(
    spark, table
):
    batch_df = make_df(
        spark,
        f"{LINES_SCHEMA}, turn int",
        ("A", 1, None, None, 2),
        ("A", 1, None, "early", 1),
    )
    for _ in range(2):
        loads.upsert_by_key(table, batch_df, ["trade_no", "line"], ["turn"])
        assert to_sorted_rows(table.read()) == [
            EXISTING_ROWS[0],
            ("A", 1, None, None),
            *EXISTING_ROWS[2:],
        ]


@pytest.mark.parametrize(("broadcast_bytes", "gathered"), [(500, 42), (0, 60)])
def test_upsert_with_few_matched_keys_shuffles_only_partitions_receiving_rows(
    spark, database, monkeypatch, broadcast_bytes, gathered
):
    existing_df = spark.range(30).selectExpr("id", "id % 3 AS part")
    batch_df = spark.range(27, 60).selectExpr("id", "2L AS part")
    table = database.table("numbers", existing_df.schema, Partitioning("part"))
    loads.upsert_by_key(table, existing_df, ["id"], ["part"])
    original_write, row_counts = Load.write, []

    def spy_write(*args, **kwargs):
        metrics = original_write(*args, **kwargs)
        row_counts.append(metrics["rows"])
        return metrics

    monkeypatch.setattr(Load, "write", spy_write)
    monkeypatch.setattr(merge, "BROADCAST_BYTES", broadcast_bytes)
    assert loads.upsert_by_key(table, batch_df, ["id"], ["part"]) == 33
    assert row_counts == [gathered]
    assert to_sorted_rows(table.read()) == [
        (n, n % 3 if n < 27 else 2) for n in range(60)
    ]
    rows_per_file = [
        spark.read.parquet(file).collect() for file in table.read().inputFiles()
    ]
    assert len(rows_per_file) == 3 and all(
        rows == sorted(rows) for rows in rows_per_file
    )


def test_upsert_preserves_null_and_duplicate_keys_in_delete_only_partitions(
    spark, weekly
):
    key_columns = ["trade_no", "line"]
    duplicate_row = ("E", 1, None, "twice")
    loads.append_rows(
        weekly,
        make_df(
            spark, LINES_SCHEMA, ("D", 1, None, "old"), duplicate_row, duplicate_row
        ),
    )
    version_before = weekly.version()
    assert (
        loads.upsert_by_key(weekly, make_df(spark, LINES_SCHEMA), key_columns, ["note"])
        == 0
    )
    assert weekly.version() == version_before
    batch_rows = [
        (trade_no, 1, parse_datetime("2025-07-01"), "new")
        for trade_no in (None, "C", "D")
    ]
    batch_df = make_df(spark, LINES_SCHEMA, *batch_rows, *batch_rows).withColumn(
        "added", lit(1)
    )
    assert loads.upsert_by_key(weekly, batch_df, key_columns, ["note"]) == 3
    expected = [
        EXISTING_ROWS[0],
        batch_rows[0],
        *EXISTING_ROWS[1:4],
        *batch_rows[1:],
        duplicate_row,
        duplicate_row,
    ]
    assert to_sorted_rows(weekly.read()) == [
        (*row, 1 if row in batch_rows else None) for row in expected
    ]


def test_replace_time_window_includes_start_and_excludes_end_and_null_times(
    spark, table
):
    new_row = ("D", 1, parse_datetime("2025-06-13 20:04:59"), "new")
    for _ in range(2):
        loads.replace_time_window(
            table, make_df(spark, LINES_SCHEMA, new_row), "order_time", WINDOW
        )
        assert to_sorted_rows(table.read()) == [
            EXISTING_ROWS[0],
            *EXISTING_ROWS[3:],
            new_row,
        ]
    loads.replace_time_window(table, make_df(spark, LINES_SCHEMA), "order_time", WINDOW)
    assert to_sorted_rows(table.read()) == [EXISTING_ROWS[0], *EXISTING_ROWS[3:]]


def test_empty_batch_is_noop_by_default(spark, table):
    version_before = table.version()
    empty_df = make_df(spark, LINES_SCHEMA)
    assert loads.replace_snapshot(table, empty_df) == 0
    assert loads.replace_by_keys(table, empty_df, ["trade_no"]) == 0
    assert loads.append_rows(table, empty_df) == 0
    assert table.version() == version_before
    assert len(table.folder.subfolders()) == 1
    loads.replace_snapshot(table, empty_df, allow_empty=True)
    assert to_sorted_rows(table.read()) == []


@pytest.mark.parametrize("time", [WINDOW.end, None])
def test_replace_time_window_rejects_rows_outside_window(spark, weekly, time):
    with pytest.raises(ValueError, match="1 batch rows lie outside"):
        loads.replace_time_window(
            weekly, make_df(spark, LINES_SCHEMA, ("D", 1, time)), "order_time", WINDOW
        )
    assert to_sorted_rows(weekly.read()) == EXISTING_ROWS


def test_upsert_casts_keys_to_target_types_before_matching(spark, weekly):
    batch_df = make_df(spark, "trade_no string, line string, turn int", ("A", "2.0", 1))
    loads.upsert_by_key(weekly, batch_df, ["trade_no", "line"], ["turn"])
    assert to_sorted_rows(weekly.read().filter("line = 2")) == [("A", 2, None, None)]


def test_replace_by_keys_requires_at_least_one_key(spark, weekly):
    with pytest.raises(ValueError, match="at least one key"):
        loads.replace_by_keys(weekly, make_df(spark, LINES_SCHEMA, *EXISTING_ROWS), [])


def test_failed_load_preserves_rows_and_schema_and_leaves_no_orphan_files(
    spark, weekly
):
    folders_before = weekly.folder.subfolders()
    # Inject a failure into one task after all tasks have written rows.
    failing_expr = when(col("id") == 399_999, raise_error("disk full")).otherwise("x")
    with pytest.raises(Exception, match="disk full"):
        loads.replace_snapshot(
            weekly, spark.range(400_000).withColumn("trade_no", failing_expr)
        )
    assert to_sorted_rows(weekly.read()) == EXISTING_ROWS
    assert weekly.folder.subfolders() == folders_before


def test_schema_evolution_adds_columns_and_keeps_them_when_later_loads_omit_them(
    spark, table
):
    loads.append_rows(
        table, make_df(spark, "trade_no string, due_date string", ("D", "2025-07-01"))
    )
    assert table.read().dtypes[-1] == ("due_date", "date")
    assert to_sorted_rows(table.read().filter("due_date IS NOT NULL"), "trade_no") == [
        ("D",)
    ]
    loads.replace_snapshot(table, make_df(spark, "trade_no string", ("E",)))
    assert to_sorted_rows(table.read()) == [("E", None, None, None, None)]


def test_load_rewrites_only_affected_partitions(spark, weekly):
    files_before = set(weekly.read().inputFiles())
    loads.replace_by_keys(
        weekly,
        make_df(spark, LINES_SCHEMA, ("C", 1, parse_datetime("2025-03-02"))),
        ["trade_no"],
    )
    (rewritten_file,) = files_before - set(weekly.read().inputFiles())
    assert "=2025-02-27/" in rewritten_file


def test_read_since_prunes_older_partitions(weekly):
    recent_df = weekly.read_since(parse_datetime("2025-06-13"))
    assert to_sorted_rows(recent_df) == [EXISTING_ROWS[3]]
    assert len(recent_df.inputFiles()) == 1


def test_reader_snapshot_remains_readable_after_next_load(spark, weekly):
    snapshot_df = weekly.read()
    loads.replace_snapshot(weekly, make_df(spark, LINES_SCHEMA, EXISTING_ROWS[1]))
    assert to_sorted_rows(snapshot_df) == EXISTING_ROWS


def test_cleanup_deletes_only_folders_written_in_same_run(spark, database, weekly):
    (initial_folder,) = weekly.folder.subfolders()
    reopened_table = database.table("lines", "other int", WEEKLY_PARTITIONING)
    assert to_sorted_rows(reopened_table.read()) == EXISTING_ROWS
    for _ in range(4):
        loads.replace_snapshot(
            reopened_table, make_df(spark, LINES_SCHEMA, EXISTING_ROWS[1])
        )
    assert len(reopened_table.folder.subfolders()) == 3
    assert reopened_table.unused_folders() == [(weekly.folder / initial_folder).path]
    assert list(
        Path(urlparse(reopened_table.unused_folders()[0]).path).rglob("*.parquet")
    )
    assert len(spark.catalog.listTables(database.name)) == 3


def test_commit_detects_concurrent_write(spark, database, weekly):
    with pytest.raises(RuntimeError, match="another writer"), weekly.load() as load:
        load.write(make_df(spark, LINES_SCHEMA, EXISTING_ROWS[1]))
        loads.append_rows(
            database.table("lines", LINES_SCHEMA, WEEKLY_PARTITIONING),
            make_df(spark, LINES_SCHEMA, EXISTING_ROWS[4]),
        )
        load.commit()
    assert to_sorted_rows(weekly.read()) == [*EXISTING_ROWS, EXISTING_ROWS[4]]


def test_changing_partitioning_requires_full_overwrite(spark, database, weekly):
    daily_table = database.table(
        "lines", LINES_SCHEMA, Partitioning("order_time", days=1)
    )
    with pytest.raises(ValueError, match="partitioned"):
        loads.append_rows(daily_table, make_df(spark, LINES_SCHEMA, EXISTING_ROWS[1]))
    loads.replace_snapshot(daily_table, daily_table.read())
    assert to_sorted_rows(daily_table.read()) == EXISTING_ROWS


def test_does_not_overwrite_table_created_outside_library(spark, database):
    make_df(spark, LINES_SCHEMA, *EXISTING_ROWS).write.saveAsTable(
        database.qualified("foreign")
    )
    with pytest.raises(ValueError, match="not created by this library"):
        loads.replace_snapshot(
            database.table("foreign", LINES_SCHEMA),
            make_df(spark, LINES_SCHEMA, EXISTING_ROWS[1]),
        )
    assert to_sorted_rows(database.read("foreign")) == EXISTING_ROWS


def test_loads_are_idempotent_by_batch_id(spark, database):
    batch_df = make_df(spark, "n bigint", (1,))
    # Spark redacts table properties containing 'url', which both of these names include.
    append_table, sum_table = (
        database.table(name, batch_df.schema) for name in ("hourly", "hourly_sum")
    )
    for batch_id in (0, 1, 1, 2):
        loads.append_rows(append_table, batch_df, batch_id)
        loads.merge_batch(
            sum_table,
            batch_id,
            lambda df: df.union(batch_df).agg(F.sum("n").alias("n")),
        )
    assert (append_table.read().count(), to_sorted_rows(sum_table.read())) == (
        3,
        [(3,)],
    )
    with pytest.raises(ValueError, match="arrived after batch 2"):
        loads.append_rows(append_table, batch_df, 0)


def test_rejects_progress_state_without_catalog_tables(spark, database):
    Progress(database, "job").begin_attempt()
    with pytest.raises(ValueError, match="this catalog does not know"):
        Database(spark, "forgotten", database.folder.path)
