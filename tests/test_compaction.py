"""Tests that compaction merges small files and folders without changing any rows."""

import pytest

from orderloom.sinks import compaction, loads
from orderloom.sinks.catalog import Load
from orderloom.sinks.partitioning import Partitioning
from tests.support import to_sorted_rows


def make_numbered_df(spark, start, count, files=1):
    df = spark.range(start, start + count, numPartitions=files)
    return df.selectExpr(
        "id", "sha2(string(id), 256) AS note", "nullif(id % 2, 0) AS part"
    )


@pytest.mark.parametrize("partitioning", [None, Partitioning("part")])
def test_compaction_writes_one_file_per_small_partition_and_is_idempotent(
    spark, database, partitioning
):
    table = database.table(
        "numbers", make_numbered_df(spark, 0, 0).schema, partitioning
    )
    for start in (0, 10, 10):
        loads.append_rows(table, make_numbered_df(spark, start, 10))
    snapshot_df = table.read()
    rows_before = to_sorted_rows(table.read())
    counts = compaction.compact(database.existing_table("numbers")).counts
    num_partitions = 2 if partitioning else 1
    assert (counts["files_before"], counts["files_after"]) == (
        3 * num_partitions,
        num_partitions,
    )
    assert to_sorted_rows(table.read()) == to_sorted_rows(snapshot_df) == rows_before
    version = table.version()
    assert compaction.compact(table).counts["rewritten_partitions"] == 0
    assert table.version() == version


def test_compaction_splits_large_partition_and_cleans_up_on_failure(
    spark, database, monkeypatch, many_partitions
):
    table = database.table("numbers", make_numbered_df(spark, 0, 0).schema)
    loads.append_rows(table, make_numbered_df(spark, 0, 6_000, files=16))
    folders_before = table.folder.subfolders()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        # Inject a commit failure after the compacted files are written.
        patch.setattr(Load, "commit", lambda *_, **__: 1 / 0)
        compaction.compact(table, target_bytes=120_000)
    assert table.folder.subfolders() == folders_before
    assert (
        1 < compaction.compact(table, target_bytes=120_000).counts["files_after"] <= 4
    )
    assert table.read().count() == 6_000


def test_small_appends_stay_within_folder_limit_without_rewriting_large_batch(
    spark, database, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 3)
    table = database.table("numbers", make_numbered_df(spark, 0, 0).schema)
    loads.append_rows(table, make_numbered_df(spark, 100, 5_000), batch_id=0)
    (large_batch_path,) = table.version().paths
    for batch_id in range(1, 10):
        for _ in range(2):
            loads.append_rows(table, make_numbered_df(spark, batch_id, 1), batch_id)
        assert (
            large_batch_path in table.version().paths
            and len(table.version().paths) <= 3
        )
    assert table.read().count() == 5_009


def test_upserts_of_new_keys_stay_within_folder_limit_per_partition(
    spark, database, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 2)
    table = database.table(
        "numbers", make_numbered_df(spark, 0, 0).schema, Partitioning("part")
    )
    for start in range(0, 8, 2):
        snapshot_df = table.read()
        loads.replace_by_keys(table, make_numbered_df(spark, start, 2), ["id"])
        assert snapshot_df.count() == start and len(table.version().paths) <= 4
    assert to_sorted_rows(table.read(), "id") == list(zip(range(8)))
