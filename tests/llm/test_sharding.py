"""Tests that shards are evenly sized and preserve the corpus's source distribution."""

from collections import Counter

import pytest

from orderloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, uses_python_udf, with_conflicting_columns
from tests.support import to_sorted_rows

SOURCE_SIZES = {"hot": 601, "mid": 250, None: 120, "rare": 31, "single": 1}


@pytest.fixture
def docs(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    return documents(
        spark, [(n, "text", "en", source) for n, source in enumerate(sources)]
    )


def test_shards_are_balanced_and_stratified_by_source(docs, many_partitions):
    result = assign_shards(docs, 24)
    rows = result.collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted(shard_sizes) == list(range(24)) and set(shard_sizes.values()) == {
        41,
        42,
    }
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    ]
    source_counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(source_counts[n, source] - SOURCE_SIZES[source] / 24) < 2
        for n in shard_sizes
        for source in SOURCE_SIZES
    )
    assert not uses_python_udf(result)


def test_assignments_depend_on_seed_but_not_on_partitioning(docs):
    baseline = to_sorted_rows(assign_shards(docs, 5))
    assert to_sorted_rows(assign_shards(docs.repartition(3), 5)) == baseline
    assert to_sorted_rows(assign_shards(docs, 5, seed=1)) != baseline


def test_writes_all_edge_case_rows_with_more_shards_than_rows(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, ""),
        (None, None, None, None),
        (2, "long " * 200_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS slot"
    )
    write_shards(docs, str(tmp_path / "shards"), 8)
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_rows(output_df, "doc_id", "text", "row") == to_sorted_rows(
        docs, "doc_id", "text", "row"
    )
    assert to_sorted_rows(output_df, "shard", "slot") == [
        (0, 0),
        (1, 0),
        (3, 0),
        (4, 0),
        (6, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
