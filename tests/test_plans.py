"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql.functions import count

from orderloom.audits import queries as audits
from orderloom.operators import merge
from orderloom.operators.joins import lookup_join
from orderloom.plans import queries as plans
from orderloom.reports import queries as reports
from orderloom.scratch import Scratch
from orderloom.sources.responses import (
    ORDER_FEED,
    is_valid_response,
    explode_page_records,
    unwrap_pages,
)
from orderloom.sources.tables import read_table


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (plans.order_wide_table, 0),
        (plans.project_order_fields, 0),
        (audits.reconcile_profit, 1),
        (reports.valid_sales, 1),
        (reports.allocate_postage, 1),
        (reports.line_ship_times, 1),
        (reports.sales_without_gifts, 2),
        (reports.profit_by_channel_brand, 3),
        (reports.order_status_history, 3),
        (reports.order_line_changes, 3),
    ],
)
def test_per_order_transforms_add_no_extra_shuffle(
    spark, data_dir, plan_of, query, expected
):
    plan = plan_of(query(spark, data_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_batch_keys_push_down_range_filter_and_broadcast_only_when_small(
    spark, data_dir, plan_of, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target_df = read_table(spark, data_dir, "order_docs")
    batch_df = spark.range(7, 10).toDF("doc_id")
    with Scratch(spark) as scratch:
        plan = plan_of(
            merge.BatchKeys(batch_df, ["doc_id"], scratch).matching(target_df)
        )
        assert count_shuffles(plan) == 0
        assert "GreaterThanOrEqual(doc_id,7), LessThanOrEqual(doc_id,9)" in plan
        monkeypatch.setattr(merge, "BROADCAST_BYTES", 100)
        plan = plan_of(
            merge.BatchKeys(batch_df, ["doc_id"], scratch).matching(target_df)
        )
        assert "Broadcast" not in plan


def test_scan_prunes_unused_nested_line_fields(spark, data_dir, plan_of):
    plan = plan_of(audits.sales_load_counts(spark, data_dir))
    assert "goods_detail:array<struct<sub_trade_id:string,cost:decimal(18,4)>>" in plan


def test_latest_snapshot_filter_is_pushed_down(spark, data_dir, plan_of):
    assert "EqualTo(pulled_on,2025-06-25)" in plan_of(
        reports.stock_ageing(spark, data_dir)
    )


def test_top_goods_applies_window_group_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(reports.top_goods_per_channel(spark, data_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_abc_ranking_avoids_single_partition(spark, data_dir, plan_of):
    assert "SinglePartition" not in plan_of(reports.goods_abc_classes(spark, data_dir))


def test_response_body_is_parsed_only_once(spark, data_dir, plan_of):
    feed = ORDER_FEED.with_fields(["trade_no"])
    pages = unwrap_pages(read_table(spark, data_dir, "order_pages"), feed)
    assert (
        plan_of(explode_page_records(pages.filter(is_valid_response()), feed)).count(
            "parseJson"
        )
        == 1
    )


def test_lookup_join_against_aggregate_splits_skewed_partition(
    spark, plan_of, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "IF(id < 9e4, 0, id) AS k"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("k").agg(count("*").alias("n")), ["k"]
    )
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
