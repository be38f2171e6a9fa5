"""Tests for schema conformance, reshaping, deduplication and time range splitting."""

from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderloom.functions.conversion import MONEY, QUANTITY
from orderloom.operators import conform, dedupe, merge, orders, ranges, reshape
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranges import TimeRange
from orderloom.schemas.spec import Field, TableSpec
from tests.builders import (
    parse_datetime,
    day,
    make_order_docs,
    make_df,
    make_line,
    make_order,
)
from tests.support import to_sorted_rows


def test_conform_renames_adds_cleans_and_reorders_columns(spark):
    spec = TableSpec(
        "stock",
        (
            Field("name", source="raw"),
            Field("qty", type=QUANTITY),
            Field("price", type=MONEY),
        ),
    )
    schema = "qty double, name string, raw string, extra int"
    df = make_df(spark, schema, (2.5, "x", "NaN", 1), (float("inf"), "y", "None", 2))
    result = conform.conform(df, spec)
    assert result.dtypes == make_df(spark, spec.schema).dtypes
    assert to_sorted_rows(result) == [(None, None, None), ("NaN", Decimal(2), None)]


def test_labels_with_special_characters_round_trip(spark):
    spec = TableSpec("t", (Field("a", "share (%)"), Field("b", "no. `1`")))
    labelled_df = conform.apply_labels(
        make_df(spark, "a string, b string", ("1", "2")), spec
    )
    assert labelled_df.columns == ["share (%)", "no. `1`"]
    assert conform.strip_labels(labelled_df, spec).first().asDict() == {
        "a": "1",
        "b": "2",
    }


@given(
    st.lists(
        st.none() | st.lists(st.none() | st.just(make_line("s")), max_size=3),
        max_size=6,
    )
)
def test_flattening_emits_one_row_per_line_and_wide_table_keeps_empty_orders(
    spark, line_arrays
):
    order_docs = make_order_docs(
        spark, *(make_order("T", goods_detail=lines) for lines in line_arrays)
    )
    assert reshape.build_wide_table(order_docs).count() == sum(
        max(1, len(a or [])) for a in line_arrays
    )
    assert reshape.flatten_lines(order_docs, "line_").count() == sum(
        len(a or []) for a in line_arrays
    )


def test_wide_table_derives_columns_from_input_schema(spark):
    schema = (
        "trade_no string, tags array<string>, ext struct<a: int>, package_detail array<int>,"
        " goods_detail array<struct<novel: string, notes: map<string, string>>>"
    )
    lines = [{"novel": "x", "notes": [("k", "茶")]}]
    order_docs = make_df(
        spark, schema, ("T1", ["é", None], {"a": None}, [1], lines), ("T2", [])
    )
    wide_df = reshape.build_wide_table(order_docs)
    assert wide_df.columns == [
        "trade_no",
        "tags",
        "ext",
        "line_pos",
        "goods_novel",
        "goods_notes",
    ]
    assert to_sorted_rows(wide_df) == [
        ("T1", '["é",null]', '{"a":null}', 0, "x", '{"k":"茶"}'),
        ("T2", "", "", None, "", ""),
    ]


def test_projection_preserves_null_arrays_and_elements(spark):
    order_docs = make_order_docs(
        spark,
        make_order("A", make_line("1", "G"), None),
        make_order("B"),
        make_order("C", goods_detail=None),
    )
    projected_df = reshape.project_fields(
        order_docs, ["trade_no", "goods_detail.goods_no"]
    )
    assert to_sorted_rows(
        reshape.nested_to_json(projected_df, blank_if_empty=False)
    ) == [
        ("A", '[{"goods_no":"G"},null]'),
        ("B", "[]"),
        ("C", None),
    ]
    for path in ("goods_detail.colour", "trade_no.prefix"):
        with pytest.raises(ValueError, match="no field"):
            reshape.project_fields(order_docs, [path])


def test_latest_version_is_selected_by_modified_time_then_doc_id(spark):
    order_docs = make_order_docs(
        spark,
        make_order("A", gmt_modified="2025-06-02"),
        make_order("A", gmt_modified="2025-06-01"),
        make_order("A"),
        make_order("B"),
        make_order("B", is_delete=2),
        make_order("C", gmt_modified="2025-06-01"),
        make_order("C", gmt_modified="2025-06-01", is_delete=1),
    )
    assert to_sorted_rows(
        orders.get_current_orders(order_docs), "trade_no", "doc_id"
    ) == [("A", 1), ("B", 5)]


def test_current_orders_filter_does_not_fall_back_to_older_versions(spark):
    order_docs = make_order_docs(
        spark,
        *(make_order("moved_on", trade_status=status) for status in (30, 50)),
        *(make_order("unknown", trade_status=status) for status in (30, None)),
        *(make_order("arrived", trade_status=status) for status in (20, 30)),
    )
    filtered_df = orders.get_current_orders(order_docs, where=col("trade_status") == 30)
    assert to_sorted_rows(filtered_df, "trade_no") == [("arrived",)]


def test_collated_keys_ignore_case_and_accents_but_not_spaces(spark):
    keys = ["Réf-1", "REF-1", "REF-1", "ref-1 ", "ref1"]
    df = make_df(spark, "n int, key string", *enumerate(keys))
    assert to_sorted_rows(dedupe.keep_first_per_collated_key(df, ["key"], ["n"])) == [
        (0, "Réf-1", 3, 2),
        (3, "ref-1 ", 1, 1),
        (4, "ref1", 1, 1),
    ]


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = make_df(spark, "k string", ("a",), (None,))
    lookup_df = make_df(spark, "k string, v int", ("a", 1), (None, 2))
    assert to_sorted_rows(lookup_join(df, lookup_df, ["k"])) == [(None, None), ("a", 1)]
    assert to_sorted_rows(lookup_join(df, lookup_df, ["k"], nulls_match=True)) == [
        (None, 2),
        ("a", 1),
    ]


def test_new_column_types_are_inferred_from_first_matching_rule(spark):
    target_schema = make_df(spark, "id bigint, gone string").schema
    batch_df = make_df(
        spark,
        "n_date int, ID string, f float, t timestamp_ntz, b boolean, `盘点日期` string, note string",
        (1, "7", 0.5, "2025-06-01", True, "never", "x"),
    )
    aligned_df = merge.align_batch_to_schema(batch_df, target_schema)
    assert aligned_df.dtypes == [
        ("id", "bigint"),
        ("gone", "string"),
        ("n_date", "bigint"),
        ("f", "decimal(18,6)"),
        ("t", "timestamp_ntz"),
        ("b", "boolean"),
        ("盘点日期", "date"),
        ("note", "string"),
    ]
    assert to_sorted_rows(aligned_df) == [
        (7, None, 1, Decimal("0.5"), parse_datetime("2025-06-01"), True, None, "x")
    ]


def test_default_ranges():
    rolling = TimeRange.rolling_days(parse_datetime("2024-01-31 22:00"))
    assert rolling == TimeRange(
        parse_datetime("2024-01-01"), parse_datetime("2024-02-01")
    )
    assert [(window.end - window.start).days for window in rolling.split()] == [
        7,
        7,
        7,
        7,
        3,
    ]
    month = TimeRange.month_to_date(day("2024-02-14"))
    assert (month.start, len(month.split())) == (parse_datetime("2024-02-01"), 2)
    with pytest.raises(ValueError, match="must start before"):
        month.unless_given(parse_datetime("2024-02-15"), None)


@given(st.integers(1, 10**7), st.integers(3600, 10**6))
def test_windows_cover_range_contiguously_and_match_in_python_and_spark(
    spark, range_seconds, window_seconds
):
    period = TimeRange(
        parse_datetime("2025-03-01"),
        parse_datetime("2025-03-01") + timedelta(seconds=range_seconds),
    )
    windows = [
        (w.start, w.end) for w in period.split(timedelta(seconds=window_seconds))
    ]
    assert [period.start, *(end for _, end in windows)] == [
        *(s for s, _ in windows),
        period.end,
    ]
    windows_df = ranges.build_range_windows(
        spark, period, timedelta(seconds=window_seconds)
    )
    assert to_sorted_rows(windows_df, "window_start", "window_end") == windows
