"""Test the built-in report and audit queries on small tables against hand-calculated results."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pytest import approx

from orderloom.registry import discover_queries
from tests.builders import (
    parse_datetime,
    day,
    make_landed_table,
    make_line,
    make_order,
    make_stock_page,
)
from tests.support import to_sorted_rows

JUNE = day("2025-06-01")
DAY = day("2025-06-20")
TIME = parse_datetime("2025-06-20 10:00")

# Covers a refunded line with a profit of 4, a gift with a loss of 2, a line with null cost and
# shop, an order with no lines, and an order that is soft-deleted in its latest version.
SALES_ORDERS = [
    make_order(
        "A",
        make_line(
            "1",
            "G",
            brand_name="B",
            sell_count=2,
            sell_total=12,
            divide_sell_total=10,
            cost=6,
        )
        | {"refund_status": "2", "actual_send_count": 1},
        make_line(
            "2", "G", brand_name="B", sell_count=1, sell_total=0, cost=2, is_gift="1"
        )
        | {"actual_send_count": 3},
        shop_name="S",
        trade_status=20,
        gross_profit=2,
    ),
    make_order(
        "B", make_line("1", sell_count=1, sell_total=0), trade_status=10, gross_profit=0
    ),
    make_order("C", shop_name="S", trade_status=20),
    make_order("D", make_line("1", "G", sell_total=99), shop_name="S", trade_status=20),
    make_order("D", is_delete=1),
]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes the given tables, runs a named query and returns sorted rows."""

    def run_query(query_name, *columns, **tables):
        for table, rows in tables.items():
            pq.write_table(
                make_landed_table(spark, table, *rows).toArrow(),
                tmp_path / f"{table}.parquet",
            )
        return to_sorted_rows(
            discover_queries()[query_name](spark, str(tmp_path)), *columns
        )

    return run_query


def make_ledger_records(*rows):
    return [
        dict(zip(("run_id", "trade_no", "sub_trade_id", "sales_amount"), row))
        for row in rows
    ]


def make_stock_record(goods_no, quantity, **fields):
    sku = {"warehouse_name": "W", "goods_no": goods_no, "sku_name": "S"}
    return {**sku, "current_quantity": quantity, **fields}


def make_lot_record(goods_no, quantity, **fields):
    sku = {"warehouse_name": "W", "goods_no": goods_no, "spec_name": "S"}
    return {**sku, "stock_qty": quantity, **fields}


def test_duplicate_status_does_not_duplicate_valid_lines(result):
    statuses = [{"trade_status": 20, "is_valid": True}] * 2 + [{"trade_status": 10}]
    assert result("valid_sales", order_docs=SALES_ORDERS, trade_statuses=statuses) == [
        ("A", 0, 20, TIME, "S", "G", 2, 10),
        ("A", 1, 20, TIME, "S", "G", 1, 0),
    ]


def test_gifts_are_counted_separately_from_sales(result):
    assert result("sales_without_gifts", order_docs=SALES_ORDERS) == [
        (None, 0, None, 1, 1, 0, None, None),
        ("B", 1, 2, 1, 2, 10, 4, 0.4),
    ]


def test_refunds_are_deducted_and_rate_is_null_for_zero_sales(result):
    assert result("refund_adjusted_sales", order_docs=SALES_ORDERS) == [
        (JUNE, None, 1, 0, 0, 0, 0, None),
        (JUNE, "S", 2, 10, 1, 10, 0, 1.0),
    ]


def test_order_level_profit_is_counted_once(result):
    assert result("reconcile_profit", order_docs=SALES_ORDERS) == [
        ("A", 2, 0, 2, 2, 0, "match"),
        ("B", 1, 1, None, 0, None, "incomplete"),
        ("C", 0, 0, None, None, None, "incomplete"),
    ]


def test_null_groups_differ_from_subtotals(result):
    columns = (
        "level",
        "shop_name",
        "brand_name",
        "order_count",
        "loss_lines",
        "margin",
    )
    assert result("profit_by_channel_brand", *columns, order_docs=SALES_ORDERS) == [
        ("brand", None, None, 1, 0, None),
        ("brand", None, "B", 1, 1, 0.2),
        ("shop", None, None, 1, 0, None),
        ("shop", "S", None, 1, 1, 0.2),
        ("shop_brand", None, None, 1, 0, None),
        ("shop_brand", "S", "B", 1, 1, 0.2),
        ("total", None, None, 2, 1, 0.2),
    ]


def test_overshipped_line_does_not_offset_undershipped_line(result):
    assert result("shipped_versus_ordered", order_docs=SALES_ORDERS) == [
        (None, None, 1, 0, 1, 1, 0.0),
        (None, "G", 3, 4, 1, 1, approx(2 / 3)),
    ]


def test_rolling_totals_use_date_range_not_row_count(result):
    net_by_day = {"2025-05-26": 1, "2025-06-01": 10, "2025-06-02": 100}
    orders = [
        make_order(d, make_line(sell_total=net), trade_time=d)
        for d, net in net_by_day.items()
    ]
    columns = ("net_amount", "net_7d", "net_month_to_date", "net_week_before")
    totals = result("daily_channel_sales", *columns, order_docs=orders)
    assert totals == [(1, 1, 1, 0), (10, 11, 10, 0), (100, 110, 110, 1)]


def test_sales_use_latest_shop_category(result):
    channels = [
        {"shop_id": "1", "channel_category": "new", "gmt_modified": "2025-06-01"},
        {"shop_id": "1", "channel_category": "old"},
    ]
    orders = [
        make_order("A", shop_id="1", customer_code="C", payment=5, pay_time=TIME),
        make_order("B", shop_id="2", customer_code=""),
        make_order("May", shop_id="1", trade_time="2025-05-31"),
    ]
    sales = result("category_city_sales", order_docs=orders, channels=channels)
    assert sales == [(None, None, 1, 0, 0, None), ("new", None, 1, 1, 1, 5)]


def test_payments_are_reconciled_per_order_not_per_method(result):
    def make_paid_order(trade_no, payment, *splits):
        pay_list = [
            {"pay_type": pay_type, "pay_amount": amount} for pay_type, amount in splits
        ]
        return make_order(trade_no, payment=payment, trade_order_pay_list=pay_list)

    orders = [
        make_paid_order("A", 6, ("card", 2), ("card", 2), (None, 2)),
        make_paid_order("B", 9, ("card", 2)),
    ]
    mix = result("payment_method_mix", order_docs=orders)
    assert mix == [(None, None, 1, 1, 2, 0.25, 0), (None, "card", 3, 2, 6, 0.75, 1)]


def test_top_goods_ties_are_broken_by_goods_no(result):
    lines = [
        make_line(goods_no=goods_no, sell_total=1 + (goods_no == "k"))
        for goods_no in [*"abcdefghijk", ""]
    ]
    top_goods = result(
        "top_goods_per_channel",
        "place",
        "goods_no",
        order_docs=[make_order("A", *lines)],
    )
    assert top_goods == list(enumerate("kabcdefghi", 1))


def test_price_exactly_three_times_median_is_not_an_outlier(result):
    lines = [
        make_line(goods_no="G", sell_price=price) for price in (0.9, 1, 3, 4, 9, 10, 0)
    ]
    columns = ("line_pos", "median_price", "direction")
    outliers = result(
        "unit_price_outliers", *columns, order_docs=[make_order("A", *lines)]
    )
    assert outliers == [(0, 3, "low"), (5, 3, "high")]


def test_frequent_itemsets_require_five_baskets_and_exclude_gifts(result):
    basket = [
        make_line(goods_no="a"),
        make_line(goods_no="b"),
        make_line(goods_no="c", is_gift="1"),
    ]
    orders = [make_order(f"pair{n}", *basket) for n in range(5)] + [
        make_order("lineless")
    ]
    orders += [make_order(f"single{n}", make_line(goods_no="z")) for n in range(5)]
    assert result("frequent_goods_sets", order_docs=orders) == [
        ("a,b", 2, 5, 0.5, approx(2))
    ]


def test_lines_are_aggregated_by_goods_before_comparing_versions(result):
    def make_version(modified_at, *lines):
        return make_order(
            "A",
            *(make_line(goods_no=g, sell_count=n) for g, n in lines),
            gmt_modified=modified_at,
        )

    versions = [
        make_version(JUNE, ("a", 2), (None, 1)),
        make_version(TIME, ("b", 4), ("a", 1), ("a", 1)),
    ]
    assert result("order_line_changes", order_docs=versions) == [
        ("A", TIME, None, "removed", 1, None),
        ("A", TIME, "b", "added", None, 4),
    ]


def test_refund_time_comes_from_first_version_with_refund(result):
    versions = [
        make_order(
            "A",
            make_line(sell_total=5, refund_status=status),
            gmt_modified=f"2025-06-2{n}",
        )
        for n, status in enumerate("013", 1)
    ]
    refunds = result("refund_lines", order_docs=versions)
    assert refunds == [("A", 0, None, None, "3", 5, 0, parse_datetime("2025-06-22"), 2)]


def test_orders_link_transitively_but_not_through_null_placeholders(result):
    online_trade_nos = {"A": "1", "B": "1, 2", "D": "nan", "E": "nan"}
    orders = [
        make_order(trade_no, online_trade_no=online_no)
        for trade_no, online_no in online_trade_nos.items()
    ]
    orders.append(make_order("C", make_line(source_trade_no="2")))
    groups = result("linked_order_groups", order_docs=orders)
    assert groups == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    ]


def test_shipping_at_deadline_is_not_a_breach(result):
    ship_times = {"on time": TIME, "late": "2025-06-20 11:30", "never": None}
    orders = [
        make_order(trade_no, last_ship_time=TIME, consign_time=ts)
        for trade_no, ts in ship_times.items()
    ]
    orders += [
        make_order("off", last_ship_time=TIME, trade_status=90),
        make_order("no deadline"),
    ]
    breaches = result("shipping_promise_breaches", order_docs=orders)
    assert breaches == [(None, None, 3, 1, 1, approx(2 / 3), 1.5)]


def test_cohort_retention_is_share_of_returning_customers(result):
    purchases = [
        ("C", "2025-04-30"),
        ("D", "2025-04-01"),
        ("C", "2025-06-01"),
        ("", "2025-04-01"),
    ]
    orders = [
        make_order(f"{c}{ts}", customer_code=c, trade_time=ts, payment=1)
        for c, ts in purchases
    ]
    april = day("2025-04-01")
    cohorts = result("customer_cohorts", order_docs=orders)
    assert cohorts == [(april, 0, 2, 2, 2, 2, 1.0), (april, 2, 2, 1, 1, 1, 0.5)]


def test_stock_snapshot_is_compared_with_previous_snapshot(result):
    previous = [make_stock_record(goods_no, 1, pulled_on=JUNE) for goods_no in "abc"]
    records = [
        *previous,
        make_stock_record("a", 1),
        make_stock_record("b", 1),
        make_stock_record("b", 1),
        make_stock_record("d", None),
    ]
    columns = ("goods_no", "change_type", "old_qty", "new_qty")
    changes = result("stock_snapshot_diff", *columns, stock_records=records)
    assert changes == [
        ("b", "changed", 1, 2),
        ("c", "removed", 1, None),
        ("d", "added", None, 0),
    ]


def test_days_of_cover_is_null_without_sales(result):
    records = [
        make_stock_record("a", 0, can_use_quantity=5, purchasing_quantity=2),
        make_stock_record("b", 0),
    ]
    orders = [
        make_order("A", make_line(goods_no="a", sell_count=10), warehouse_name="W")
    ]
    cover = result("stock_cover_days", stock_records=records, order_docs=orders)
    assert cover == [("W", "a", 10, 5, 2, 15.5, 3), ("W", "b", 0, 0, 0, None, 0)]


def test_stock_ageing_and_valuation(result):
    records = [
        make_stock_record(
            "a",
            2,
            last_stock_in_time="2025-05-26",
            cost_price=1.5,
            cost_value=3,
            field5=0,
        ),
        make_stock_record(
            "b", 1, last_stock_in_time="2025-05-25", cost_price=1, cost_value=4
        ),
        make_stock_record("c", 1, last_stock_in_time="0000-00-00 00:00:00"),
        make_stock_record("d", -1),
    ]
    age_bands = result(
        "stock_ageing", "age_band", "stock_value", "idle_value", stock_records=records
    )
    assert age_bands == [("0-30", 3, 3), ("31-90", 4, 0), ("unknown", 0, 0)]
    assert result("stock_valuation") == [(day("2025-06-25"), "W", 4, 2, 7, 4, 1, 1)]


def test_lots_are_valued_and_reconciled_against_latest_snapshot(result):
    lots = [
        make_lot_record("a", 2, expiry_date="2025-06-24"),
        make_lot_record("b", 1.5, expiry_date="2025-06-25"),
    ]
    records = [
        make_stock_record("a", 1, cost_price=3),
        make_stock_record("a", 1, cost_price=4),
        make_stock_record("c", 7),
    ]
    tables = {
        "lot_records": [*lots, make_lot_record("a", float("nan"))],
        "stock_records": records,
    }
    assert result("lot_expiry_exposure", **tables) == [
        ("W", None, "0-30", 1, 1, 1.5, None),
        ("W", None, "expired", 1, 0, 2.0, 8.0),
    ]
    assert result("lot_stock_reconciliation") == [
        ("W", "b", "S", Decimal("1.5"), None, Decimal("1.5")),
        ("W", "c", "S", None, 7, -7),
    ]


def test_allocation_from_very_large_lot_is_capped_at_demand(result):
    order_line = make_line(goods_no="a", spec_name="S", sell_count=3)
    orders = [make_order("A", order_line, trade_status=30, warehouse_name="W")]
    lots = [
        make_lot_record(
            "a", 0, available_qty=1e300, expiry_date="2025-07-01", batch_no="L"
        )
    ] * 2
    allocation = result("allocate_lots_by_expiry", order_docs=orders, lot_records=lots)
    assert allocation == [("A", 0, "L", day("2025-07-01"), 3)]


def test_total_stock_is_reconciled_with_sum_across_warehouses(result):
    page = make_stock_page(
        0, [{"goodsNo": "a", "skuName": "S", "currentQuantity": 5}], feed="total"
    )
    records = [
        make_stock_record("a", 1),
        make_stock_record("a", 2, warehouse_name="V"),
        make_stock_record("nan", 4),
    ]
    totals = result(
        "total_stock_reconciliation", stock_pages=[page], stock_records=records
    )
    assert totals == [(None, "S", None, 4, 1, -4), ("a", "S", 5, 3, 2, 2)]


def test_load_stage_counts_include_all_order_versions(result):
    assert result("sales_load_counts", order_docs=SALES_ORDERS) == [
        (DAY, None, 5, 4, 2, 6, 1, 5, 1, 3)
    ]


def test_replace_by_keys_deletes_removed_line_but_upsert_leaves_it_stale(result):
    rows = make_ledger_records(
        (1, "A", "1"), (1, "A", "2"), (1, "nan", "1"), (2, "A", "1"), (2, "nan", "2")
    )
    counts = result("replace_by_keys_counts", ledger_rows=rows)
    assert counts == [(1, 3, 1, 1, 0, 0, 3), (2, 2, 1, 0, 2, 1, 3)]
    assert result("upsert_stale_lines") == [("A", "2", 2, 1, None, 2)]


def test_ledger_reconciliation_verdicts(result):
    rows = make_ledger_records(
        (1, "A", "1", "12"), (1, "B", "1", "0.01"), (1, "D"), (1, "X"), (0, "B")
    )
    tables = {"ledger_rows": rows, "order_docs": SALES_ORDERS}
    verdicts = result("ledger_order_reconciliation", "trade_no", "verdict", **tables)
    assert verdicts == [
        ("A", "lines_differ"),
        ("B", "match"),
        ("D", "deleted"),
        ("X", "unknown"),
    ]


def test_late_update_on_day_31_is_counted_as_missed(result):
    orders = [
        make_order("seen", gmt_modified="2025-07-20 23:59", payment=1),
        make_order("missed", gmt_modified="2025-07-21", payment=2, is_delete=1),
        make_order("never changed"),
    ]
    assert result("late_changes_missed", order_docs=orders) == [(DAY, 2, 1, 1, 2, 31)]


def test_blank_and_inactive_references_are_reported_as_unknown(result):
    lookup_tables = {
        "channels": [{"shop_id": ""}],
        "warehouses": [{"warehouse_code": "W", "is_blockup": 1}],
        "trade_statuses": [{"trade_status": 10, "is_valid": False}],
    }
    orders = [make_order("A", shop_id="", warehouse_code="W", trade_status=10)]
    unknown_refs = result("unknown_references", order_docs=orders, **lookup_tables)
    assert unknown_refs == [
        ("shop_id", None, 1, TIME, TIME),
        ("warehouse_code", "W", 1, TIME, TIME),
    ]
