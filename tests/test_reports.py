"""Edge case tests for reports and audits."""

from datetime import timedelta
from decimal import Decimal

from orderloom.audits import loads, windows
from orderloom.functions.conversion import AMOUNT
from orderloom.operators.ranges import TimeRange
from orderloom.reports import bundles, goods, lots, orders, shipping, stock
from tests.builders import (
    parse_datetime,
    day,
    make_order_docs,
    make_landed_table,
    make_line,
    make_order,
)
from tests.support import to_sorted_rows

TODAY = day("2025-06-25")


def make_priced_lines(*amounts):
    return [make_line(sell_total=amount) for amount in amounts]


def test_allocated_postage_sums_to_rounded_order_fee(spark):
    orders_df = make_order_docs(
        spark,
        make_order("equal", *make_priced_lines(0, None, -5), post_fee="0.995"),
        make_order(
            "huge",
            *make_priced_lines("99999999999999.9999", "0.0001"),
            post_fee="99999999999999.99",
        ),
        make_order("negative", *make_priced_lines(1, 2, -1), post_fee="-0.10"),
        make_order("unknown", *make_priced_lines(1)),
    )
    shares = [
        str(share)
        for _, _, share in to_sorted_rows(shipping.allocate_postage(orders_df))
    ]
    assert shares == [
        "0.34",
        "0.33",
        "0.33",
        "99999999999999.99",
        "0.00",
        "-0.03",
        "-0.07",
        "0.00",
    ]


def test_line_ship_times_join_packages_by_id_and_fall_back_to_header(spark):
    shipments = [
        ("a", "2025-06-03"),
        ("a", "2025-06-02"),
        ("b", None),
        (" ", "2025-06-09"),
    ]
    packages = [
        None,
        *(
            {"sub_trade_id": line_id, "consign_time": time}
            for line_id, time in shipments
        ),
    ]
    lines = [make_line(line_id) for line_id in ("a", "a", "b", " ", None)]
    orders_df = make_order_docs(
        spark,
        make_order("A", *lines, package_detail=packages, consign_time="2025-06-01"),
    )
    actual = [
        (count, first.day, last.day)
        for *_, count, first, last in to_sorted_rows(
            shipping.compute_line_ship_times(orders_df)
        )
    ]
    assert actual == [(2, 2, 3), (2, 2, 3), (1, 1, 1), (0, 1, 1), (0, 1, 1)]


def test_recurring_status_starts_new_history_period(spark):
    status_by_time = {
        "09:10": 10,
        "09:20": 20,
        "09:30": 20,
        "09:40": 10,
        "10:10": 10,
        "11:00": None,
    }
    versions = [
        make_order("A", gmt_modified=f"2025-06-01 {t}", trade_status=status_by_time[t])
        for t in status_by_time
    ]
    history = to_sorted_rows(
        orders.build_status_history(
            make_order_docs(spark, *versions, *versions, make_order("A"))
        )
    )
    assert [
        (f"{start:%H:%M}", end and f"{end:%H:%M}", status, count)
        for _, start, end, status, _, count in history
    ] == [
        ("09:10", "09:20", 10, 1),
        ("09:20", "09:40", 20, 2),
        ("09:40", "11:00", 10, 2),
        ("11:00", None, None, 1),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_goods(spark):
    sales = {"a": 80, "b": 10, "c": 5, "d": 5, "returned": -1, "": 99}
    orders_df = make_order_docs(
        spark,
        make_order(
            "A",
            *(
                make_line(None, goods_no, sell_total=sales[goods_no])
                for goods_no in sales
            ),
        ),
    )
    ranked_rows = to_sorted_rows(
        goods.assign_abc_classes(orders_df), "place", "goods_no", "abc_class"
    )
    assert ranked_rows == [(1, "a", "A"), (2, "b", "B"), (3, "c", "B"), (4, "d", "C")]


def test_bundles_expand_along_all_paths_unless_they_reach_a_cycle(spark):
    edges = [
        ("box", "pack", 2),
        ("box", "pack", 2),
        ("box", "tea", 1),
        ("pack", "tea", 3),
    ]
    edges += [
        ("gift", "loop", 1),
        ("gift", "tea", 1),
        ("loop", "loop", 1),
        ("tea", "leaf", None),
    ]
    columns = ("bundle_goods_no", "component_goods_no", "component_qty")
    components_df = make_landed_table(
        spark, "bundle_components", *(dict(zip(columns, edge)) for edge in edges)
    )
    order = make_order(
        "A",
        *(
            make_line(None, goods_no, sell_count=10)
            for goods_no in ("box", "gift", "tea")
        ),
    )
    assert to_sorted_rows(
        bundles.compute_component_demand(make_order_docs(spark, order), components_df)
    ) == [
        ("gift", 10, 0, True),
        ("tea", 10, 70, False),
    ]


def test_allocates_lots_in_expiry_order_and_reports_unmet_demand(
    spark, many_partitions
):
    sku = {"goods_no": "G", "spec_name": "S"}
    lot_quantities = [
        ("2025-06-24", 9),
        ("2025-06-25", 1),
        ("2025-06-25", 1),
        ("2025-07-01", 2.5),
    ]
    lot_quantities += [("2025-07-02", float("inf"))]
    stock_key = {**sku, "warehouse_name": "W"}
    lot_records = [
        {**stock_key, "expiry_date": expiry, "available_qty": qty}
        for expiry, qty in lot_quantities
    ]
    pending_fields = {"trade_status": 30, "warehouse_name": "W"}
    orders_df = make_order_docs(
        spark,
        make_order(
            "first",
            {**sku, "sell_count": 2},
            {**sku, "sell_count": 1},
            **pending_fields,
        ),
        make_order(
            "a_without_time",
            {**sku, "sell_count": 4},
            {"sell_count": 7},
            **pending_fields,
        )
        | {"trade_time": None},
    )
    allocation_df = lots.allocate_by_expiry(
        orders_df, make_landed_table(spark, "lot_records", *lot_records), TODAY
    )
    assert to_sorted_rows(allocation_df.drop("batch_no")) == [
        ("a_without_time", 0, None, Decimal("2.5")),
        ("a_without_time", 0, day("2025-07-01"), Decimal("1.5")),
        ("a_without_time", 1, None, 7),
        ("first", 0, TODAY, 2),
        ("first", 1, day("2025-07-01"), 1),
    ]


def test_profit_uses_latest_stock_cost_as_of_order_date(spark):
    snapshots = [
        ("2025-06-01", 1, 1),
        ("2025-06-01", 2, 2),
        ("2025-06-10", 0, 9),
        ("2025-06-11", 1, 5),
    ]
    columns = ("pulled_on", "current_quantity", "cost_price")
    records = [
        {"goods_no": "G", "sku_name": "S", **dict(zip(columns, snapshot))}
        for snapshot in snapshots
    ]
    order_line = make_line(None, "G", spec_name="S", sell_count=3, sell_total=10)
    trade_times = ("2025-05-31 23:59", "2025-06-10 23:59", "2025-06-11 00:00")
    orders_df = make_order_docs(
        spark, *(make_order(time, order_line, trade_time=time) for time in trade_times)
    )
    restated_df = stock.compute_profit_at_stock_cost(
        orders_df, make_landed_table(spark, "stock_records", *records)
    )
    assert to_sorted_rows(restated_df, "cost_date", "unit_cost", "restated_profit") == [
        (None, None, None),
        (day("2025-06-01"), Decimal("1.6667"), Decimal("4.9999")),
        (day("2025-06-11"), 5, -5),
    ]


def test_bisects_windows_at_row_cap_down_to_minimum_size(spark):
    orders_df = make_order_docs(
        spark, *[make_order("A", trade_time="2025-06-01 03:00")] * 2
    )
    period = TimeRange(parse_datetime("2025-06-01"), parse_datetime("2025-06-01 04:30"))
    windows_df = windows.split_oversized_windows(
        orders_df, "trade_time", period, 2, timedelta(hours=4)
    )
    assert [
        (f"{start:%H:%M}", f"{end:%H:%M}", *rest)
        for start, end, *rest in to_sorted_rows(windows_df)
    ] == [
        ("00:00", "02:00", 1, 0, False),
        ("02:00", "03:00", 2, 0, False),
        ("03:00", "04:00", 2, 2, True),
        ("04:00", "04:30", 0, 0, False),
    ]


def test_quarantines_invalid_ranges_and_cast_failures(spark, run):
    reversed_range_run = {
        "run_id": 1,
        "run_at": "2025-06-01",
        "start_arg": "2025-06-02",
    }
    runs_df = make_landed_table(spark, "sync_runs", reversed_range_run)
    assert (
        to_sorted_rows(
            windows.count_orders_per_fetch_window(runs_df, make_order_docs(spark), run)
        )
        == []
    )
    assert to_sorted_rows(run.quarantined("refused_ranges"), "run_id") == [(1,)]
    ledger_df = make_landed_table(
        spark, "ledger_rows", *({"sales_qty": text} for text in ("1", "", "x", "1e20"))
    )
    assert to_sorted_rows(
        loads.audit_casts(ledger_df, {"sales_qty": AMOUNT}, [], "row_id", run)
    ) == [("sales_qty", 1, 1, 1, 1)]
    assert to_sorted_rows(run.quarantined("failed_cells"), "row_id", "text") == [
        (3, "x"),
        (4, "1e20"),
    ]
