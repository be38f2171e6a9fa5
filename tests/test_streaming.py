"""Tests for streaming jobs: late data, corrections, and recovery from mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.operators.merge import BatchKeys
from orderloom.schemas.landed import LANDED_TABLES
from orderloom.sinks.catalog import Load
from orderloom.sinks.loads import append_rows
from orderloom.streaming import bursts, ingest, monitoring, sales, stock
from orderloom.streaming.landing import landing_stream
from tests.builders import (
    parse_datetime,
    day,
    make_landed_table,
    make_line,
    make_order,
    make_order_page,
)
from tests.support import to_sorted_rows


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends a file to a table's landing folder and returns its stream."""

    def write_landing_file(*rows, table="order_docs"):
        landing_path = str(tmp_path / table)
        make_landed_table(spark, table, *rows).coalesce(1).write.mode("append").parquet(
            landing_path
        )
        return landing_stream(spark, landing_path, LANDED_TABLES[table])

    return write_landing_file


@pytest.fixture
def interrupt(monkeypatch, database):
    """Provide a helper that runs a job and injects a failure right after its first table commit."""
    original_commit = Load.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("stop made up for the test")

    def run_with_failure(job, stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stop"
        ):
            patch.setattr(Load, "commit", commit_then_fail)
            job(stream, database)

    return run_with_failure


def version(number, *lines, **header):
    return make_order(
        "A", *lines, doc_id=number, gmt_modified=f"2025-06-2{number}", **header
    )


def test_stale_versions_are_ignored_and_do_not_restore_deleted_orders(
    database, land, interrupt
):
    def sync_and_get_keys(*documents):
        return to_sorted_rows(
            sales.sync_sales_detail(land(*documents), database), "sub_trade_id"
        )

    order_v2 = version(2, make_line("kept"), make_line("None"))
    interrupt(sales.sync_sales_detail, land(order_v2))
    assert sync_and_get_keys(version(1, make_line("old"))) == [("kept",)]
    interrupt(
        sales.sync_sales_detail, land(version(3, make_line("moved"), trade_time=None))
    )
    assert sync_and_get_keys(order_v2) == [("moved",)]
    interrupt(sales.sync_sales_detail, land(version(4, is_delete=1)))
    assert sync_and_get_keys(order_v2) == []
    assert to_sorted_rows(database.read("sales_detail_rejected"), "sub_trade_id") == [
        ("None",)
    ]


def test_small_batch_has_low_write_amplification(spark, database, land):
    def list_data_files():
        tables = ("sales_detail", "sales_detail_versions")
        return {file for table in tables for file in database.read(table).inputFiles()}

    order_dates = [f"2025-06-{1 + n % 20:02}" for n in range(200)]
    initial_orders = (
        make_order(str(n), make_line("1"), trade_time=time)
        for n, time in enumerate(order_dates)
    )
    sales.sync_sales_detail(land(*initial_orders), database)
    files_before = list_data_files()
    late_update = make_order(
        "3", make_line("2"), trade_time=order_dates[3], gmt_modified="2025-06-25"
    )
    assert sales.sync_sales_detail(land(late_update), database).count() == 200
    # Ten rows in the updated order's date partition, plus one version log row.
    assert spark.read.parquet(*(list_data_files() - files_before)).count() == 11


def test_sales_key_lookup_includes_only_replaced_orders(database, land, monkeypatch):
    key_lookups = []
    original_init = BatchKeys.__init__

    def spy_init(batch_keys, *args, **kwargs):
        original_init(batch_keys, *args, **kwargs)
        key_lookups.append(to_sorted_rows(batch_keys.rows))

    monkeypatch.setattr(BatchKeys, "__init__", spy_init)
    sales.sync_sales_detail(land(version(1)), database)
    assert key_lookups == []
    assert (
        sales.sync_sales_detail(land(version(2), make_order("B")), database).count()
        == 2
    )
    version_log_keys, sales_keys = key_lookups
    assert version_log_keys == [("A",), ("B",)]
    assert sales_keys == [("A", parse_datetime("2025-06-20 10:00"))]


def test_duplicate_null_time_and_null_key_orders_are_processed_once_after_restart(
    database, land, interrupt
):
    order_v1 = version(
        1, make_line("1", "first"), make_line("1", "again"), None, trade_time=None
    )
    interrupt(
        sales.sync_sales_detail,
        land(order_v1, order_v1, make_order("B", trade_time=None)),
    )
    sales_df = sales.sync_sales_detail(land(), database)
    assert to_sorted_rows(sales_df, "sub_trade_id", "goods_no") == [
        ("1", "first"),
        ("A__2", None),
        ("B__0", None),
    ]
    sales_df = sales.sync_sales_detail(
        land(version(2, make_line("2")), order_v1, make_order(None)), database
    )
    assert to_sorted_rows(sales_df, "sub_trade_id") == [("2",), ("B__0",)]
    assert to_sorted_rows(database.read("sales_detail_rejected"), "trade_no") == [
        (None,)
    ]


def test_daily_profit_retracts_superseded_versions_exactly_once(
    database, land, interrupt
):
    def update_and_get_totals(*documents):
        return to_sorted_rows(sales.maintain_daily_profit(land(*documents), database))

    order_date = day("2025-06-20")
    order_v1 = version(1, make_line(sell_total=10, cost=4))
    assert update_and_get_totals(
        order_v1, make_order("B", make_line(sell_total=1))
    ) == [(order_date, None, 2, 2, 1, 11, 6)]
    order_b_totals = (order_date, None, 1, 1, 0, 1, None)
    order_v2 = version(
        2, make_line(sell_total=7, cost=7), shop_name="S", trade_time=None
    )
    interrupt(sales.maintain_daily_profit, land(order_v2))
    assert update_and_get_totals(order_v1, order_v2) == [
        (None, "S", 1, 1, 1, 7, 0),
        order_b_totals,
    ]
    assert update_and_get_totals(version(3, is_delete=1)) == [order_b_totals]


def test_overdue_alert_opens_as_ingestion_time_advances_and_clears_on_shipment(
    database, land, interrupt
):
    def update_and_get_alerts(*documents):
        alerts_df = monitoring.alert_overdue_shipments(land(*documents), database)
        return to_sorted_rows(alerts_df, "trade_no", "seconds_overdue")

    paid_fields = {"pay_time": "2025-06-19", "last_ship_time": "2025-06-20 12:00"}
    assert update_and_get_alerts(version(1, **paid_fields)) == []
    past_deadline_stream = land(make_order("B", landed_at="2025-06-20 12:01:00.9"))
    interrupt(monitoring.alert_overdue_shipments, past_deadline_stream)
    assert update_and_get_alerts(make_order("C", landed_at="2025-06-01")) == [("A", 60)]
    assert (
        update_and_get_alerts(
            version(2, **paid_fields, consign_time="2025-06-21"),
            version(1, **paid_fields),
        )
        == []
    )


def test_hourly_counts_deduplicate_orders_across_batches(database, land, interrupt):
    interrupt(monitoring.count_hourly_orders, land(make_order("A"), make_order("A")))
    late_arrival_time = parse_datetime("2025-06-21 10:00:01")
    stream = land(
        make_order("A", landed_at=late_arrival_time),
        make_order("B", landed_at="2025-06-21 10:00:00"),
    )
    counts_df = monitoring.count_hourly_orders(stream, database)
    assert to_sorted_rows(counts_df) == [
        (None, parse_datetime("2025-06-20 10:00"), 4, 2, 1, late_arrival_time)
    ]


def test_late_order_merges_adjacent_bursts(database, land, interrupt):
    def land_orders(*events):
        return land(
            *(
                make_order(trade_no, customer_code="C", trade_time=f"2025-06-20 {t}")
                for trade_no, t in events
            )
        )

    def update_and_get_bursts(*events):
        burst_rows = to_sorted_rows(
            bursts.detect_order_bursts(land_orders(*events), database)
        )
        return [
            (f"{first:%H:%M}", f"{last:%H:%M}", count)
            for _, first, last, count in burst_rows
        ]

    assert update_and_get_bursts(
        ("A", "09:20"), ("B", "09:40"), ("C", "10:10"), ("A", "10:39")
    ) == [
        ("09:20", "09:40", 2),
        ("10:10", "10:39", 2),
    ]
    interrupt(bursts.detect_order_bursts, land_orders(("D", "09:55")))
    assert update_and_get_bursts(("E", "12:00"), ("E", "12:01")) == [
        ("09:20", "10:39", 4)
    ]


def test_keeps_latest_stock_snapshot_per_warehouse(database, land, interrupt):
    def land_stock(*records):
        columns = ("warehouse_name", "goods_no", "pulled_on")
        return land(
            *(dict(zip(columns, record)) for record in records), table="stock_records"
        )

    old_date, new_date = "2025-06-01", "2025-06-08"
    stock.maintain_latest_stock(
        land_stock((None, "gone", old_date), ("missed", "G", old_date)), database
    )
    interrupt(stock.maintain_latest_stock, land_stock((None, "G", new_date)))
    latest_df = stock.maintain_latest_stock(
        land_stock((None, "G", new_date), (None, "late", old_date)), database
    )
    assert to_sorted_rows(
        latest_df, "warehouse_name", "goods_no", "pulled_on", "record_count"
    ) == [
        (None, "G", day(new_date), 2),
        ("missed", "G", day(old_date), 1),
    ]


def test_pages_are_ingested_or_quarantined_once(database, land):
    # The HTML error page is synthetic test data.
    for pages in (
        [make_order_page("", "", "A", "A"), {"body": "<html>"}],
        [make_order_page("", "", "B")],
    ):
        orders_df = ingest.ingest_order_pages(
            land(*pages, table="order_pages"), database
        )
    assert to_sorted_rows(orders_df, "trade_no", "order_pos") == [
        ("A", 0),
        ("A", 1),
        ("B", 0),
    ]
    assert to_sorted_rows(database.read("failed_responses"), "body", "reason") == [
        ("<html>", "not_json")
    ]


def test_drops_duplicate_versions_regardless_of_lateness(database, land):
    ingest.pass_distinct_versions(land(make_order("A"), version(2)), database)
    stream = land(make_order("A", landed_at="2030-01-01"), version(1))
    assert ingest.pass_distinct_versions(stream, database).count() == 3


def test_stale_row_join_matches_regardless_of_arrival_order(spark, database, land):
    runs_df = make_landed_table(
        spark, "sync_runs", {"run_id": 1, "run_at": "2025-06-21"}
    )

    def update_and_get_stale_rows(row_id, *documents):
        ledger_stream = land(
            {"row_id": row_id, "run_id": 1, "trade_no": "A"}, table="ledger_rows"
        )
        stale_df = ingest.flag_stale_ledger_rows(
            ledger_stream, land(*documents), runs_df, database
        )
        return to_sorted_rows(stale_df, "row_id", "doc_id")

    assert update_and_get_stale_rows(1, version(1), version(2)) == [(1, 2)]
    assert update_and_get_stale_rows(2, version(2), version(8), version(9)) == [
        (1, 2),
        (1, 8),
        (2, 2),
        (2, 8),
    ]


def test_salted_join_replicates_changes_only_to_salts_containing_the_order(
    spark, database, land
):
    runs_df = make_landed_table(
        spark, "sync_runs", {"run_id": 1, "run_at": "2025-06-21"}
    )
    trade_nos = ["small", *["large"] * 200]
    ledger_stream = land(
        *({"run_id": 1, "trade_no": trade_no} for trade_no in trade_nos),
        table="ledger_rows",
    )
    changes = (
        make_order(trade_no, gmt_modified="2025-06-22")
        for trade_no in ("small", "large", "not exported")
    )
    assert (
        ingest.flag_stale_ledger_rows(
            ledger_stream, land(*changes), runs_df, database
        ).count()
        == 201
    )
    checkpoint = database.state_folder / "checkpoints" / "stale_ledger_rows"
    join_state_df = spark.read.load(
        checkpoint.path, "statestore", joinSide="right"
    ).select("value.*")
    assert to_sorted_rows(join_state_df.groupBy("trade_no").count()) == [
        ("large", 8),
        ("small", 1),
    ]


def test_stale_row_join_skips_nulls_and_deduplicates_documents_and_runs(
    spark, database, land
):
    run_times = [(1, "2025-06-21"), (1, "2025-06-21"), (2, "2025-06-22"), (3, None)]
    runs_df = make_landed_table(
        spark,
        "sync_runs",
        *({"run_id": run_id, "run_at": run_at} for run_id, run_at in run_times),
    )
    columns = ("row_id", "run_id", "trade_no")

    def update_and_get_stale_rows(*rows):
        ledger_stream = land(
            *(dict(zip(columns, row)) for row in rows), table="ledger_rows"
        )
        orders_with_nulls = (
            make_order("A", doc_id=8),
            make_order(None, doc_id=9, gmt_modified="2025-06-23"),
        )
        order_stream = land(
            version(2), version(2), version(3, is_delete=1), *orders_with_nulls
        )
        stale_df = ingest.flag_stale_ledger_rows(
            ledger_stream, order_stream, runs_df, database
        )
        return to_sorted_rows(stale_df, "row_id", "doc_id", "deleted")

    assert update_and_get_stale_rows() == []
    assert (
        update_and_get_stale_rows(
            (3, 3, "A"), (4, 4, "A"), (5, None, "A"), (6, 1, None)
        )
        == []
    )
    duplicate_row_matches = [(1, 2, False), (1, 2, False), (1, 3, True), (1, 3, True)]
    assert update_and_get_stale_rows((1, 1, "A"), (1, 1, "A"), (2, 2, "A")) == [
        *duplicate_row_matches,
        (2, 3, True),
    ]
