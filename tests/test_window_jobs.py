"""Tests for jobs that load the order header and ledger tables by order time window or by key."""

from decimal import Decimal

import pytest

from orderloom.plans import ledger_loads, window_sync
from orderloom.plans.intake import IncompleteInputError
from tests.builders import (
    parse_datetime,
    make_csv_file,
    make_landed_table,
    make_workbook_file,
)
from tests.support import to_sorted_rows

HEADER = ["下单时间", "订单编号", "货品数量", "实付金额"]


def test_header_sync_replaces_window_idempotently(spark, database):
    def run_sync(run_at, *rows, **bounds):
        files_df = make_landed_table(
            spark,
            "export_files",
            *([make_workbook_file(HEADER, *rows)] if rows else [])
        )
        return window_sync.sync_order_headers(
            files_df, database, parse_datetime(run_at), **bounds
        )

    def read_order_headers(*columns):
        return to_sorted_rows(database.read("order_headers"), "trade_no", *columns)

    run_sync(
        "2025-05-30",
        ["2025-05-25 23:59:59", "kept"],
        ["2025-05-26 00:00:00", "dropped out"],
    )
    rows = (
        [45809.5, "new", 2.5, 1.005],
        ["2025-05-01 00:00:00", "early"],
        [None, None, 3],
    )
    for _ in range(2):
        run = run_sync("2025-06-25 22:00", *rows)
        assert read_order_headers(
            "order_time", "goods_qty", "paid_amount", "updatetime"
        ) == [
            (
                "kept",
                parse_datetime("2025-05-25 23:59:59"),
                None,
                None,
                parse_datetime("2025-05-30"),
            ),
            (
                "new",
                parse_datetime("2025-06-01 12:00"),
                2,
                Decimal("1.01"),
                parse_datetime("2025-06-25 22:00"),
            ),
        ]
    reasons = to_sorted_rows(run.quarantined("rejected_rows"), "record_no", "reason")
    assert reasons == [(1, "before_window"), (2, "no_order_time")]
    run_sync(
        "2025-06-26",
        start=parse_datetime("2025-06-01 12:00"),
        end=parse_datetime("2025-06-01 12:01"),
    )
    assert read_order_headers() == [("kept",)]
    with pytest.raises(ValueError, match="must start before"):
        run_sync(
            "2025-06-26",
            start=parse_datetime("2025-06-02"),
            end=parse_datetime("2025-06-01"),
        )


# These malformed workbooks are synthetic test data.
@pytest.mark.parametrize(
    "spoilt",
    [
        pytest.param({"file_name": "cut.xlsx", "file_bytes": b"PK"}, id="cut off"),
        pytest.param(
            make_workbook_file(["订单时间", "订单编号"], ["2025-06-20", "A"]),
            id="renamed label",
        ),
        pytest.param(
            make_workbook_file(HEADER, ["20/06/2025", "A"]), id="no loadable row"
        ),
    ],
)
def test_malformed_workbook_does_not_clear_window(spark, database, spoilt):
    valid_files_df = make_landed_table(
        spark, "export_files", make_workbook_file(HEADER, ["2025-06-20 10:00:00", "A"])
    )
    window_sync.sync_order_headers(
        valid_files_df, database, parse_datetime("2025-06-24")
    )
    malformed_files_df = make_landed_table(spark, "export_files", spoilt)
    with pytest.raises(IncompleteInputError):
        window_sync.sync_order_headers(
            malformed_files_df, database, parse_datetime("2025-06-25")
        )
    assert database.read("order_headers").count() == 1


def test_ledger_sync_parses_date_cells_and_reports_ignored_cells(spark, database):
    workbook = make_workbook_file(
        ["order_time", None, "trade_no", "trade_no"], [45828.5, "x", "A", "B"]
    )
    files_df = make_landed_table(spark, "export_files", workbook)
    run = window_sync.sync_order_ledger(
        files_df, database, parse_datetime("2025-06-25")
    )
    stored_rows = to_sorted_rows(
        database.read("order_ledger"), "trade_no", "order_time"
    )
    assert stored_rows == [("A", parse_datetime("2025-06-20 12:00"))]
    assert to_sorted_rows(run.quarantined("suspect_files"), "ignored_cells") == [(2,)]


def test_export_at_row_cap_is_flagged_but_loaded(spark, database):
    row = ["2025-06-20 10:00:00", "A"]
    exports = (
        make_workbook_file(HEADER, row, run_id=1),
        make_workbook_file(HEADER, row, row, run_id=1),
    )
    sync_run = {"run_id": 1, "job_name": "order_header", "run_at": "2025-06-25"}
    files_df = make_landed_table(spark, "export_files", *exports)
    runs_df = make_landed_table(spark, "sync_runs", sync_run)
    run = window_sync.apply_header_runs(files_df, runs_df, database, row_cap=2)
    assert to_sorted_rows(
        run.quarantined("suspect_files").filter("at_row_cap"), "file_id"
    ) == [(2,)]
    assert run.counts["published_rows"] == 3


def test_ledger_rows_from_invalid_runs_are_rejected(spark, database):
    run_defaults = {"job_name": "order_ledger", "run_at": "2025-06-25 23:00"}
    runs_df = make_landed_table(
        spark,
        "sync_runs",
        {"run_id": 1, **run_defaults},
        {"run_id": 2, **run_defaults, "start_arg": "2025-06-26"},
        {"run_id": 3, **run_defaults, "job_name": "order_header"},
    )
    rows = [
        {"run_id": run_id, "order_time": "2025-06-01 00:00:00"} for run_id in (1, 2, 3)
    ]
    rows += [{"run_id": 1, "order_time": "2025-06-26 00:00:00", "sales_qty": "inf"}]
    run = window_sync.apply_ledger_runs(
        make_landed_table(spark, "ledger_rows", *rows), runs_df, database
    )
    reasons = to_sorted_rows(run.quarantined("rejected_rows"), "row_id", "reason")
    assert reasons == [(2, "refused_run"), (3, "unknown_run"), (4, "after_window")]
    assert {
        "published_rows": 1,
        "refused_runs": 1,
        "failed_cells": 1,
    }.items() <= run.counts.items()


def test_ledger_sync_defaults_to_month_to_date(spark, database):
    rows = (["2025-05-31 23:59:59", "may"], ["2025-06-01 00:00:00", "june"])
    files_df = make_landed_table(
        spark, "export_files", make_csv_file(["order_time", "trade_no"], *rows)
    )
    window_sync.sync_order_ledger(
        files_df, database, parse_datetime("2025-06-01 09:30")
    )
    assert to_sorted_rows(database.read("order_ledger"), "trade_no") == [("june",)]


def test_ledger_batches_replace_rows_by_specified_keys(spark, database):
    lines = [
        (1, "A", "1"),
        (1, "A", "2"),
        (1, "nan", "1"),
        (2, "A", "1"),
        (2, "nan", "1"),
    ]
    records = [dict(zip(("run_id", *ledger_loads.LINE_KEY), line)) for line in lines]
    ledger_df = make_landed_table(spark, "ledger_rows", *records)
    with pytest.raises(ValueError, match="at least one key"):
        ledger_loads.replace_ledger_orders(ledger_df, database, keys=[])
    ledger_loads.replace_ledger_orders(ledger_df, database, keys=ledger_loads.LINE_KEY)
    assert to_sorted_rows(database.read("ledger_lines"), "row_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_ledger_rows_without_a_key_are_quarantined(spark, run):
    line_ids = ["1", "\u3000", "None", None]
    ledger_df = make_landed_table(
        spark,
        "ledger_rows",
        *({"trade_no": "A", "sub_trade_id": line_id} for line_id in line_ids)
    )
    assert to_sorted_rows(
        ledger_loads.enforce_ledger_key(ledger_df, run), "row_id"
    ) == [(1,)]
    assert run.quarantined("rows_without_key").count() == 3
