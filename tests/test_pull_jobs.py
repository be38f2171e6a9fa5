"""Tests for jobs that pull their input from the ERP. All upstream sources are faked."""

from datetime import timedelta

import pytest
from orderloom.operators.ranges import TimeRange, build_range_windows
from orderloom.plans.intake import IncompleteInputError
from orderloom.plans.ledger_export import export_ledger, summarize_stored_by_request
from orderloom.sources.extract import RequestPolicy
from orderloom.sources.tables import read_table
from tests.builders import parse_datetime, make_workbook_file
from tests.support import to_sorted_rows

NOW = parse_datetime("2025-06-25 23:00")
NO_DELAY_PACING = RequestPolicy(
    connections=2, attempts=2, pause_seconds=0, backoff_seconds=0
)
# Two rows at 00:30 (one Excel serial date, one string) and one row at 03:00.
LEDGER_ROWS_BY_HOUR = {
    0.5: [[45809 + 0.5 / 24, "A"], ["2025-06-01 00:30:00", "B"]],
    3: [[45809.125, "C"]],
}


def make_fake_exporter(header):
    def build_workbook(start, end):
        rows = [
            row
            for hour, rows in LEDGER_ROWS_BY_HOUR.items()
            if start <= hour < end
            for row in rows
        ]
        return make_workbook_file(header, *rows)["file_bytes"]

    workbooks = {
        (start, end): build_workbook(start, end)
        for start in range(4)
        for end in range(1, 5)
    }
    return lambda window: workbooks[
        window["window_start"].hour, window["window_end"].hour
    ]


def test_export_splits_windows_at_row_cap_and_rejects_missing_time_column(
    spark, database
):
    windows_df = build_range_windows(
        spark,
        TimeRange(parse_datetime("2025-06-01"), parse_datetime("2025-06-01 04:00")),
    )
    run = export_ledger(
        make_fake_exporter(["order_time", "trade_no"]), windows_df, database, NOW, 2, 2
    )
    requests_df = summarize_stored_by_request(
        run.reported("requests"), database.read("order_ledger")
    )
    outcomes_df = requests_df.selectExpr(
        "hour(window_start)", "depth", "outcome", "stored_rows"
    )
    assert to_sorted_rows(outcomes_df) == [
        (0, 0, "split", 0),
        (0, 1, "split", 0),
        (0, 2, "oversized", 2),
        (1, 2, "loaded", 0),
        (2, 1, "loaded", 1),
    ]
    assert run.counts["files_at_row_cap"] == 1
    with pytest.raises(IncompleteInputError):
        export_ledger(
            make_fake_exporter(["time", "trade_no"]),
            windows_df,
            database,
            NOW,
            connections=1,
        )
    half_past_midnight = parse_datetime("2025-06-01 00:30")
    stored_rows = to_sorted_rows(
        database.read("order_ledger"), "trade_no", "order_time"
    )
    assert stored_rows == [
        ("A", half_past_midnight),
        ("B", half_past_midnight),
        ("C", parse_datetime("2025-06-01 03:00")),
    ]


def test_export_rejects_non_contiguous_windows(spark, database):
    hourly_windows_df = build_range_windows(
        spark,
        TimeRange(parse_datetime("2025-06-01"), parse_datetime("2025-06-02")),
        timedelta(hours=1),
    )
    with pytest.raises(ValueError, match="without gaps"):
        export_ledger(
            make_fake_exporter([]),
            hourly_windows_df.filter("window_no != 2"),
            database,
            NOW,
        )
