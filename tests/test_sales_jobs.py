"""Tests for jobs that build and maintain the sales detail table."""

from datetime import timedelta

import pytest

from orderloom.operators.ranges import TimeRange
from orderloom.plans import backfill
from orderloom.sinks.progress import Progress
from tests.builders import parse_datetime, day, make_order_docs, make_line, make_order
from tests.support import to_sorted_rows

TODAY = day("2025-06-25")


def test_backfill_skips_completed_windows_and_retries_uncheckpointed_window(
    spark, database, monkeypatch
):
    period = TimeRange(parse_datetime("2025-06-01"), parse_datetime("2025-06-05 12:00"))
    window_size = timedelta(hours=36)

    def run_backfill(amount, **options):
        trade_times = ("2025-06-02 11:00", "2025-06-02 12:00", "2025-06-05 12:00")
        orders_df = make_order_docs(
            spark,
            *(
                make_order(t, make_line(sell_total=amount), trade_time=t)
                for t in trade_times
            )
        )
        return backfill.backfill_sales(
            orders_df, database, period, window_size, **options
        ).counts

    assert run_backfill(1, max_windows=1)["postponed_windows"] == 2
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Progress, "finish", lambda *_: 1 / 0)
        run_backfill(2)
    assert run_backfill(3)["loaded_windows"] == 2
    assert run_backfill(4)["skipped_windows"] == 3
    totals_df = backfill.summarize_windows(
        database.read(backfill.SALES_HISTORY), period, window_size
    )
    assert [row[2:] for row in to_sorted_rows(totals_df)] == [
        (1, 1, 1),
        (1, 1, 3),
        (0, 0, None),
    ]
