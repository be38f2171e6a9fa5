"""Tests for the stock and inventory snapshot jobs and the inventory refresh workflow."""

from dataclasses import replace
from decimal import Decimal

import pytest

from orderloom.plans import inventory, warehouse_stock
from orderloom.plans.intake import IncompleteInputError
from orderloom.sinks.catalog import Database
from orderloom.sources.exports import list_files
from tests.builders import (
    parse_datetime,
    make_csv_file,
    day,
    make_landed_table,
    make_stock_page,
    make_workbook_file,
)
from tests.support import to_sorted_rows

TODAY = day("2025-06-25")
NOW = parse_datetime("2025-06-25 23:00")


def test_stock_sync_loads_active_warehouses_and_export_round_trips(spark, database):
    warehouses_df = make_landed_table(
        spark,
        "warehouses",
        {"warehouse_code": "W1"},
        {"warehouse_code": "W1", "is_delete": 0},
        {"warehouse_code": "closed", "is_blockup": 1},
        {"warehouse_code": "silent"},
        {"warehouse_code": ""},
    )
    record = {"goodsNo": "007", "currentQuantity": "1.00005", "threedayQuantity": 30}
    pages = [make_stock_page(0, [record, record]), make_stock_page(1, 0)]
    pages += [make_stock_page(0, 2, fetch_id=2, warehouse_code="closed")]
    pages += [make_stock_page(0, 1, fetch_id=3, warehouse_code="")]
    responses_df = make_landed_table(spark, "stock_pages", *pages)
    run = warehouse_stock.sync_warehouse_stock(
        responses_df, warehouses_df, database, TODAY
    )
    stock_df = database.read("warehouse_stock")
    columns = ("goods_no", "stock_qty", "sales_qty_30d", "data_date")
    assert (
        to_sorted_rows(stock_df, *columns)
        == [("007", Decimal("1.0001"), 30, TODAY)] * 2
    )
    assert to_sorted_rows(run.reported("records_per_warehouse")) == [
        ("W1", 2),
        ("silent", 0),
    ]

    scratch_database = Database.scratch(spark)
    warehouse_stock.import_stock_files(
        list_files(spark, run.export_folder), scratch_database, TODAY
    )
    assert to_sorted_rows(scratch_database.read("warehouse_stock")) == to_sorted_rows(
        stock_df
    )


def test_extra_column_types_are_inferred_across_files_and_preserved(spark, database):
    def import_files(*files):
        files_df = make_landed_table(spark, "export_files", *files)
        return warehouse_stock.import_stock_files(
            files_df, database, TODAY, strict=False
        )

    import_files(
        make_workbook_file(
            ["boxes", "volume", "bin_code", "数据日期"], [3, 2, 12, "2020-01-01"]
        ),
        make_csv_file(
            ["Volume", "bin_code", "盘点日期", "a.b"], ["0.5", "007", "not yet", ""]
        ),
        make_csv_file(["货品编号", "due_date"]),
        make_csv_file(["boxes"], ["007"], ["1e3"]),
    )
    extra_dtypes = dict(database.read("warehouse_stock").dtypes[22:])
    assert extra_dtypes == {
        "a.b": "string",
        "bin_code": "string",
        "boxes": "bigint",
        "due_date": "date",
        "Volume": "decimal(18,6)",
        "盘点日期": "date",
    }
    stock_df = database.read("warehouse_stock")
    assert to_sorted_rows(stock_df, "bin_code", "boxes", "Volume", "data_date") == [
        (None, 7, None, TODAY),
        (None, 1000, None, TODAY),
        ("007", None, Decimal("0.5"), TODAY),
        ("12", 3, 2, TODAY),
    ]
    # The malformed cells and truncated workbook are synthetic test data.
    run = import_files(make_csv_file(["boxes", "库存数量"], ["many", "1e30"]))
    assert dict(database.read("warehouse_stock").dtypes[22:]) == extra_dtypes
    assert (run.counts["failed_cells"], run.counts["published_rows"]) == (2, 1)
    run = import_files({"file_name": "cut.xlsx", "file_bytes": b"PK"})
    assert (
        run.counts["files_unreadable"],
        database.read("warehouse_stock").count(),
    ) == (1, 1)


def test_file_without_stock_headers_does_not_overwrite_snapshot(spark, database):
    def import_csv(*rows):
        files_df = make_landed_table(spark, "export_files", make_csv_file(*rows))
        warehouse_stock.import_stock_files(files_df, database, TODAY)

    import_csv(["货品编号"], *([f"G{n}"] for n in range(25_000)))
    # Simulate receiving an HTML error page instead of an export.
    with pytest.raises(IncompleteInputError):
        import_csv(["<html>"], ["<body>Please log in</body></html>"])
    stock_df = database.read("warehouse_stock")
    assert (stock_df.select("goods_no").distinct().count(), len(stock_df.columns)) == (
        25_000,
        22,
    )


def test_shelf_life_pct_is_not_clamped_and_requires_positive_duration(spark, database):
    date_ranges = [
        ("2025-06-23", "2025-06-26"),
        ("2025-06-15", "2025-06-20"),
        ("2025-06-27",) * 2,
    ]
    lots = [
        {"production_date": production_date, "expiry_date": expiry_date}
        for production_date, expiry_date in date_ranges
    ]
    lots += [{"stock_qty": 2.5, "available_qty": float("nan"), "shelf_life": 1e30}]
    inventory.snapshot_lot_stock(
        make_landed_table(spark, "lot_records", *lots), database, NOW
    )
    columns = ("days_left", "days_left_pct", "stock_qty", "available_qty", "shelf_life")
    assert to_sorted_rows(database.read("batch_stock"), *columns) == [
        (None, None, 2, None, None),
        (-5, -100, None, None, None),
        (1, Decimal("33.33"), None, None, None),
        (2, None, None, None, None),
    ]


def test_failed_step_blocks_downstream_steps_and_restart_skips_completed_steps(
    spark, database
):
    def get_status():
        return [
            row[2:4]
            for row in to_sorted_rows(inventory.get_inventory_status(database, NOW))
        ]

    inputs = inventory.InventoryInputs(
        make_landed_table(spark, "channels", {"shop_id": "1"}),
        make_landed_table(spark, "stock_pages", make_stock_page(0, 2, feed="total")),
        make_landed_table(spark, "stock_records", {}, {}, {"pulled_on": "2025-06-01"}),
        make_landed_table(spark, "lot_records", {}),
    )
    with pytest.raises(IncompleteInputError):
        inventory.refresh_inventory(inputs, database, NOW)
    assert get_status() == [(1, 1), (None, 0), (None, 0), (None, 0)]
    corrected_inputs = replace(
        inputs,
        channels=make_landed_table(spark, "channels", {}, {}, {}),
        stock_pages=make_landed_table(
            spark, "stock_pages", make_stock_page(0, 1, feed="total")
        ),
    )
    inventory.refresh_inventory(corrected_inputs, database, NOW)
    assert get_status() == [(1, 1), (2, 1), (2, 2), (2, 1)]
