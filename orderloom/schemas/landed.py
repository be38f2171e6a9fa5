"""Schemas of the raw data landed from the ERP."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DEC = DecimalType(18, 4)
_DATE = DateType()
_TIME = TimestampNTZType()


def _struct(*field_groups: tuple[DataType, str]) -> StructType:
    """Build a StructType from (data type, space-separated field names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in field_groups
            for name in names.split()
        ]
    )


ORDER_LINE = _struct(
    (
        _TEXT,
        "sub_trade_id source_trade_no source_subtrade_no goods_no goods_name sku_no spec_name",
    ),
    (_TEXT, "barcode brand_name brand_id cate_name trade_goods_name plat_goods_id"),
    (_TEXT, "inventory_warehouse_name is_gift is_fit"),
    (ArrayType(_TEXT), "goods_tags"),
    (_TEXT, "refund_status"),
    (_DEC, "sell_count actual_send_count sell_price sell_total discount_fee cost"),
    (_DEC, "share_favourable_fee share_favourable_after_fee divide_sell_total"),
    (_DEC, "share_order_discount_fee"),
)

ORDER = _struct(
    (
        _TEXT,
        "trade_no trade_id online_trade_no source_trade_no shop_name shop_id shop_code",
    ),
    (
        _TEXT,
        "logistic_name main_postid warehouse_code warehouse_name customer_code customer_name",
    ),
    (_TEXT, "city trade_type seller_memo"),
    (ArrayType(_TEXT), "flag_names"),
    (_INT, "trade_status"),
    (_TEXT, "trade_status_explain"),
    (_INT, "is_delete"),
    (_TIME, "trade_time pay_time consign_time last_ship_time gmt_create gmt_modified"),
    (_DEC, "post_fee payment gross_profit"),
    (ArrayType(ORDER_LINE), "goods_detail"),
    (
        ArrayType(_struct((_TEXT, "pay_type"), (_DEC, "pay_amount"))),
        "trade_order_pay_list",
    ),
    (
        ArrayType(_struct((_TEXT, "sub_trade_id"), (_TIME, "consign_time"))),
        "package_detail",
    ),
)

# Field names match the ERP source, including its misspellings.
STOCK_RECORD = _struct(
    (
        _TEXT,
        "warehouse_name brand_name goods_no goods_name sku_name unit_name sku_barcode",
    ),
    (_TEXT, "last_stock_in_time"),
    (
        _DEC,
        "current_quantity can_use_quantity cost_price cost_value distrubute_quantity",
    ),
    (_DEC, "purchasing_quantity allocate_quantity sales_return_quantity"),
    (_DEC, "week_quantity threeday_quantity field5 price6 price7"),
    (
        _DEC,
        "total_sale_quantity ordering_quantity stock_out_quantity stock_in_quantity",
    ),
    (_DEC, "locking_quantity"),
)

LANDED_TABLES = {
    "order_docs": StructType(
        [*_struct((_LONG, "doc_id"), (_TIME, "landed_at")), *ORDER]
    ),
    "order_pages": _struct(
        (_LONG, "response_id fetch_id"),
        (_TIME, "window_start window_end"),
        (_TEXT, "scroll_id"),
        (_INT, "attempt"),
        (_TIME, "landed_at"),
        (_TEXT, "body"),
    ),
    "ledger_rows": _struct(
        (_LONG, "row_id run_id"),
        (
            _TEXT,
            "trade_no sub_trade_id order_time shop_name warehouse_name goods_no goods_name",
        ),
        (
            _TEXT,
            "sales_qty sales_price sales_amount cost_amount refund_status line_memo",
        ),
    ),
    "stock_records": StructType(
        [*_struct((_DATE, "pulled_on"), (_TEXT, "warehouse_code")), *STOCK_RECORD]
    ),
    "stock_pages": _struct(
        (_LONG, "response_id fetch_id"),
        (_TEXT, "feed warehouse_code"),
        (_INT, "page_index page_size attempt"),
        (_TIME, "landed_at"),
        (_TEXT, "body"),
    ),
    "lot_records": _struct(
        (
            _TEXT,
            "warehouse_name batch_no goods_no goods_name spec_name barcode brand_name",
        ),
        (_DOUBLE, "total_stock_qty stock_qty available_qty"),
        (_DATE, "production_date expiry_date"),
        (_DOUBLE, "shelf_life"),
        (_TEXT, "shelf_life_unit category"),
    ),
    "export_files": _struct(
        (_LONG, "file_id"),
        (_TEXT, "export_kind"),
        (_LONG, "run_id"),
        (_TEXT, "file_name"),
        (BinaryType(), "file_bytes"),
    ),
    "bundle_components": _struct(
        (_TEXT, "bundle_goods_no component_goods_no"), (_INT, "component_qty")
    ),
    "sync_runs": _struct(
        (_LONG, "run_id"), (_TEXT, "job_name"), (_TIME, "run_at start_arg end_arg")
    ),
    "warehouses": _struct(
        (_TEXT, "warehouse_id warehouse_code warehouse_name"),
        (_INT, "is_delete is_blockup"),
    ),
    "channels": _struct(
        (_TEXT, "shop_id shop_code shop_name channel_category company_name"),
        (_TIME, "gmt_modified"),
    ),
    "trade_statuses": _struct(
        (_INT, "trade_status"), (_TEXT, "status_label"), (BooleanType(), "is_valid")
    ),
}
