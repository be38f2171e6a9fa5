"""Test data builders for landed tables, API responses and files. All data is synthetic."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from datetime import date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.schemas.landed import LANDED_TABLES

parse_datetime = datetime.fromisoformat
day = date.fromisoformat

_ID_COLUMNS = {
    "order_docs": "doc_id",
    "order_pages": "response_id",
    "stock_pages": "response_id",
    "ledger_rows": "row_id",
    "export_files": "file_id",
}
_DEFAULTS = {
    "landed_at": "2025-06-20 12:00:00",
    "trade_time": "2025-06-20 10:00:00",
    "pulled_on": "2025-06-25",
    "fetch_id": 1,
    "attempt": 1,
}
_SHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_df(
    spark: SparkSession, schema: str | StructType, *rows: tuple | dict
) -> DataFrame:
    """Build a DataFrame from tuples or dicts, coercing timestamp, date and decimal values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    arrow_table = pa.Table.from_pylist(
        [_coerce_value(row, schema) for row in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def make_landed_table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a landed table with sequential IDs starting at 1 and defaults for omitted columns."""
    records = [
        {_ID_COLUMNS.get(name): n, **_DEFAULTS, **row} for n, row in enumerate(rows, 1)
    ]
    return make_df(spark, LANDED_TABLES[name], *records)


def make_order_docs(spark: SparkSession, *orders: dict) -> DataFrame:
    return make_landed_table(spark, "order_docs", *orders)


def make_order(trade_no: str, *lines: dict | None, **header) -> dict:
    return {"trade_no": trade_no, "goods_detail": list(lines), **header}


def make_line(
    sub_trade_id: str | None = None, goods_no: str | None = None, **fields
) -> dict:
    return {"sub_trade_id": sub_trade_id, "goods_no": goods_no, **fields}


def make_response_body(data: object, code: int = 200, **envelope) -> str:
    return json.dumps({"code": code, **envelope, "result": {"data": data}})


def make_order_page(
    cursor: str, next_cursor: str | None, *orders: dict | str, **columns
) -> dict:
    trades = [
        {"tradeNo": order} if isinstance(order, str) else order for order in orders
    ]
    return {
        "scroll_id": cursor,
        "body": make_response_body({"trades": trades, "scrollId": next_cursor}),
        **columns,
    }


def make_stock_page(index: int, records: int | list[dict], **columns) -> dict:
    if isinstance(records, int):
        records = [{"goodsNo": f"G{index}-{n}"} for n in range(records)]
    defaults = {"feed": "warehouse", "warehouse_code": "W1", "page_size": 2}
    return {
        **defaults,
        "page_index": index,
        "body": make_response_body(records),
        **columns,
    }


def make_csv_file(*rows: list, **columns) -> dict:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return {
        "file_name": "export.csv",
        "file_bytes": buffer.getvalue().encode("utf-8-sig"),
        **columns,
    }


def make_workbook_file(*rows: list, **columns) -> dict:
    """Build an XLSX file record that uses inline strings and omits ``None`` cells."""

    def render_cell(col_index: int, value: object) -> str:
        col_letters = ("A" if col_index > 25 else "") + chr(ord("A") + col_index % 26)
        if isinstance(value, str):
            return f'<c r="{col_letters}1" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{col_letters}1"><v>{value}</v></c>'

    sheet_rows = "".join(
        f"<row>{''.join(render_cell(*pair) for pair in enumerate(row))}</row>"
        for row in rows
    )
    return {
        "file_name": "export.xlsx",
        "file_bytes": make_workbook_bytes(sheet_rows),
        **columns,
    }


def make_workbook_bytes(sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first listed sheet is not the one stored as ``sheet1.xml``."""
    members = {
        "xl/workbook.xml": f'<workbook {_SHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="data" r:id="b"/><sheet name="notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SHEET_XMLNS}><sheetData>{sheet_rows}"
        "</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SHEET_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _coerce_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_value(element, data_type.elementType) for element in value]
    parsers = {DecimalType: Decimal, TimestampNTZType: parse_datetime, DateType: day}
    return parsers[type(data_type)](str(value)) if type(data_type) in parsers else value
