"""Jobs that read exported files match a pure-Python reference implementation."""

import csv
import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq
import pytest
from orderloom.plans import queries
from tests.builders import make_order_docs, make_line, make_order
from tests.support import to_sorted_rows

NUMBER_PATTERN = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.1"


def read_exported_files(data_dir, kind=None):
    """Return each file's row with its records keyed by header label, or ``None`` if unreadable."""
    files = (
        pq.read_table(data_dir / "export_files.parquet").sort_by("file_id").to_pylist()
    )
    return [
        (file, parse_file_records(file))
        for file in files
        if kind in (None, file["export_kind"])
    ]


def parse_file_records(file):
    content = file["file_bytes"]
    if not file["file_name"].endswith(".xlsx"):
        return list(
            csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        )
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    workbook = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): workbook.read(name).decode()
        for name in workbook.namelist()
    }
    first_sheet_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{first_sheet_id}"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(r"(?s)<si>(.*?)</si>", parts["sharedStrings.xml"])

    def extract_text(attributes, inner_xml):
        if 't="s"' in attributes:
            inner_xml = shared_strings[int(extract_text("", inner_xml))]
        return html.unescape(re.sub(r"<[^>]*>", "", inner_xml))

    header, *rows = (
        {
            c: extract_text(*cell)
            for c, *cell in re.findall(r'(?s)<c r="([A-Z]+)([^>]*)>(.*?)</c>', row)
        }
        for row in re.findall(r"(?s)<row[^>]*>(.*?)</row>", parts[sheet_path])
    )
    return [{header[column]: cell for column, cell in row.items()} for row in rows]


def cast_cell(cell, dtype, allow_serial_dates=False):
    if cell in (None, "", "nan", "None", "NaT", "\\N"):
        return None
    if dtype == "string":
        return cell
    number = Decimal(cell) if re.fullmatch(NUMBER_PATTERN, cell) else None
    if dtype in ("date", "timestamp_ntz"):
        if allow_serial_dates and number is not None:
            seconds = (number * 86400).to_integral_value(ROUND_HALF_UP)
            return datetime(1899, 12, 30) + timedelta(seconds=int(seconds))
        try:
            timestamp = datetime.fromisoformat(cell.strip(" "))
        except ValueError:
            return None
        return timestamp.date() if dtype == "date" else timestamp
    if number is None:
        return None
    precision, scale = map(
        int, re.findall(r"\d+", dtype) or (9 if dtype == "int" else 18, 0)
    )
    rounding_mode = ROUND_HALF_EVEN if dtype == "decimal(18,0)" else ROUND_HALF_UP
    rounded = number.quantize(Decimal(10) ** -scale, rounding_mode, Context(prec=60))
    return rounded if abs(rounded) < 10 ** (precision - scale) else None


def cast_record(record, result_df, spec, allow_serial_dates=False):
    return {
        name: cast_cell(
            record.get(spec.labels.get(name, name)), dtype, allow_serial_dates
        )
        for name, dtype in result_df.dtypes
    }


def test_wide_table_merges_schemas_across_files(spark, tmp_path):
    order_docs = (
        make_order_docs(spark, make_order("A", make_line("1"), flag_names=["urgent"]))
        .drop("shop_name")
        .toArrow()
    )
    (tmp_path / "order_docs.parquet").mkdir()
    for name, table in (
        ("a", order_docs.drop_columns("flag_names")),
        ("b", order_docs),
    ):
        pq.write_table(table, tmp_path / "order_docs.parquet" / f"{name}.parquet")
    wide_df = queries.order_wide_table(spark, str(tmp_path))
    assert to_sorted_rows(wide_df, "shop_name", "flag_names") == [
        ("", ""),
        ("", '["urgent"]'),
    ]
