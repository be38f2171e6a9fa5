"""Decode the bytes of an export file into rows of string cells. Runs on executors."""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

Cells = list[str | None]

# Exceptions the standard library raises for truncated, corrupt or wrong-format files.
DECODING_ERRORS = (
    csv.Error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    NotImplementedError,
    ValueError,
    zipfile.BadZipFile,
    zlib.error,
)

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def decode_file(file_name: str, content: bytes) -> Iterator[Cells]:
    """Iterate over the rows of an XLSX file's first sheet; parse any other extension as CSV."""
    return (
        _read_sheet_rows(content)
        if file_name.lower().endswith(".xlsx")
        else _read_csv_rows(content)
    )


def _read_csv_rows(content: bytes) -> Iterator[Cells]:
    csv.field_size_limit(sys.maxsize)
    lines = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    header_width = 0
    for row in filter(None, csv.reader(lines, strict=True)):
        header_width = header_width or len(row)
        if any(row[header_width:]):
            raise csv.Error("a record has more fields than the header")
        yield row


def _read_sheet_rows(content: bytes) -> Iterator[Cells]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        sheet_path, strings_path = _locate_parts(workbook)
        shared = (
            [
                _extract_text(item)
                for item in _iter_elements(workbook, strings_path, "si")
            ]
            if strings_path
            else []
        )
        # Formatting can leave trailing empty rows, so emit empty rows only if data follows them.
        pending_empty_rows = 0
        for row in _iter_elements(workbook, sheet_path, "row"):
            cells = _row_cells(row, shared)
            if all(cell is None for cell in cells):
                pending_empty_rows += 1
                continue
            yield from ([] for _ in range(pending_empty_rows))
            pending_empty_rows = 0
            yield cells


def _locate_parts(workbook: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first listed sheet and the shared strings table, if any."""
    first_sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_id = [
        value for key, value in first_sheet.attrib.items() if key.endswith("}id")
    ][0]
    members_by_id, strings_path = {}, None
    for relationship in ElementTree.fromstring(
        workbook.read("xl/_rels/workbook.xml.rels")
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members_by_id[relationship.attrib["Id"]] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            strings_path = member
    return members_by_id[sheet_id], strings_path


def _iter_elements(
    workbook: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    with workbook.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _row_cells(row: ElementTree.Element, shared: list[str]) -> Cells:
    cells: Cells = []
    for cell in row:
        column_number = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            column_number = column_number * 26 + ord(letter) - ord("A") + 1
        cells.extend([None] * (column_number - 1 - len(cells)))
        cells.append(_cell_text(cell, shared))
    return cells


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    """Return a cell's value as a string, preserving numbers exactly as stored."""
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and child.text is not None:
            return shared[int(child.text)] if cell.get("t") == "s" else child.text
    return None


def _extract_text(element: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string element, ignoring phonetic hints."""
    parts = []
    for child in element:
        if child.tag.endswith("}t"):
            parts.append(child.text or "")
        elif child.tag.endswith("}r"):
            parts.append(child.findtext("{*}t", ""))
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), "".join(parts))
