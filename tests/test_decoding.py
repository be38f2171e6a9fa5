"""Tests for decoding individual Excel workbooks and CSV files."""

import pytest

from orderloom.sources.decoding import DECODING_ERRORS, decode_file
from tests.builders import make_workbook_bytes, make_workbook_file


def test_decodes_all_workbook_cell_types():
    shared_strings_xml = (
        "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t>a_x000D_b_x005F_x000D_</t></si><si><t/></si>"
    )
    sheet_xml = (
        '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>'
        '<row><c r="B2"><f>1+1</f><v>2.50</v></c><c r="C2" s="1"/>'
        '<c r="D2" t="s"><v>3</v></c></row>'
        '<row/><row><c t="inlineStr"><is><t> 007 </t></is></c></row><row><c r="A5" s="1"/></row>'
    )
    assert list(
        decode_file("BOOK.XLSX", make_workbook_bytes(sheet_xml, shared_strings_xml))
    ) == [
        ["plain", "rich", "a\rb_x000D_"],
        [None, "2.50", None, ""],
        [],
        [" 007 "],
    ]


def test_decodes_columns_beyond_z():
    (row,) = decode_file(
        "a.xlsx", make_workbook_file([*[None] * 27, "AB"])["file_bytes"]
    )
    assert row.index("AB") == 27


def test_csv_preserves_quotes_backslashes_and_line_breaks():
    content = '\ufeffa,b\r\n"x ""y""\r\nz",c:\\\n\n1\n'.encode()
    assert list(decode_file("a.txt", content)) == [
        ["a", "b"],
        ['x "y"\r\nz', "c:\\"],
        ["1"],
    ]


# The corrupt files are synthetic test data.
@pytest.mark.parametrize(
    ("name", "content"),
    [
        pytest.param(
            "a.xlsx", make_workbook_file(["a"])["file_bytes"][:200], id="cut off"
        ),
        pytest.param("a.xlsx", make_workbook_bytes("<row><c>"), id="broken xml"),
        pytest.param(
            "a.xlsx",
            make_workbook_bytes('<row><c t="s"><v>9</v></c></row>'),
            id="no string",
        ),
        pytest.param("a.xlsx", b"a,b\n", id="not a workbook"),
        pytest.param("a.csv", b'a,b\n"open', id="open quote"),
        pytest.param("a.csv", b"a,b\n1,2,3\n", id="surplus field"),
        pytest.param("a.csv", "仓库".encode("gbk"), id="other encoding"),
    ],
)
def test_corrupt_files_raise_decoding_error(name, content):
    with pytest.raises(DECODING_ERRORS):
        list(decode_file(name, content))
