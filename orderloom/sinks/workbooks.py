"""Write single-sheet .xlsx workbooks of text cells, one workbook per DataFrame row."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from functools import cache
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from orderloom.sinks.documents import write_documents

# Namespaces and content types of the Office Open XML format, and the parts that every workbook shares.
_SCHEMAS = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATION = f"{_SCHEMAS}/officeDocument/2006/relationships"
_SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATION}/{{}}" Target="{{}}"/></Relationships>'
)
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_SHEET_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_SHEET_TYPE}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", "worksheets/sheet1.xml"
    ),
}

# OOXML escapes these as _xHHHH_: characters that XML cannot represent, and literal text that resembles such an escape.
_NEEDS_HEX_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\uFFFE\uFFFF]|_(?=x[0-9A-Fa-f]{4})")
_SPECIAL_CHARS = re.compile(r"[\x00-\x1f\uFFFE\uFFFF_&<>]")


@cache
def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def _escape_text(text: str) -> str:
    return escape(_NEEDS_HEX_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text))


def _build_row_xml(row_no: int, cells: Sequence[str]) -> str:
    # Most rows need no escaping or whitespace preservation. Joining on spaces exposes cell padding as a double space.
    joined_text = " ".join(["", *filter(None, cells), ""])
    tag = "<t>"
    if "  " in joined_text or _SPECIAL_CHARS.search(joined_text):
        cells, tag = [
            text and _escape_text(text) for text in cells
        ], '<t xml:space="preserve">'
    opening_xml = f'{row_no}" t="inlineStr"><is>{tag}'
    cells_xml = [
        f'<c r="{_column_letters(col_no)}{opening_xml}{text}</t></is></c>'
        for col_no, text in enumerate(cells, 1)
        if text
    ]
    return f'<row r="{row_no}">{"".join(cells_xml)}</row>'


def _zip_parts(parts: Mapping[str, str], archive: bytes = b"") -> bytes:
    """Return the ZIP `archive` with `parts` appended."""
    buffer = io.BytesIO(archive)
    with zipfile.ZipFile(buffer, "a") as zip_file:
        for name, part in parts.items():
            zip_file.writestr(zipfile.ZipInfo(name), part, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


_FIXED_ARCHIVE = _zip_parts(_FIXED_PARTS)


def build_workbook_bytes(rows: Sequence[Sequence[str]], title: str = "Sheet1") -> bytes:
    """Build a single-sheet workbook containing `rows` as text."""
    rows_xml = "".join(
        _build_row_xml(row_no, cells) for row_no, cells in enumerate(rows, 1)
    )
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATION}">'
            f'<sheets><sheet name={quoteattr(title)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    return _zip_parts(parts, _FIXED_ARCHIVE)


def _encode_sheet(sheet: pa.StructScalar) -> bytes:
    # Convert all cells in one Arrow call; `as_py` would allocate a wrapper object for each cell.
    rows = [
        cells.tolist() for cells in sheet["rows"].values.to_numpy(zero_copy_only=False)
    ]
    return build_workbook_bytes(rows, sheet["title"].as_py())


def write_workbooks(sheets_df: DataFrame, out_dir: str) -> int:
    """Write one workbook per (file name, sheet title, array of rows) record, and return the number written."""
    workbooks_df = sheets_df.toDF("name", "title", "rows").select(
        "name", struct("rows", "title")
    )
    return write_documents(workbooks_df, out_dir, encode=_encode_sheet)
