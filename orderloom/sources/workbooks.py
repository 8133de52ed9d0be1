"""Read a directory of .xlsx workbooks. Spark lists and distributes the files, and tasks unzip and parse them."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.parsing import explode_parsed
from orderloom.sources.folders import read_files

WORKBOOK_PATTERN = "*.[xX][lL][sS][xX]"

# A non-empty cell as (row number, column number, text).
Cell = tuple[int, int, str]

_MAIN_NAMESPACE = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_TEXT, _VALUE, _INLINE, _PRONUNCIATION = (
    f"{_MAIN_NAMESPACE}{tag}" for tag in ("t", "v", "is", "rPh")
)
_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CHARACTER_CODE = re.compile("_x(?![dD][89a-fA-F])([0-9A-Fa-f]{4})_")
_BUILT_IN_DATE_FORMATS = {str(format_id) for format_id in (*range(14, 23), 45, 46, 47)}
_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError, OverflowError)


class CorruptWorkbookError(ValueError):
    """Raised when a file is not a valid workbook or is incomplete."""


def _read_part(
    archive: zipfile.ZipFile, name: str, *, optional: bool = False
) -> Element:
    if optional and name not in archive.namelist():
        return Element("absent")
    return ElementTree.fromstring(archive.read(name))


def _read_string(holder: Element) -> str:
    # Fast path: only rich text has multiple runs, and iterating over an element is slower than reading it directly.
    if len(holder) == 1 and (child := holder[0]).tag == _TEXT and not len(child):
        text = child.text or ""
    else:
        text = "".join(
            [
                node.text or ""
                for run in holder
                if run.tag != _PRONUNCIATION
                for node in run.iter(_TEXT)
            ]
        )
    return (
        _CHARACTER_CODE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of cell styles with a date format. Only the style distinguishes a date from a number."""
    date_format_ids = _BUILT_IN_DATE_FORMATS | {
        num_fmt.get("numFmtId")
        for num_fmt in styles.iter(f"{_MAIN_NAMESPACE}numFmt")
        if re.search(
            "(?i)[ymdhs]",
            re.sub(
                r'"[^"]*"|\[(?![hms]+])[^]]*]|[\\_*].',
                "",
                num_fmt.get("formatCode", ""),
            ),
        )
    }
    cell_styles = styles.iterfind(f"{_MAIN_NAMESPACE}cellXfs/{_MAIN_NAMESPACE}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if style.get("numFmtId") in date_format_ids
    }


@lru_cache(maxsize=16_384)
def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_sheets(archive: zipfile.ZipFile) -> Iterator[tuple[str, list[Cell]]]:
    workbook = _read_part(archive, "xl/workbook.xml")
    targets = {
        rel.get("Id"): rel.get("Target", "")
        for rel in _read_part(archive, "xl/_rels/workbook.xml.rels")
    }
    shared_strings = [
        _read_string(item)
        for item in _read_part(archive, "xl/sharedStrings.xml", optional=True)
    ]
    date_styles = _find_date_styles(_read_part(archive, "xl/styles.xml", optional=True))
    uses_1904_epoch = any(child.get("date1904") in ("1", "true") for child in workbook)
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def read_cell_text(cell: Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext(_VALUE)
        if not value or cell_type == "e":
            return "".join(map(_read_string, cell.findall(_INLINE)))
        if cell_type == "n" and cell.get("s", "0") in date_styles:
            return str(epoch + timedelta(seconds=round(float(value) * 86_400)))
        if cell_type == "n":
            # Spreadsheet applications show 15 significant digits; the rest is floating-point error.
            return format(Decimal(f"{float(value) + 0:.15g}"), "f")
        if cell_type == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        return shared_strings[int(value)] if cell_type == "s" else value

    def read_non_empty_cells(sheet: Element) -> list[Cell]:
        cells, row_no = [], 0
        for row in sheet.iter(f"{_MAIN_NAMESPACE}row"):
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            for cell in row:
                column_no = (
                    _column_number(cell.get("r", "").rstrip("0123456789"))
                    or column_no + 1
                )
                if len(cell) == 1 and (inline := cell[0]).tag == _INLINE:
                    text = _read_string(inline)
                else:
                    text = read_cell_text(cell)
                if text:
                    cells.append((row_no, column_no, text))
        return cells

    for sheet in workbook.iterfind(f"{_MAIN_NAMESPACE}sheets/{_MAIN_NAMESPACE}sheet"):
        path = posixpath.join("/xl", targets[sheet.get(_RELATION_ID)]).lstrip("/")
        yield sheet.get("name", ""), read_non_empty_cells(_read_part(archive, path))


def read_sheets(content: bytes, max_sheets: int | None = None) -> dict[str, list[Cell]]:
    """Return the non-empty cells of each sheet, keyed by sheet name. Read only the first `max_sheets` if given."""
    try:
        sheets = dict(
            islice(_iter_sheets(zipfile.ZipFile(io.BytesIO(content))), max_sheets)
        )
    except _ARCHIVE_ERRORS + _CONTENT_ERRORS as error:
        raise CorruptWorkbookError(repr(error)) from error
    if not sheets:
        raise CorruptWorkbookError("the workbook has no sheet")
    return sheets


def read_first_sheet(content: bytes) -> list[Cell]:
    """Return the non-empty cells of a workbook's first sheet."""
    (cells,) = read_sheets(content, 1).values()
    return cells


def _parse_records(content: bytes) -> list[tuple]:
    try:
        cells = read_first_sheet(content)
    except CorruptWorkbookError as error:
        return [(None, None, None, None, str(error))]
    header = {column: text for row, column, text in cells if row == 1}
    return [
        (row - 1, column, header.get(column, ""), text, None)
        for row, column, text in cells
        if row > 1
    ]


def read_workbooks(
    spark: SparkSession, folder: str, pattern: str = WORKBOOK_PATTERN
) -> DataFrame:
    """Return one row per non-empty cell below the header of each workbook's first sheet, with the file's `name`.

    A corrupt workbook does not fail the scan; it produces a single row with the error message in `problem`.
    """
    schema = "record_no bigint, column_no int, header string, cell_text string, problem string"
    return explode_parsed(
        read_files(spark, folder, pattern).select("name", "content"),
        "content",
        _parse_records,
        schema,
    )
