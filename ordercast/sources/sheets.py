"""Cell-level parsers for workbooks and CSV files. They run inside Spark tasks, one uploaded file at a time.

Spark has no Excel data source, and its CSV source cannot match columns by each file's own header.
"""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from codecs import BOM_UTF8
from collections.abc import Container, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import Decimal
from math import copysign
from xml.etree import ElementTree

from ordercast.functions.parsing import SERIAL_EPOCH
from ordercast.schema import standard_name

# Exceptions the readers raise on truncated, mislabelled or otherwise corrupt files.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    csv.Error,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)

# The serial date of 1904-01-01 in the 1900 date system, and the IDs of the built-in date formats.
_EPOCH_1904_OFFSET_DAYS = 1462
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}


class NumberCell(str):
    """The text of a numeric or date cell. Integers have no decimal point or exponent; dates are serial numbers."""


# A 1-based row number and the row's non-empty cells, keyed by 0-based column index.
Row = tuple[int, dict[int, str]]


def csv_rows(content: bytes) -> Iterator[Row]:
    """Yield the records of a UTF-8 CSV file with LF or CRLF line endings."""
    source = io.BytesIO(content)
    source.seek(len(BOM_UTF8) if content.startswith(BOM_UTF8) else 0)
    lines = map(bytes.decode, source)
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    # A lone CR is data, but the csv module ends a record there. Mask it with a sentinel invalid in UTF-8.
    sentinel = "\ud800"
    if has_lone_cr := re.search(rb"\r(?!\n)", content):
        lines = (re.sub(r"\r(?!\n)", sentinel, line) for line in lines)
    for row_no, fields in enumerate(csv.reader(lines), start=1):
        if has_lone_cr:
            fields = [field.replace(sentinel, "\r") for field in fields]
        yield row_no, {column: field for column, field in enumerate(fields) if field}


def workbook_rows(content: bytes) -> Iterator[Row]:
    """Yield the rows of the first sheet, in tab order, of an ``.xlsx`` workbook.

    Formulas return their cached result, and error cells are treated as empty. Dates always use the 1899-12-30
    epoch: in the 1904 date system, date-formatted cells and the order date column are shifted to match.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, shared_strings, date_styles = _read_first_sheet_metadata(archive)
        row_no, date_columns = 0, None
        for _, element in ElementTree.iterparse(archive.open(sheet_path)):
            if element.tag.endswith("}row"):
                prev_row_no, row_no = row_no, int(element.get("r", row_no + 1))
                if not prev_row_no < row_no < 2**31:
                    raise ValueError(f"row {row_no} cannot follow row {prev_row_no}")
                cells = _parse_cells(
                    element, shared_strings, date_styles or (), date_columns or ()
                )
                if cells and date_styles is not None and date_columns is None:
                    date_columns = {
                        column
                        for column, name in cells.items()
                        if standard_name(name) == "order_date"
                    }
                yield row_no, cells
                element.clear()


def _read_first_sheet_metadata(
    archive: zipfile.ZipFile,
) -> tuple[str, list[str], set[str] | None]:
    """Return the first sheet's archive path, the shared strings and the date styles (1904 date system only)."""
    member = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, member)
    workbook = ElementTree.fromstring(archive.read(member))
    (rel_id,) = (
        value
        for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
        if name.endswith("}id")
    )

    def read_part(rel_type: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            archive.read(rels[rel_type]) if rel_type in rels else "<absent/>"
        )

    uses_1904 = any(
        options.get("date1904") in ("1", "true")
        for options in workbook.findall("{*}workbookPr")
    )
    shared_strings = [
        _extract_text(item) for item in read_part("sharedStrings").findall("{*}si")
    ]
    return (
        rels[rel_id],
        shared_strings,
        _find_date_styles(read_part("styles")) if uses_1904 else None,
    )


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the IDs of styles whose format shows a day or year, ignoring quoted, bracketed or escaped text."""
    formats = _DATE_FORMAT_IDS | {
        custom.get("numFmtId")
        for custom in styles.findall("{*}numFmts/{*}numFmt")
        if re.search(
            "[dyDY]", re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", custom.get("formatCode", ""))
        )
    }
    return {
        str(i)
        for i, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if style.get("numFmtId") in formats
    }


def _read_relationships(archive: zipfile.ZipFile, member: str) -> dict[str, str]:
    """Return the archive paths that ``member`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(member)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _parse_cells(
    row: ElementTree.Element,
    shared_strings: list[str],
    date_styles: Container[str],
    date_columns: Container[int],
) -> dict[int, str]:
    namespace = row.tag.removesuffix("row")
    cells, column = {}, -1
    for cell in row.findall(f"{namespace}c"):
        column = (
            _parse_column_index(cell.get("r")) if "r" in cell.attrib else column + 1
        )
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        else:
            value = cell.findtext(f"{namespace}v")
            if value and cell_type == "s":
                value = shared_strings[int(value)]
        if value and cell_type == "n":
            is_1904_date = column in date_columns or cell.get("s") in date_styles
            cells[column] = _parse_number_cell(
                value, _EPOCH_1904_OFFSET_DAYS if is_1904_date else 0
            )
        elif value and cell_type != "e":
            cells[column] = _iso_date_to_serial(value) if cell_type == "d" else value
    return cells


def _parse_number_cell(text: str, offset: int) -> NumberCell:
    if offset or not text.isdigit():
        with suppress(ValueError):
            number = float(text) + offset
            text = str(
                int(Decimal(repr(number)))
                if number.is_integer()
                else number if offset else text
            )
    return NumberCell(text)


def _iso_date_to_serial(text: str) -> str:
    """Convert an ISO date to a serial whose integer part is the day, even pre-epoch. Time-only values stay text."""
    try:
        elapsed = datetime.fromisoformat(text).replace(
            tzinfo=None
        ) - datetime.fromordinal(SERIAL_EPOCH.toordinal())
    except ValueError:
        return text
    return _parse_number_cell(
        str(
            elapsed.days
            + copysign(timedelta(seconds=elapsed.seconds) / timedelta(1), elapsed.days)
        ),
        0,
    )


def _parse_column_index(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    # Workbooks escape control characters that XML cannot represent, e.g. as _x000D_.
    return (
        re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
