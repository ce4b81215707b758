"""Helpers for building workbooks and CSV files, and a naive reference reader for verifying the scan.

All files built here, including the malformed ones, are synthetic test data.
"""

import csv
import html
import io
import re
import zipfile
from datetime import date, datetime, timedelta

HEADER = ["PONumber", "OrderDate", "SkuName", "SupplierName", "NoOfPItems"]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(*rows):
    """Build a workbook with ``rows`` in its first sheet. Numbers become numeric cells and ``None`` is omitted."""

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    row_elements = (
        f'<row r="{row_num}">{"".join(render_cell(f"{chr(65 + i)}{row_num}", value) for i, value in enumerate(row))}</row>'
        for row_num, row in enumerate(rows, start=1)
    )
    return make_workbook_from_xml("".join(row_elements))


def make_workbook_from_xml(rows_xml, shared_xml="", styles_xml="", from_1904=False):
    """Build a workbook with ``rows_xml`` in its first sheet, stored after an empty second sheet in the archive."""

    def render_relationships(**targets):
        elements = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return f'<Relationships xmlns="{_RELATIONSHIPS_NS}">{"".join(elements)}</Relationships>'

    sheets_xml = '<sheet name="Orders" r:id="b"/><sheet name="Notes" r:id="a"/>'
    content = f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets>'
    members = {
        "_rels/.rels": render_relationships(a=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{content}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("sharedStrings", "sharedStrings.xml"),
            d=("styles", "styles.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles_xml}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_xml}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return content.getvalue()


def naive_rows(file_name, content):
    """Parse a file into {row number: {column: text or float}}, or return ``None`` if it is unreadable."""
    try:
        if file_name.lower().endswith(".csv"):
            records = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            return (
                {
                    n: {i: v for i, v in enumerate(row) if v}
                    for n, row in enumerate(records, 1)
                }
                if content
                else None
            )
        archive = zipfile.ZipFile(io.BytesIO(content))
    except (UnicodeDecodeError, zipfile.BadZipFile):
        return None
    members = {member: archive.read(member).decode() for member in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', members["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', members["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", members.get("xl/sharedStrings.xml", ""), re.S
    )
    rows = {}
    for column, row_num, attrs, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', members[f"xl/{sheet_path}"], re.S
    ):
        value = _strip_xml_tags(
            shared_strings[int(_strip_xml_tags(body))] if 't="s"' in attrs else body
        )
        if value:
            rows.setdefault(int(row_num), {})[column] = value if attrs else float(value)
    return rows


def naive_lines(rows):
    """Return the non-empty rows below the header as (row number, {header: cell})."""
    header = rows.get(1, {})
    return [
        (n, {name: row.get(column) for column, name in header.items()})
        for n, row in rows.items()
        if n > 1 and row
    ]


def naive_day(cell):
    if isinstance(cell, float):
        return date(1899, 12, 30) + timedelta(days=int(cell))
    for date_format in (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%m/%d/%Y",
    ):
        try:
            parsed = datetime.strptime((cell or "").strip(), date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format) == cell.strip() and 1678 <= parsed.year <= 2261:
            return parsed.date()
    return None


def naive_number(cell):
    numeric_match = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(cell).strip(), re.ASCII
    )
    return float(cell) if numeric_match else None


def _strip_xml_tags(xml):
    return html.unescape(re.sub(r"<[^>]*>", "", xml))
