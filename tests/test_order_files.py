"""Tests for scanning, landing and loading uploaded order files."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ordercast.errors import MissingInputError
from ordercast.operators.cleaning import parse_order_lines
from ordercast.plans.features import build_features, run_workbook_feature_job
from ordercast.plans.intake import run_landing_job, run_order_file_job
from ordercast.queries import files, streams
from ordercast.queries.catalog import table, table_path
from ordercast.schema import RECORD_COLUMNS
from ordercast.sources.by_suffix import read_table
from ordercast.sources.order_files import UPLOAD_SCHEMA, OrderFiles, read_uploads
from ordercast.sources.sheets import NumberCell, csv_rows, workbook_rows
from tests.support import assert_rows, collect_sorted_rows, make_df
from tests.uploads import (
    HEADER,
    naive_day,
    naive_lines,
    naive_number,
    naive_rows,
    make_workbook_from_xml,
    make_workbook,
)

CSV_HEADER = ",".join(HEADER).encode()


def make_uploads(spark, *named_contents):
    rows = [
        (n, name, datetime(2024, 1, 1 + n), content)
        for n, (name, content) in enumerate(named_contents)
    ]
    return make_df(spark, rows, UPLOAD_SCHEMA)


@pytest.fixture(scope="module")
def opened(data):
    """Parse and validate every upload in the test data with the naive reference reader."""
    uploads = pq.read_table(table_path(data, "po_files")).to_pylist()
    for upload in uploads:
        file_type = next(
            (
                ext
                for ext in ("xlsx", "csv")
                if upload["file_name"].lower().endswith(f".{ext}")
            ),
            None,
        )
        rows = naive_rows(upload["file_name"], upload["content"]) if file_type else None
        upload.update(
            kind=file_type,
            status="unreadable" if file_type else "unsupported",
            missing=None,
            lines=None,
        )
        if rows is not None:
            missing = [name for name in HEADER if name not in rows.get(1, {}).values()]
            upload.update(
                status="missing_columns" if missing else "ok",
                missing=missing,
                lines=naive_lines(rows),
            )
    return uploads


def filter_accepted_uploads(uploads, *file_types):
    return [
        upload
        for upload in uploads
        if upload["status"] == "ok" and upload["kind"] in file_types
    ]


def parse_order_line(line):
    labels = line["SkuName"], line["SupplierName"]
    return (
        line["PONumber"],
        naive_day(line["OrderDate"]),
        *labels,
        naive_number(line["NoOfPItems"]),
    )


def test_validation_matches_naive_reader(spark, data, opened):
    n_rows = [
        None if upload["lines"] is None else len(upload["lines"]) for upload in opened
    ]
    expected = [
        (u["file_id"], u["kind"], u["status"], u["missing"], n)
        for u, n in zip(opened, n_rows)
    ]
    assert {row[2] for row in expected} == {
        "ok",
        "unsupported",
        "unreadable",
        "missing_columns",
    }
    assert_rows(files.validate_order_files(spark, data), expected)


def test_workbook_scan_matches_naive_reader(spark, data, opened):
    expected = [
        (u["file_id"], n, *parse_order_line(line))
        for u in filter_accepted_uploads(opened, "xlsx")
        for n, line in u["lines"]
    ]
    assert_rows(files.scan_workbooks(spark, data), expected)


def test_csv_scan_matches_naive_reader(spark, data, opened):
    expected = [
        (u["file_id"], *map(line.get, HEADER))
        for u in filter_accepted_uploads(opened, "csv")
        for _, line in u["lines"]
    ]
    assert_rows(files.scan_csv_files(spark, data), expected)


def test_loaded_table_keeps_latest_record_per_key(spark, data, opened):
    def normalize_label(text, placeholder):
        return (
            placeholder
            if (text or "").strip() in ("N/A", "n/a", "-", "null", "NULL", "")
            else text.strip()
        )

    records = {}
    for upload in sorted(
        filter_accepted_uploads(opened, "xlsx", "csv"),
        key=lambda u: (u["uploaded_at"], u["file_id"]),
    ):
        for order, day, product, supplier, quantity in (
            parse_order_line(line) for _, line in upload["lines"]
        ):
            if day:
                values = (
                    normalize_label(order, "No Order"),
                    normalize_label(supplier, "No Supplier"),
                    quantity or 0.0,
                    upload["file_id"],
                )
                records[day, normalize_label(product, "No Product")] = values
    days = {day for day, _ in records}
    for day in {
        min(days) + timedelta(days=n) for n in range((max(days) - min(days)).days)
    } - days:
        records[day, "No Product"] = ("No Order", "No Supplier", 0.0, None)
    assert_rows(
        files.order_files_to_feature_table(spark, data),
        [key + values for key, values in records.items()],
    )


def test_workbook_features_exclude_incomplete_lines_and_files_with_text_dates(
    spark, data, opened, folder
):
    valid_uploads = [
        u
        for u in filter_accepted_uploads(opened, "xlsx")
        if not any(isinstance(line["OrderDate"], str) for _, line in u["lines"])
    ]
    null_values = {None, "N/A", "n/a", "null", "NULL"}
    lines = [
        parse_order_line(line)
        for u in valid_uploads
        for _, line in u["lines"]
        if not null_values & {*line.values()}
    ]
    raw_df = make_df(
        spark,
        lines,
        "ponumber string, orderdate date, skuname string, suppliername string, noofpitems double",
    )
    expected = build_features(
        raw_df, table(spark, data, "public_holidays"), f"{folder}/features"
    )
    assert_rows(
        files.workbook_monthly_features(spark, data), collect_sorted_rows(expected)
    )


def test_streamed_files_are_deduplicated_by_name_and_content(spark, data, opened):
    versions = defaultdict(dict)
    for upload in filter_accepted_uploads(opened, "xlsx", "csv"):
        versions[upload["file_name"]][upload["content"]] = [
            parse_order_line(line)[-1] or 0.0 for _, line in upload["lines"]
        ]
    expected = [
        (
            name,
            len(by_content),
            sum(map(len, by_content.values())),
            float(sum(map(sum, by_content.values()))),
        )
        for name, by_content in versions.items()
    ]
    assert_rows(streams.stream_order_files(spark, data), expected)


def test_workbook_rows_parses_each_cell_type():
    shared_strings = "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si><si><t>a_x000D_b</t></si>"
    cells = '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AA3"><f>1+1</f><v>2</v></c><c t="str"><v>x</v></c><c/>'
    rows = list(
        workbook_rows(
            make_workbook_from_xml(f'<row r="3">{cells}</row><row/>', shared_strings)
        )
    )
    assert rows == [(3, {0: "rich text", 1: "a\rb", 26: "2", 27: "x"}), (4, {})]
    assert [isinstance(cell, NumberCell) for cell in rows[0][1].values()] == [
        False,
        False,
        True,
        False,
    ]


def test_csv_records_end_only_at_an_unquoted_line_feed():
    long_text = "x" * 200_000
    content = f'a,"b ""c""\r\nd"\r\n\nlone\rreturn,,{long_text}'.encode("utf-8-sig")
    assert list(csv_rows(content)) == [
        (1, {0: "a", 1: 'b "c"\r\nd'}),
        (2, {}),
        (3, {0: "lone\rreturn", 2: long_text}),
    ]


def test_scan_reports_validation_status_for_invalid_files(spark):
    # The malformed files are synthetic test data.
    uploads = make_uploads(
        spark,
        ("csv", CSV_HEADER),
        ("empty.csv", b""),
        ("wide.csv", ",".join(HEADER).encode("utf-16")),
        ("cut.xlsx", make_workbook(HEADER)[:-30]),
        ("unclosed.xlsx", make_workbook_from_xml("<row>")),
        ("dangling.xlsx", make_workbook_from_xml('<row><c t="s"><v>5</v></c></row>')),
        ("shouting.CSV", CSV_HEADER.replace(b"SkuName", b"SKUNAME") + b"\n1\n,,,\n"),
        ("late-header.xlsx", make_workbook([], HEADER)),
        ("bare.XLSX", make_workbook(HEADER)),
        (
            "endless.xlsx",
            make_workbook_from_xml('<row r="99999999999"><c><v>1</v></c></row>'),
        ),
    )
    assert_rows(
        OrderFiles.scan(uploads).files.select(
            "file_id", "status", "missing_columns", "n_rows"
        ),
        [
            (0, "unsupported", None, None),
            *((file_id, "unreadable", None, None) for file_id in range(1, 6)),
            (6, "missing_columns", ["SkuName"], 1),
            (7, "missing_columns", HEADER, 1),
            (8, "ok", [], 0),
            (9, "unreadable", None, None),
        ],
    )


def test_scan_reads_all_rows_of_file_too_large_to_buffer(spark):
    content = CSV_HEADER + b"".join(
        b"\n%d,2024-01-01,a,s,%d\n" % (n, n) for n in range(60_000)
    )
    lines = OrderFiles.scan(make_uploads(spark, ("large.csv", content))).typed_lines
    assert lines.selectExpr("count(*)", "sum(quantity)").first() == (
        60_000,
        sum(range(60_000)),
    )


def test_equivalent_workbook_and_csv_parse_to_same_lines(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "week 1.xlsx").write_bytes(
        make_workbook(HEADER[::-1], [2.5, None, " a,b ", 45292.9, "P1"])
    )
    (tmp_path / "week 1.csv").write_bytes(CSV_HEADER + b'\nP1,01/01/2024," a,b ",,2.5')
    lines = OrderFiles.scan(read_uploads(spark, str(tmp_path))).typed_lines.drop(
        "file_id", "uploaded_at", "other_cells"
    )
    expected_line = (2, "P1", date(2024, 1, 1), " a,b ", None, 2.5)
    assert_rows(
        lines, [("week 1.csv", *expected_line), ("nested/week 1.xlsx", *expected_line)]
    )


def test_workbooks_with_text_dates_are_rejected(spark, small_data, folder):
    valid_workbook = make_workbook(
        [*HEADER, "Pack"],
        ["1", 45292, "a", "s", 1, "box"],
        ["2", 45360, "a", "s", "2", "box"],
    )
    incomplete_workbook = make_workbook(
        [*HEADER, "Pack"], ["3", 45292, "a", "s", 50, "N/A"], ["4", 45292, "a", "s", 50]
    )
    uploads = make_uploads(
        spark,
        ("a.xlsx", valid_workbook),
        ("again.xlsx", valid_workbook),
        ("incomplete.xlsx", incomplete_workbook),
        (
            "text.xlsx",
            make_workbook(
                HEADER, ["5", 45292, "a", "s", 50], ["6", "2024-01-01", "a", "s", 50]
            ),
        ),
    )
    holidays_path = table_path(small_data, "public_holidays")
    features = run_workbook_feature_job(
        spark, uploads, holidays_path, f"{folder}/out", f"{folder}/intake"
    )
    assert_rows(features.select("month", "quantity"), [(1, 1.0), (2, 0.0), (3, 2.0)])
    assert_rows(
        spark.read.parquet(f"{folder}/intake/refused").select("file_name", "status"),
        [("text.xlsx", "text_dates")],
    )


def test_landing_never_overwrites_existing_file(spark, folder):
    uploads = make_uploads(spark, ("a", b"early"), ("a", b"late"), ("A", b""))
    run_landing_job(spark, uploads.filter("file_id = 1"), folder)
    for _ in range(2):
        landed = run_landing_job(spark, uploads, folder)
        assert_rows(landed.drop("sha256"), [("a", 1, 4, 1), ("A", 2, 0, 0)])


@pytest.mark.parametrize("source", ["absent", "absent.parquet"])
def test_landing_raises_on_missing_source(spark, folder, source):
    with pytest.raises(MissingInputError, match="absent"):
        run_landing_job(spark, f"{folder}/{source}", f"{folder}/raw")


def test_read_table_infers_workbook_schema(spark, tmp_path):
    (tmp_path / "a.XLSX").write_bytes(
        make_workbook(
            ["day", "item.name", "note"], [45292, "a"], [45293, 7], [" N/A", "-"]
        )
    )
    sheet = read_table(spark, str(tmp_path / "a.XLSX"))
    assert sheet.dtypes == [
        ("day", "double"),
        ("item.name", "string"),
        ("note", "string"),
    ]
    assert_rows(sheet, [(45292.0, "a", None), (45293.0, "7", None), (None, "-", None)])


def test_directory_and_table_sources_give_same_landing_and_validation_results(
    spark, tmp_path
):
    valid_csv = CSV_HEADER + b"\n1,2024-01-01,a,s,2"
    names = [
        "_march.csv",
        ".x.csv",
        "2024/orders.csv",
        "2025/orders.csv",
        "_late/100% [a] b.csv",
    ]
    contents = {name: valid_csv + b"0" * n for n, name in enumerate(names)} | {
        "empty.csv": b"",
        "packed.gz": b"not gzip",
    }
    for name, content in (
        contents | {"_SUCCESS": b"", "2024/.orders.csv.crc": b"x"}
    ).items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(content)
    sources = str(tmp_path / "in box"), make_uploads(spark, *contents.items())
    landed = [
        collect_sorted_rows(
            run_landing_job(spark, s, f"{tmp_path}/raw{n}").drop("file_id")
        )
        for n, s in enumerate(sources)
    ]
    statuses = [
        collect_sorted_rows(
            OrderFiles.scan(read_uploads(spark, s)).files.drop("file_id", "uploaded_at")
        )
        for s in sources
    ]
    assert (
        landed[0] == landed[1]
        and statuses[0] == statuses[1]
        and len(landed[0]) == len(statuses[0]) == 7
    )


def test_workbook_glob_includes_underscore_and_dot_prefixed_files(spark, tmp_path):
    for index, name in enumerate(
        ["a/_x.xlsx", "b/.y.xlsx", "b/z.txt", "c/x.xlsx", "x.xlsx"]
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(make_workbook(["n"], [index]))
    assert_rows(read_table(spark, f"{tmp_path}/{{a,b}}/*.xlsx"), [(0.0,), (1.0,)])
    with pytest.raises(MissingInputError):
        read_table(spark, f"{tmp_path}/q*.xlsx")


@pytest.mark.parametrize("from_1904", [False, True])
def test_workbook_readers_parse_same_ids_and_dates(spark, tmp_path, from_1904):
    serial = 45292 - 1462 * from_1904
    rich_text_cell = '<c t="inlineStr"><is><r><t>S</t></r><r><t>7</t></r></is></c>'
    rows = [
        "".join(f'<c t="str"><v>{name}</v></c>' for name in [*HEADER, "Due"]),
        f'<c><v>1001.0</v></c><c><v>{serial}.75</v></c><c><v>1.2345678E7</v></c>{rich_text_cell}<c s="2"><f>1+1</f><v>2</v></c>'
        f'<c s="1"><v>{serial}</v></c>',
        '<c><v>1002</v></c><c t="d"><v>2024-02-29T23:59:59</v></c><c t="e"><v>#N/A</v></c><c><v>8</v></c>',
        '<c><v>1003</v></c><c t="d"><v>1850-06-01T18:00:00Z</v></c><c><v>2.5</v></c><c/><c t="e"><v>#REF!</v></c>',
    ]
    formats = '<numFmt numFmtId="164" formatCode="yyyy-mm-dd"/><numFmt numFmtId="165" formatCode="[Red]0"/>'
    styles = f'<numFmts>{formats}</numFmts><cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    path = tmp_path / "orders.xlsx"
    path.write_bytes(
        make_workbook_from_xml(
            "".join(f"<row>{row}</row>" for row in rows), "", styles, from_1904
        )
    )
    expected = [
        (date(2024, 1, 1), "12345678", "1001", "S7", 2.0),
        (date(2024, 2, 29), None, "1002", "8", None),
        (date(1850, 6, 1), "2.5", "1003", None, None),
    ]
    sheet = read_table(spark, str(path))
    assert_rows(parse_order_lines(sheet).select(*RECORD_COLUMNS), expected)
    assert_rows(
        OrderFiles.scan(read_uploads(spark, str(path))).typed_lines.select(
            *RECORD_COLUMNS
        ),
        expected,
    )
    assert_rows(sheet.select("Due").dropna(), [(45292.0,)])
