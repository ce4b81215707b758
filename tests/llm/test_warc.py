"""Tests for seekable WARC archives. All pages are synthetic."""

import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from ordercast.errors import (
    MissingInputError,
    UnsafeOutputError,
    UnsupportedFormatError,
)
from ordercast.llm import queries, queries_sql
from ordercast.llm.seekable import SeekableReader
from ordercast.llm.warc import (
    ArchiveSettings,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from ordercast.llm.warc_records import Page, format_record, parse_record
from tests.llm.corpora import collect_by_id, prose, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, make_df

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, tzinfo=UTC)
HTML = {
    page_id: f"<p>{prose(page_id, 40)}</p>\r\n\r\nWARC/1.1\r\n"
    for page_id in range(400)
} | {400: "é" * 200_000}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "an archive")
    pages = make_df(
        spark,
        [
            (page_id, f"https://example.com/{page_id}", html)
            for page_id, html in HTML.items()
        ],
        PAGE_SCHEMA,
    )
    write_archive(
        pages.repartition(2),
        archive_dir,
        CAPTURED_AT,
        ArchiveSettings(frame_bytes=2000, bundle_bytes=30_000),
    )
    return archive_dir


def test_all_payloads_round_trip(spark, archive):
    assert collect_by_id(
        read_archive(spark, archive).select("page_id", "payload"), "payload"
    ) == {page_id: html.encode() for page_id, html in HTML.items()}


def test_index_and_seek_table_locate_each_record(spark, archive):
    index = read_index(spark, archive).collect()
    assert (
        len({entry.bundle for entry in index}) > 2
        and max(entry.frame for entry in index) > 16
    )
    assert any(entry.offset for entry in index)
    for entry in index:
        bundle = Path(archive, "bundles", entry.bundle).read_bytes()
        num_frames, flags, magic = struct.unpack("<IBI", bundle[-9:])
        assert (flags, magic) == (0, 0x8F92EAB1)
        compressed_sizes = struct.unpack(
            f"<{2 * num_frames}I", bundle[-9 - 8 * num_frames : -9]
        )[::2]
        frame = zstandard.decompress(
            bundle[
                sum(compressed_sizes[: entry.frame]) : sum(
                    compressed_sizes[: entry.frame + 1]
                )
            ]
        )
        record = frame[entry.offset : entry.offset + entry.length]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: <{entry.record_id}>".encode() in record
        )
        assert record.endswith(f"{HTML[entry.page_id]}\r\n\r\n".encode())


def test_bundles_are_valid_zstandard_streams(archive):
    streams = [
        zstandard.ZstdDecompressor().stream_reader(path.read_bytes())
        for path in Path(archive).glob("*/*.zst")
    ]
    assert sum(
        stream.readall().count(b"WARC-Type: response") for stream in streams
    ) == len(HTML)


def test_fetches_records_by_id(spark, archive):
    record_ids = (
        read_index(spark, archive).filter("page_id IN (3, 4, 250)").select("record_id")
    )
    records = fetch_records(record_ids.union(record_ids), archive).select(
        "page_id", "payload"
    )
    assert_rows(records, [(page_id, HTML[page_id].encode()) for page_id in (3, 4, 250)])


def test_duplicate_payloads_refer_to_max_page_id_and_edge_case_rows_are_kept(
    spark, folder
):
    rows = [
        (1, "u", "same"),
        (1, "u", "same"),
        (9, "v", "same"),
        (9, "v", "same"),
        (None, "w", "same"),
    ]
    rows += [(2, None, None), (3, "a b\r\nWARC-Type: x", "")]
    write_archive(
        with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA)), folder, CAPTURED_AT
    )
    # Simulate a truncated bundle left by a failed task.
    Path(folder, "bundles", "000000-99-0.warc.zst").write_bytes(b"cut off")
    records = read_archive(spark, folder).select(
        "page_id", "url", "record_type", "refers_to", "payload_bytes"
    )
    expected = [(1, "u", "revisit", 9, 4), (9, "v", "response", None, 4)] * 2 + [
        (None, "w", "response", None, 4)
    ]
    assert_rows(
        records,
        [
            *expected,
            (2, None, "revisit", 3, 0),
            (3, "a%20b%0D%0AWARC-Type:%20x", "response", None, 0),
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, folder):
    pages = make_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    write_archive(pages, folder, CAPTURED_AT, ArchiveSettings(min_revisit_bytes=3))
    assert_rows(
        read_archive(spark, folder).select("page_id", "refers_to"),
        [(1, None), (2, None), (3, 4), (4, None)],
    )


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, folder):
    with pytest.raises(MissingInputError):
        read_archive(spark, folder)
    write_archive(make_df(spark, [], PAGE_SCHEMA), folder, CAPTURED_AT)
    assert read_archive(spark, folder).collect() == []
    with pytest.raises(UnsafeOutputError):
        write_archive(make_df(spark, [], PAGE_SCHEMA), folder, CAPTURED_AT)


def test_revisit_record_references_response_id():
    response_id, _ = format_record(
        Page(9, "v", b"same", None, None), "2024-05-06T00:00:00Z"
    )
    _, revisit = format_record(Page(1, "u", b"same", 9, "v"), "2024-05-06T00:00:00Z")
    assert (
        f"WARC-Refers-To: <{response_id}>".encode() in revisit
        and b"same" not in revisit
    )


def test_rejects_corrupt_record_and_truncated_bundle(archive):
    # Both inputs are corrupted on purpose.
    _, record = format_record(
        Page(1, "u", b"payload", None, None), "2024-05-06T00:00:00Z"
    )
    with pytest.raises(UnsupportedFormatError):
        parse_record(record.replace(b"payload", b"PAYLOAD"), 0)
    with pytest.raises(UnsupportedFormatError):
        SeekableReader(
            io.BytesIO(next(Path(archive).glob("*/*.zst")).read_bytes()[:-1])
        )


def test_archived_pages_query_matches_reference_sql(spark, data):
    assert assert_matches_sql(
        queries.archived_pages(spark, data), data, queries_sql.ARCHIVED_PAGES
    )
