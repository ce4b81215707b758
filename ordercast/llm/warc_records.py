"""WARC 1.1 response and revisit records for web pages."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

from ordercast.errors import UnsupportedFormatError

# Version line and revisit profile URI defined by the WARC standard.
_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "urn:x-page:no-url"

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary"
)


class Page(NamedTuple):
    """A page to archive. It is written as a revisit record if ``original_id`` is set."""

    page_id: int | None
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


class Record(NamedTuple):
    """A parsed WARC record. A revisit record has no payload, only the original payload's digest and size."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def format_record(page: Page, captured: str) -> tuple[str, bytes]:
    """Serialize a page as a WARC record and return the record ID and bytes."""
    digest = _payload_digest(page.payload)
    record_id = _record_id(page.page_id, page.url, digest, captured)
    warc_headers = {
        "WARC-Type": "response" if page.original_id is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": captured,
        "WARC-Target-URI": _encode_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if page.original_id is None:
        block += page.payload
    else:
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{_record_id(page.original_id, page.original_url, digest, captured)}>",
            "WARC-Refers-To-Target-URI": _encode_uri(page.original_url),
            "WARC-Refers-To-Date": captured,
            "Refers-To-Page-ID": page.original_id,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_header(_VERSION, warc_headers) + block + _BLANK_LINE


def parse_record(data: bytes, start: int) -> tuple[Record, int]:
    """Return the record at ``start`` and the next record's offset. Raise on a payload digest or size mismatch."""
    warc_headers, block_start = _parse_header(data, start)
    http_headers, payload_start = _parse_header(data, block_start)
    end = block_start + int(warc_headers["Content-Length"])
    record = Record(
        record_id=warc_headers["WARC-Record-ID"].strip("<>"),
        record_type=warc_headers["WARC-Type"],
        page_id=_parse_optional_int(warc_headers.get("Page-ID")),
        url=(
            None
            if warc_headers["WARC-Target-URI"] == _NO_URL
            else warc_headers["WARC-Target-URI"]
        ),
        refers_to=_parse_optional_int(warc_headers.get("Refers-To-Page-ID")),
        payload_digest=warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload_bytes=int(http_headers["Content-Length"]),
        payload=(
            data[payload_start:end] if warc_headers["WARC-Type"] == "response" else None
        ),
    )
    expected = record.payload_digest, record.payload_bytes
    if (
        record.payload is not None
        and (_payload_digest(record.payload), len(record.payload)) != expected
    ):
        raise UnsupportedFormatError(
            f"the payload of {record.record_id} does not match its digest"
        )
    return record, end + len(_BLANK_LINE)


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    _, *lines = data[start:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, url: str | None, digest: str, captured: str) -> str:
    """Build a deterministic ID, so a revisit can reference its response and task retries produce the same IDs."""
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{_encode_uri(url)} {page_id} {digest} {captured}"
    ).urn


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _NO_URL


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
