"""Serialise and parse WARC 1.1 response and revisit records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)

# Standard WARC profile URI for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_UNKNOWN_URL = "urn:unknown"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def format_record(page: Mapping, warc_date: str) -> bytes:
    """Serialise a page with ``RECORD_SCHEMA`` fields and a raw ``sha1`` digest as a WARC record.

    Revisit records omit the payload but keep the HTTP header, which includes the payload length.
    """
    is_revisit = page["refers_to_record"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    url = _UNKNOWN_URL if page["url"] is None else page["url"]
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['sha1']).decode()}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to_record"],
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", warc_headers) + block + _BLANK_LINE


def parse_records(data: bytes) -> Iterator[dict]:
    """Parse concatenated records from ``data``, verifying each payload against its digest."""
    offset = 0
    while offset < len(data):
        warc_headers, block_start = _parse_header(data, offset)
        http_headers, payload_start = _parse_header(data, block_start)
        block_end = block_start + int(warc_headers["Content-Length"])
        digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = None
        if warc_headers["WARC-Type"] == "response":
            payload = data[payload_start:block_end]
            if base64.b32decode(digest) != hashlib.sha1(payload).digest():
                raise ValueError(
                    f"the payload of {warc_headers['WARC-Record-ID']} is damaged"
                )
        url = warc_headers["WARC-Target-URI"]
        yield {
            "record_id": warc_headers["WARC-Record-ID"],
            "record_type": warc_headers["WARC-Type"],
            "page_id": _parse_optional_int(warc_headers.get("Page-ID")),
            "url": None if url == _UNKNOWN_URL else url,
            "payload": payload,
            "payload_bytes": int(http_headers["Content-Length"]),
            "payload_digest": digest,
            "refers_to_record": warc_headers.get("WARC-Refers-To"),
            "refers_to": _parse_optional_int(warc_headers.get("Refers-To-Page-ID")),
        }
        offset = block_end + len(_BLANK_LINE)


def _format_header(start_line: str, fields: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
