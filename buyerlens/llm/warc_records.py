"""Serialise and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import re
from typing import Any
from urllib.parse import quote

from buyerlens.llm.seekable import CorruptBundleError

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload binary,"
    " payload_bytes long, payload_digest string, refers_to_record string, refers_to long"
)

# The profile URI that the WARC standard defines for revisits with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def format_record(
    warc_date: str,
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to_record: str | None,
    refers_to: int | None,
) -> bytes:
    """Serialise a response record, or a revisit with no payload if ``refers_to_record`` is set."""
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block += b"" if refers_to_record else payload
    fields = {
        "WARC-Type": "revisit" if refers_to_record else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "WARC-Profile": refers_to_record and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": refers_to_record,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into a ``RECORD_SCHEMA`` row, validating its length and payload digest."""
    fields, body = _split_header(record)
    if not record.startswith(b"WARC/") or fields.get("Content-Length") != str(
        len(body) - 4
    ):
        raise CorruptBundleError("no whole record lies at this place")
    http_headers, payload = _split_header(body.removesuffix(_BLANK_LINE))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _payload_digest(payload) != digest:
        raise CorruptBundleError(
            f"the payload of {fields['WARC-Record-ID']} has another digest"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": get_int_field("Page-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "refers_to": get_int_field("Refers-To-Page-ID"),
    }


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    lines = header.decode(errors="replace").split("\r\n")[1:]
    return dict(line.partition(": ")[::2] for line in lines), body
