"""Encoding and decoding of WARC 1.1 (ISO 28500) response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URI = "about:invalid"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string,
    refers_to_record string, payload_digest string, payload binary"""


class Capture(NamedTuple):
    """The fields that identify a record, also used by revisit records to reference it."""

    record_id: str
    url: str | None
    date: str


def encode_record(
    capture: Capture,
    page_id: int | None,
    payload_sha1: bytes,
    payload_bytes: int,
    content: bytes | Capture,
) -> bytes:
    """Encode one gzip member: a response if ``content`` is bytes, or a revisit if a ``Capture``."""
    block = _HTTP_HEADER_TEMPLATE % payload_bytes + _BLANK_LINE
    fields = {
        "WARC-Type": "revisit" if isinstance(content, Capture) else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": _encode_uri(capture.url),
        "Page-ID": page_id,
    }
    if isinstance(content, Capture):
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": content.record_id,
            "WARC-Refers-To-Target-URI": _encode_uri(content.url),
            "WARC-Refers-To-Date": content.date,
        }
    else:
        block += content
    fields |= {
        "WARC-Payload-Digest": _format_digest(payload_sha1),
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([_VERSION, header.encode(), b"\r\n", block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS)


def decode_records(stream: BinaryIO) -> Iterator[tuple]:
    """Parse a decompressed WARC stream into ``RECORD_SCHEMA`` rows, verifying their digests."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"A WARC record cannot start with {version[:20]!r}.")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(len(_BLANK_LINE))
        _verify_digest(fields, "WARC-Block-Digest", block)
        payload = None
        if fields["WARC-Type"] == "response":
            payload = block.partition(_BLANK_LINE)[2]
            _verify_digest(fields, "WARC-Payload-Digest", payload)
        yield (
            int(fields["Page-ID"]) if "Page-ID" in fields else None,
            (
                None
                if fields["WARC-Target-URI"] == _PLACEHOLDER_URI
                else fields["WARC-Target-URI"]
            ),
            fields["WARC-Type"],
            fields["WARC-Record-ID"],
            fields.get("WARC-Refers-To"),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            payload,
        )


def _encode_uri(url: str | None) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return _PLACEHOLDER_URI if url is None else quote(url, safe=string.punctuation)


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _compute_digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if fields[name] != _compute_digest(content):
        raise ValueError(
            f"Record {fields['WARC-Record-ID']} does not match its {name}."
        )
