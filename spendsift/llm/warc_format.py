"""Serialize and parse WARC 1.1 records (ISO 28500): header, blank line, content block, two CRLFs."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_BYTES = 1 << 20


class MalformedArchive(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def encode_header_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe in a header line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + RECORD_END


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name, joining folded lines."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", header).splitlines()[1:]
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}


def split_head(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and the remaining bytes."""
    header, *rest = re.split(rb"\n\r?\n", data, maxsplit=1)
    return parse_fields(header), b"".join(rest)


def stream_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's fields and raw byte chunks. Consume the chunks before advancing."""
    while line := stream.readline(len(b"WARC/1.1\r\n") + 1):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedArchive("a record does not start with a WARC version")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        fields = parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchive("a record has no valid Content-Length")
        yield fields, _iter_record_chunks(header, stream, int(fields["content-length"]))


def _iter_record_chunks(
    header: bytes, stream: BinaryIO, remaining: int
) -> Iterator[bytes]:
    yield header
    while remaining and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
        remaining -= len(chunk)
        yield chunk
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise MalformedArchive("a record does not end where its Content-Length says")
    yield RECORD_END
