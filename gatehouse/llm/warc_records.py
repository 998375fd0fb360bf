"""Build and parse WARC records (ISO 28500). Each record is compressed separately to support range reads."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEAD = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, optional HTTP headers, and the payload."""

    fields: dict[str, str]
    http_head: bytes | None
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, without the `sha1:` prefix used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    fields: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, compression_level, GZIP_WINDOW_BITS)


def parse_record(data: bytes) -> Record:
    """Parse the gzipped or uncompressed record at the start of `data`. Raises ValueError if it is corrupt."""
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, GZIP_WINDOW_BITS)
        except zlib.error as error:
            raise ValueError(f"the record cannot be decompressed: {error}") from error
    header, _, remainder = data.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    fields = {
        name.lower(): " ".join(value.split())
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC record starts here")
    block = remainder[: int(fields["content-length"])]
    if len(block) < int(fields["content-length"]):
        raise ValueError("the record is cut off")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, None, block)
    http_head, _, body = block.partition(_BLANK_LINE)
    return Record(
        fields, http_head, _decode_chunked(body) if _CHUNKED.search(http_head) else body
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding, or return the body unchanged if it cannot be parsed.

    Some crawlers store the decoded body but leave the Transfer-Encoding header in place.
    """
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, offset):
        size = int(chunk_header[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunks.append(body[chunk_header.end() : chunk_header.end() + size])
        offset = chunk_header.end() + size + 2
    return body
