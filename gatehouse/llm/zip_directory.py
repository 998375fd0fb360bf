"""Locate ZIP members using range reads, without extracting the archive (PKWARE APPNOTE 6.3, section 4)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from gatehouse.llm.files import read_range

STORED, DEFLATED = 0, 8

# Signature and struct layout of each record type; unused fields are skipped.
_EOCD = b"PK\x05\x06", struct.Struct("<4x H 4x H I I H")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8x Q 4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<16x I 12x Q Q Q")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<8x H H 4x I I I H H H 8x I")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26x H H")

_ZIP64_EXTRA_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT = 0xFFFF

_CHUNK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    name: str
    method: int
    crc32: int
    size: int
    packed_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Read the central directory and return the members by name, keeping the last entry for duplicate names."""
    member_count, size, offset = _find_directory(file)
    directory = read_range(file, offset, size)
    position = 0
    members = {}
    for _ in range(member_count):
        (
            flags,
            method,
            crc32,
            compressed_size,
            size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack(_CENTRAL_HEADER, directory, position)
        name_start = position + _CENTRAL_HEADER[1].size
        extra_start = name_start + name_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        values = _resolve_zip64_values(
            [size, compressed_size, header_offset],
            directory[extra_start : extra_start + extra_size],
        )
        members[name] = ZipMember(name, method, crc32, *values)
        position = extra_start + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Its local and central headers may differ in length."""
    header = read_range(file, member.header_offset, _LOCAL_HEADER[1].size)
    return member.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in bounded chunks, verifying its CRC-32 at the end."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} uses the unknown compression method {member.method}"
        )
    start, checksum = data_offset(file, member), 0
    chunks = (
        read_range(file, start + offset, min(_CHUNK_BYTES, member.packed_size - offset))
        for offset in range(0, member.packed_size, _CHUNK_BYTES)
    )
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.crc32:
        raise ValueError(f"the member {member.name} fails its checksum")


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for pending in chunks:
        while True:
            chunk = decompressor.decompress(pending, _CHUNK_BYTES)
            yield chunk
            pending = decompressor.unconsumed_tail
            if decompressor.eof:
                pending = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
            if not pending and len(chunk) < _CHUNK_BYTES:
                break


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the member count, size and offset of the central directory."""
    (signature, layout), locator_size = _EOCD, _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT)
    tail = read_range(file, file.size() - tail_size, tail_size)

    # The signature can also appear in the archive comment. The real EOCD record's comment ends exactly at EOF.
    eocd_pos = len(tail) - layout.size + 1
    while (
        eocd_pos > 0
        and (eocd_pos := tail.rfind(signature, 0, eocd_pos + len(signature) - 1)) >= 0
    ):
        disk, count, size, offset, comment_size = layout.unpack_from(tail, eocd_pos)
        if eocd_pos + layout.size + comment_size != len(tail):
            continue
        if eocd_pos >= locator_size and tail.startswith(
            _ZIP64_LOCATOR[0], eocd_pos - locator_size
        ):
            (record_offset,) = _unpack(_ZIP64_LOCATOR, tail, eocd_pos - locator_size)
            disk, count, size, offset = _unpack(
                _ZIP64_EOCD, read_range(file, record_offset, _ZIP64_EOCD[1].size)
            )
        if disk:
            raise ValueError("the ZIP file spans several disks")
        return count, size, offset
    raise ValueError("no ZIP directory was found")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values stored in the same order in the ZIP64 extra field."""
    sentinel_count = values.count(_ZIP64_SENTINEL)
    position = 0
    while sentinel_count and position + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, position)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{sentinel_count}Q", extra, position + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        position += 4 + size
    return values


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, position: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, position) or position + layout.size > len(data):
        raise ValueError(
            f"a ZIP record with the signature {signature!r} is missing or cut off"
        )
    return layout.unpack_from(data, position)
