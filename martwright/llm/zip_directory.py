"""Locate ZIP members from the central directory using a few byte-range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each record's fixed-size part. Unused fields are skipped.
_EOCD_RECORD = b"PK\x05\x06", "<8xIIH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_EOCD_RECORD = b"PK\x06\x06", "<36xQQ"
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", "<4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"
_SIGNATURE_BYTES = 4
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_EXTRA_TAG = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG = 1
_CHUNK_BYTES = 1 << 20


class ArchiveError(Exception):
    """Raised when an archive is corrupt or not in the expected format."""


class ZipMember(NamedTuple):
    name: str
    method: int
    packed_bytes: int
    header_offset: int


def list_members(file: pa.NativeFile) -> list[ZipMember]:
    """List the central directory entries, resolving ZIP64 sizes and offsets where present."""
    size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    while pos < size:
        flags, method, compressed_size, file_size, *lengths, header_offset = _unpack(
            _CENTRAL_DIRECTORY_HEADER, directory, pos
        )
        pos += _record_size(_CENTRAL_DIRECTORY_HEADER)
        name = directory[pos : pos + lengths[0]].decode(errors="replace")
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(
            directory[pos + lengths[0] : pos + lengths[0] + lengths[1]]
        )
        file_size, compressed_size, header_offset = (
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (file_size, compressed_size, header_offset)
        )
        members.append(ZipMember(name, method, compressed_size, header_offset))
        pos += sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Its local header may differ from its directory entry."""
    header = read_range(file, member.header_offset, _record_size(_LOCAL_HEADER))
    return member.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))


def stream_member(
    file: pa.NativeFile, member: ZipMember, skip_bytes: int = 0
) -> Iterator[bytes]:
    """Yield a member's content in chunks. Only uncompressed members support ``skip_bytes``."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} uses compression method {member.method}")
    start = data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for pos in range(skip_bytes, member.packed_bytes, _CHUNK_BYTES):
        chunk = read_range(
            file, start + pos, min(_CHUNK_BYTES, member.packed_bytes - pos)
        )
        yield chunk if member.method == STORED else decompressor.decompress(chunk)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset + length > file.size():
        raise ArchiveError(f"the file ends before byte {offset + length}")
    return file.read_at(length, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the directory's size and offset from the EOCD record whose comment ends at EOF."""
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_EOCD_LOCATOR)
        + _record_size(_EOCD_RECORD)
        + _MAX_COMMENT_BYTES,
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    pos = max(tail_size - struct.calcsize(_EOCD_RECORD[1]), 0)
    while (pos := tail.rfind(_EOCD_RECORD[0], 0, pos)) >= 0:
        size, offset, comment_bytes = _unpack(_EOCD_RECORD, tail, pos)
        if pos + _record_size(_EOCD_RECORD) + comment_bytes != tail_size:
            continue
        locator_pos = pos - _record_size(_ZIP64_EOCD_LOCATOR)
        if locator_pos < 0 or not tail.startswith(_ZIP64_EOCD_LOCATOR[0], locator_pos):
            return size, offset
        (zip64_eocd_offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, locator_pos)
        return _unpack(
            _ZIP64_EOCD_RECORD,
            read_range(file, zip64_eocd_offset, _record_size(_ZIP64_EOCD_RECORD)),
        )
    raise ArchiveError("there is no ZIP directory; the file may be cut off")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA_TAG:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return _SIGNATURE_BYTES + struct.calcsize(record_spec[1])


def _unpack(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, struct_format = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record_spec
    ):
        raise ArchiveError(
            f"a ZIP record lacks its signature {signature!r}, or is cut off"
        )
    return struct.unpack_from(struct_format, data, offset + _SIGNATURE_BYTES)
