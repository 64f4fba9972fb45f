"""Helpers for WARC 1.1 records, CDXJ index lines and file system access from executors."""

import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

from martwright.llm.zip_directory import ArchiveError

PACKAGE_SUFFIX = ".wacz"
ARCHIVE_FOLDER = "archive/"
INDEX_FOLDER = "indexes/"
# Extension header field that links a record to its source row.
PAGE_ID_FIELD = "WARC-Page-ID"
GZIP_WBITS = zlib.MAX_WBITS | 16

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#:]*)(:[0-9]+)?/?([^#]*)"
)


class WarcRecord(NamedTuple):
    """A parsed record. ``fields`` has lowercase keys and ``payload`` excludes any HTTP headers."""

    fields: dict[str, str]
    status: int | None
    payload: bytes


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-qualified URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def format_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting null fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]),
        compression_level,
        GZIP_WBITS,
    )


def parse_record(raw: bytes) -> WarcRecord:
    """Parse an optionally gzipped record, using Content-Length rather than a delimiter to end it."""
    data = zlib.decompress(raw, GZIP_WBITS) if raw.startswith(_GZIP_MAGIC) else raw
    first_line, fields, rest = _split_header(data)
    length = fields.get("content-length", "")
    if not (
        first_line.startswith("WARC/") and length.isdigit() and int(length) <= len(rest)
    ):
        raise ArchiveError(
            "the index points at something that is no complete WARC record"
        )
    block = rest[: int(length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return WarcRecord(fields, None, block)
    status_line, http_headers, body = _split_header(block)
    status_match = re.match(r"HTTP/\S+ ([0-9]{3})", status_line)
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    return WarcRecord(fields, status_match and int(status_match[1]), body)


def format_index_line(url: str, timestamp: str, **entry: object) -> str:
    """Format a CDXJ line. The SURT-style key reverses the host so a site's pages sort together."""
    host, port, path = _URL_PATTERN.match(url.lower()).groups("")
    key = f"{','.join(reversed(host.split('.')))}{port})/{path}"
    return f"{key} {timestamp} {json.dumps({'url': url, **entry})}\n"


def _split_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, rest = data.partition(_HEADER_TERMINATOR)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in pairs},
        rest,
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, pos = [], 0
    size_pattern = re.compile(rb"([0-9A-Fa-f]+)(?:;[^\r]*)?\r\n")
    while match := size_pattern.match(body, pos):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[match.end() : match.end() + size])
        pos = match.end() + size + len(b"\r\n")
    return body
