"""Write web pages as ZIP packages of WARC files and their indexes, in the WACZ layout.

Each task streams one package to a unique hidden temporary file and renames it on completion. Task
retries are idempotent: they write the same records under the same final name, so losing an executor
never exposes a partial or duplicate package to readers.
"""

import hashlib
import json
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZipFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha1, unhex

from martwright.llm.batches import slice_by_bytes
from martwright.llm.warc_records import (
    ARCHIVE_FOLDER,
    INDEX_FOLDER,
    PACKAGE_SUFFIX,
    PAGE_ID_FIELD,
    resolve_file_system,
    format_record,
    format_index_line,
)
from martwright.operators.frames import with_columns_evaluated_once
from martwright.operators.joins import join_lookup
from martwright.sources.files import Folder
from martwright.sources.scratch import scratch_scope

MIN_REVISIT_BYTES = 1000
# Indexes are sorted in memory, so roll over to a new archive and index after this many records.
RECORDS_PER_MEMBER = 100_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder; return the count.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a *response* and the
    others become *revisits*, which reference it instead of storing the payload. Rows that tie for
    the largest id are all responses, and null ids sort lowest. A null id or URL is omitted from its
    record, and spaces and control characters in a URL are percent-encoded. Empty input writes no
    packages.
    """
    folder = Folder(pages.sparkSession, output)
    if folder.find("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    hashed_df = with_columns_evaluated_once(
        pages.select("page_id", "url", payload), digest=unhex(sha1("payload"))
    )
    originals_df = (
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    write_partition = partial(
        _write_package, folder.path, captured_at or datetime.now(UTC), level
    )
    with scratch_scope():
        counts_df = join_lookup(hashed_df, originals_df, "digest", "left").mapInArrow(
            write_partition, "records long"
        )
        record_count = counts_df.agg(F.sum("records")).first()[0] or 0
    folder.write_text("_SUCCESS", "")
    return record_count


def _write_package(
    folder: str, moment: datetime, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
    )
    pages = (page for sub_batch in sub_batches for page in sub_batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, path = resolve_file_system(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}"
    date = f"{moment.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    entry_pages = [{"format": "json-pages-1.0", "id": "pages"}]
    resources, record_count = [], 0
    with fs.open_output_stream(temp_path, None, 1 << 20) as stream, ZipFile(
        stream, "w"
    ) as package:
        while first_page:
            index: list[str] = []
            name = f"data-{record_count // RECORDS_PER_MEMBER:05d}"
            member_pages = chain([first_page], islice(pages, RECORDS_PER_MEMBER - 1))
            records = _serialize_records(
                member_pages, f"{name}.warc.gz", date, level, index
            )
            resources.append(
                _add_zip_member(package, f"{ARCHIVE_FOLDER}{name}.warc.gz", records)
            )
            index_lines = sorted(line.encode() for line in index)
            resources.append(
                _add_zip_member(
                    package, f"{INDEX_FOLDER}{name}.cdxj", [b"".join(index_lines)]
                )
            )
            entry_pages.append({"url": first_page["url"], "ts": date})
            record_count, first_page = record_count + len(index), next(pages, None)
        page_lines = (f"{json.dumps(page)}\n".encode() for page in entry_pages)
        resources.append(_add_zip_member(package, "pages/pages.jsonl", page_lines))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_zip_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    fs.move(
        temp_path, f"{path}/pages-{TaskContext.get().partitionId():06d}{PACKAGE_SUFFIX}"
    )
    yield pa.record_batch({"records": [record_count]})


def _add_zip_member(package: ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member and return its entry for the package manifest."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _serialize_records(
    pages: Iterable[dict], file_name: str, date: str, level: int, index: list[str]
) -> Iterator[bytes]:
    """Yield a WARC record for each page, appending its CDXJ line to ``index`` as a side effect."""
    offset, timestamp = 0, re.sub(r"\D", "", date)
    for page in pages:
        url = page["url"] and re.sub(
            r"[\0- \x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"]
        )
        digest = f"sha1:{b32encode(page['digest']).decode()}"
        is_revisit = page["original_id"] not in (None, page["page_id"])
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _make_record_id(page["page_id"], digest),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": digest,
            "WARC-Refers-To": (
                _make_record_id(page["original_id"], digest) if is_revisit else None
            ),
            "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
            PAGE_ID_FIELD: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = _HTTP_HEADER.format(len(page["payload"])).encode()
        record = format_record(
            fields, http_header if is_revisit else http_header + page["payload"], level
        )
        entry = {
            "digest": digest,
            "offset": offset,
            "length": len(record),
            "filename": file_name,
        }
        mime = "warc/revisit" if is_revisit else "text/html"
        index.append(
            format_index_line(url or "", timestamp, mime=mime, status=200, **entry)
        )
        offset += len(record)
        yield record


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{digest}/{page_id}').urn}>"
