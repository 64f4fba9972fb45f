"""Read WARC records directly from ZIP packages in the WACZ layout, without extracting them.

A package's central directory locates its archives and indexes, and the indexes locate each record
within an archive. :func:`read_index` turns these into a DataFrame of byte ranges, which can be
filtered before :func:`read_records` fetches them. Both split a large package across many tasks. A
corrupt package fails the job with an error that names it, rather than being partially read.
"""

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.warc_records import (
    ARCHIVE_FOLDER,
    GZIP_WBITS,
    INDEX_FOLDER,
    PACKAGE_SUFFIX,
    PAGE_ID_FIELD,
    resolve_file_system,
    parse_record,
)
from martwright.llm.zip_directory import (
    STORED,
    ArchiveError,
    ZipMember,
    data_offset,
    list_members,
    read_range,
    stream_member,
)
from martwright.operators.frames import get_shuffle_partitions
from martwright.operators.joins import join_lookup

# Records at most MAX_GAP_BYTES apart are coalesced into one read of up to MAX_READ_BYTES.
MAX_GAP_BYTES = 1 << 16
MAX_READ_BYTES = 1 << 21
_ENTRIES_PER_BATCH = 8192

_SPLIT_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "index": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["package", "url", "timestamp", "mime", "digest"], pa.string()),
        **dict.fromkeys(["offset", "length"], pa.int64()),
    }
)
# Maps output columns to the WARC header fields they are read from.
_WARC_FIELDS_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": PAGE_ID_FIELD.lower(),
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_WARC_FIELDS_BY_COLUMN, pa.string()),
        "status": pa.int32(),
        "payload": pa.binary(),
    }
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all indexed records from a folder of packages, with the :func:`read_records` schema."""
    return read_records(read_index(spark, folder))


def read_index(
    spark: SparkSession, folder: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read each record's ``url``, ``timestamp``, ``mime``, ``digest`` and location.

    ``offset`` and ``length`` give a byte range in the ``package`` file itself. Archives must be
    stored without ZIP compression. Indexes may be deflated or gzipped, but only uncompressed ones
    are splittable into ranges of ``split_bytes``. A folder without packages yields no rows.
    """
    options = {"pathGlobFilter": f"*{PACKAGE_SUFFIX}", "recursiveFileLookup": True}
    packages_df = spark.read.load(folder, "binaryFile", **options).select("path")
    return (
        packages_df.mapInArrow(
            partial(_plan_index_splits, split_bytes), from_arrow_schema(_SPLIT_SCHEMA)
        )
        .repartition(get_shuffle_partitions(packages_df), *_SPLIT_SCHEMA.names)
        .mapInArrow(_read_index_entries, from_arrow_schema(_INDEX_ENTRY_SCHEMA))
    )


def read_records(index_df: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Fetch the record for each row of :func:`read_index`. Duplicate rows yield duplicate records.

    The columns are ``record_id``, ``record_type``, ``url``, ``date``, ``stated_digest``,
    ``refers_to``, ``page_id``, ``status`` and ``payload``, each null if the record lacks it. The
    payload is the HTTP body with any chunked transfer encoding decoded, and is null for revisits.
    """
    return (
        index_df.select("package", "offset", "length")
        .dropna()
        .repartition(
            get_shuffle_partitions(index_df),
            "package",
            floor(col("offset") / split_bytes),
        )
        .sortWithinPartitions("package", "offset")
        .mapInArrow(_fetch_records, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn("page_id", col("page_id").try_cast("long"))
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add or replace ``original``, a struct of ``columns`` from the record storing the payload.

    For a revisit this is the referenced record, or null if that is missing; otherwise it is the
    record itself. ``records_df`` is scanned several times, so prune its columns and materialize it
    first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits_df = records_df.where(~is_revisit).withColumn(
        "original", F.struct(*columns)
    )
    revisits_df = records_df.where(is_revisit).drop("original")
    originals_df = (
        non_revisits_df.select(col("record_id").alias("refers_to"), "original")
        .dropDuplicates(["refers_to"])
        .join(revisits_df.select("refers_to").distinct(), "refers_to", "left_semi")
    )
    return non_revisits_df.unionByName(
        join_lookup(revisits_df, originals_df, "refers_to", "left")
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_file_system(package)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (ArchiveError, KeyError, ValueError, struct.error, zlib.error) as error:
        raise ArchiveError(f"{package} cannot be read: {error!r}") from error


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _plan_index_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each index's byte ranges. A non-splittable index gets one range with a null ``end``."""
    for (package,) in _iter_rows(batches):
        with _open_package(package) as file:
            indexes = [member for member in list_members(file) if _is_index(member)]
            if not indexes:
                raise ArchiveError(f"there is no index in {INDEX_FOLDER}")
        for index in indexes:
            if index.method == STORED and not index.name.endswith(".gz"):
                splits = [
                    (start, start + split_bytes)
                    for start in range(0, index.packed_bytes, split_bytes)
                ]
            else:
                splits = [(0, None)]
            yield _to_record_batch(
                [(package, index.name, *split) for split in splits], _SPLIT_SCHEMA
            )


def _is_index(member: ZipMember) -> bool:
    uncompressed_name = member.name.removesuffix(".gz")
    return uncompressed_name.startswith(INDEX_FOLDER) and uncompressed_name.endswith(
        (".cdx", ".cdxj")
    )


def _read_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package, *split in _iter_rows(batches):
        with _open_package(package) as file:
            entries = _parse_index_split(file, *split)
            while rows := [
                (package, *entry) for entry in islice(entries, _ENTRIES_PER_BATCH)
            ]:
                yield _to_record_batch(rows, _INDEX_ENTRY_SCHEMA)


def _parse_index_split(
    file: pa.NativeFile, index_name: str, start: int, end: int | None
) -> Iterator[tuple]:
    members = {member.name: member for member in list_members(file)}

    @cache
    def get_archive_offset(name: str) -> int:
        archive = members[ARCHIVE_FOLDER + name]
        if archive.method != STORED:
            raise ArchiveError(f"{archive.name} is compressed as a whole")
        return data_offset(file, archive)

    chunks = stream_member(file, members[index_name], start)
    for line in _iter_split_lines(
        _decompress_gzip(chunks) if index_name.endswith(".gz") else chunks, start, end
    ):
        if line.strip() and not line.startswith(b"!"):
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            offset = get_archive_offset(entry["filename"]) + int(entry["offset"])
            metadata = (
                entry.get("url"),
                timestamp,
                entry.get("mime"),
                entry.get("digest"),
            )
            yield *metadata, offset, int(entry["length"])


def _iter_split_lines(
    chunks: Iterable[bytes], start: int, end: int | None
) -> Iterator[bytes]:
    """Yield the lines that begin in ``(start, end]``, plus the first line if ``start`` is 0."""
    position, partial_line = start, b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if end is not None and position > end:
                return
            if position > start or not start:
                yield line
            position += len(line) + 1


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ArchiveError("a gzipped index is cut off")


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package, entries in groupby(_iter_rows(batches), itemgetter(0)):
        with _open_package(package) as file:
            for ranges in _coalesce_byte_ranges(
                (offset, offset + length) for _, offset, length in entries
            ):
                base_offset = ranges[0][0]
                data = read_range(
                    file, base_offset, max(end for _, end in ranges) - base_offset
                )
                raw_records = (
                    data[start - base_offset : end - base_offset]
                    for start, end in ranges
                )
                yield _to_record_batch(
                    map(_parse_record_row, raw_records), _RECORD_SCHEMA
                )


def _coalesce_byte_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted, nearby byte ranges so that each group can be fetched in a single read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > MAX_GAP_BYTES or end - group[0][0] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _parse_record_row(stored: bytes) -> tuple:
    fields, status, payload = parse_record(stored)
    is_revisit = fields.get("warc-type") == "revisit"
    return (
        *map(fields.get, _WARC_FIELDS_BY_COLUMN.values()),
        status,
        None if is_revisit else payload,
    )
