"""Read and write exports as text files.

A file's name is its path relative to the export folder. A file too large for a single writer may
be split into Spark-style part files: a ``file_name=<name>`` partition folder whose parts are
concatenated in name order and share a single header.
"""

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from martwright.concurrency import run_concurrently
from martwright.operators.joins import fits_broadcast
from martwright.operators.ordering import row_index_in_partition
from martwright.schema import EXPORT_FIELDS, EXPORT_LINES, FIELD_SEPARATOR
from martwright.sources.export import BLOCK, Export, split_fields
from martwright.sources.files import Folder
from martwright.sources.scratch import materialize

HEADER = FIELD_SEPARATOR.join(field.title().replace("_", "") for field in EXPORT_FIELDS)

# Broadcast the offsets (three numbers per block) for up to this many blocks, or 500 TB of text.
MAX_BROADCAST_BLOCKS = 4_000_000

# Paths that start with _ or . but do not indicate skipped data: marker and checksum files left
# by writers, and partition folders, which Spark does read.
IGNORED_PATH_PATTERN = (
    r"(^|/)(_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.DS_Store)($|/)"
    r"|(^|/)(\.[^/]*\.crc|_[^/]*=[^/]*)$"
)


def open_export(spark: SparkSession, location: str) -> Export:
    """Read and materialize an export from a text folder or a ``.parquet`` table of lines."""
    if location.rstrip("/").endswith(".parquet"):
        return Export.from_lines(
            spark.read.schema(EXPORT_LINES).parquet(location)
        ).materialized()
    return read_export_files(spark, location)


def read_export_files(spark: SparkSession, path: str) -> Export:
    """Read an export from a folder of text files. Large files are read in parallel."""
    folder = Folder(spark, path)
    export, hidden_paths = run_concurrently(
        spark,
        lambda: number_lines(scan_text(spark.read, folder)),
        lambda: hidden_files(folder),
    )
    return replace(export, hidden_files=hidden_paths)


def hidden_files(folder: Folder) -> tuple[str, ...]:
    """Recursively list the hidden files and folders that Spark skips but that may contain data."""
    hidden_paths, glob_prefix = [], ""
    while folder.count(f"{glob_prefix}*"):
        hidden_paths += folder.find(f"{glob_prefix}[_.]*")
        glob_prefix += "*/"
    return tuple(
        path for path in hidden_paths if not re.search(IGNORED_PATH_PATTERN, path)
    )


def scan_text(reader: DataFrameReader | DataStreamReader, folder: Folder) -> DataFrame:
    """Read lines with their source file and block offset. LF is the only line separator."""
    return reader.text(folder.path, lineSep="\n", recursiveFileLookup=True).select(
        col("value").alias("line_text"),
        _file_name(col("_metadata.file_path"), folder / "").alias("file_name"),
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def number_lines(
    scanned_df: DataFrame, reader_session: SparkSession | None = None
) -> Export:
    """Build an export with per-file line numbers from the unshuffled output of :func:`scan_text`.

    A task reads a block's lines in order but does not know how many lines precede the block. The
    lines are therefore split and materialized once with a monotonically increasing ID, and each
    block's offset is derived from the cumulative line count of the preceding blocks. Later scans
    read only the columns they need.
    """
    block_key = {
        "task": spark_partition_id(),
        "split": xxhash64("file_path", "block_start"),
    }
    tagged_df = scanned_df.withColumns(
        {**block_key, "serial": monotonically_increasing_id()}
    )
    lines = materialize(split_fields(tagged_df), reader_session)
    location_cols = ["file_path", "block_start"]
    file_window = Window.partitionBy("file_name").orderBy(
        length("file_path"), *location_cols
    )
    offsets = materialize(
        lines.groupBy("file_name", *location_cols, *block_key)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *block_key,
            (F.sum("lines").over(file_window) - col("last_serial")).alias("offset"),
        )
    )
    if fits_broadcast(offsets) or offsets.count() <= MAX_BROADCAST_BLOCKS:
        # A later scan may split a materialized block across tasks, so give each split its own ID.
        block_id = xxhash64(
            *block_key, "_metadata.file_path", "_metadata.file_block_start"
        )
        lines = lines.withColumn(BLOCK, block_id).join(
            broadcast(offsets), list(block_key)
        )
    else:
        lines = materialize(lines.join(offsets, list(block_key)))
    numbered_df = lines.withColumn("line_no", col("serial") + col("offset"))
    return Export(numbered_df.drop(*location_cols, *block_key, "serial", "offset"))


def write_export_files(lines: DataFrame, path: str) -> None:
    """Write the ``line_text`` column to a new folder, one file per task, each with a header.

    Uses the text writer because quoting cannot be fully disabled in Spark's CSV writer.
    """
    header = when(row_index_in_partition() == 0, lit(HEADER))
    text_df = lines.select(concat_ws("\n", header, "line_text"))
    text_df.write.option("maxRecordsPerFile", 0).text(path)


def fingerprint(spark: SparkSession, location: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files without opening them."""
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files_df.agg(count("*"), digest).first())


def _file_name(uri: Column, folder_prefix: str) -> Column:
    """Derive the logical export file name from the URI of a physical file or part file."""

    def percent_decode(text: Column) -> Column:
        return url_decode(F.replace(text, lit("+"), lit("%2B")))

    path = percent_decode(uri)
    relative_path = when(
        path.startswith(folder_prefix), substr(path, lit(len(folder_prefix) + 1))
    )
    name = coalesce(relative_path, substring_index(path, "/", -1))
    part_file_pattern = r"\A(.*/)?file_name=([^/]+)/[^/]+\z"
    parent_dir, partition_value = (
        regexp_extract(name, part_file_pattern, group) for group in (1, 2)
    )
    return when(partition_value == "", name).otherwise(
        concat(parent_dir, percent_decode(partition_value))
    )
