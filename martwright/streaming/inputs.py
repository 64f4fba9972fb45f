"""Streaming file sources and input helpers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from martwright.sources.export import Export
from martwright.sources.export_files import number_lines, scan_text
from martwright.sources.files import Folder

# A backlog is processed in micro-batches of about this size, each committed separately.
BATCH_BYTES = 64 << 30


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream rows from a single Parquet file, or from the files that arrive in a folder."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # Spark streams only folders and globs, so wrap the path in a glob that matches just itself.
    return (
        _create_stream_reader(spark)
        .schema(schema)
        .parquet(f"{parent or '.'}/{{{name}}}")
    )


def stream_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the export text files that arrive in a folder.

    A file whose name starts with ``_`` or ``.`` is treated as still being written. It is neither
    read nor reported until it is renamed.
    """
    return scan_text(_create_stream_reader(spark), Folder(spark, folder))


def batch_to_export(batch: DataFrame, spark: SparkSession) -> Export:
    """Convert a batch from :func:`stream_export_files`, or of numbered lines, to an ``Export``."""
    if "line_no" in batch.columns:
        return Export.from_lines(batch).materialized(spark)
    return number_lines(batch, spark)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task; an aggregation combines them
    before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, so a row is new
    when its minimum and maximum batch timestamps are equal. Requires the update output mode.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
