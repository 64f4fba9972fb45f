"""Helpers for hashing, sampling and editing the texts in document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    length,
    octet_length,
    shiftrightunsigned,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)


def text_hash(text: Column | str) -> Column:
    """Return a compact key (hash and byte length) that is never null and equal for equal texts."""
    return struct(xxhash64(text).alias("hash"), octet_length(text).alias("bytes"))


def hash_to_unit_interval(key: Column | str) -> Column:
    """Map ``key`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` rows by hash of ``key``, regardless of partitioning.

    Rows are filtered before sorting, so the data sent to a single task does not grow with the table.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    key_hash = hash_to_unit_interval(key)
    return df.where(key_hash < fraction).orderBy(key_hash, *df.columns).limit(limit)


def remove_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Remove ``spans`` from each ``text``, and recompute ``n_chars`` if that column exists.

    A span is a struct of zero-based UTF-8 byte offsets ``start`` and ``end`` (exclusive). Spans
    must be sorted. The text is unchanged if it is null or its spans are null.
    """

    def strip_spans(text_bytes: Column) -> Column:
        starts = array_prepend(spans.end.cast("array<int>"), 0)
        ends = array_append(spans.start.cast("array<int>"), length(text_bytes))
        segments = zip_with(
            starts, ends, lambda start, end: substr(text_bytes, start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), "")

    # Bind the text to a lambda argument so it is cast to binary once rather than once per span.
    cleaned_text = transform(array(col("text").cast("binary")), strip_spans)[0]
    cleaned_df = docs.withColumn(
        "text", when(size(spans) > 0, cleaned_text).otherwise(col("text"))
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))
