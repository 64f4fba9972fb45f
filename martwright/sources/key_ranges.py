"""Range-partition a table by key, so that each key maps to exactly one folder.

A folder named ``<key>_from=<start>`` holds the rows from that position up to the next folder's
start. Range starts are sampled from the rows by hash, so a rewritten range is split only as much as
it has grown, and the number of ranges stays proportional to the table size.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

ROWS_PER_RANGE = 20_000_000
MIN_LONG = -(1 << 63)


def start_column(key: str) -> str:
    return f"{key}_from"


def get_range_folders(paths: Sequence[str], key: str) -> dict[int, str]:
    """Map range start to path for each range partition of ``key``, sorted by start."""
    matches = (re.search(rf"/{start_column(key)}=(-?\d+)$", path) for path in paths)
    return dict(sorted((int(match[1]), match.string) for match in matches if match))


def position(rows: DataFrame, key: str) -> Column:
    """Return the partitioning value: an integer key as is (to preserve locality), else its hash."""
    if isinstance(rows.schema[key].dataType, IntegralType):
        return coalesce(col(key).cast("long"), lit(MIN_LONG))
    return xxhash64(key)


def range_start_for(place: Column, starts: Sequence[int]) -> Column:
    """Binary-search the sorted ``starts`` for the last one <= ``place``, defaulting to the first."""
    starts_array = from_json(lit(json.dumps(list(starts))), "array<long>")
    if len(starts) <= 1:
        return get(starts_array, 0)
    strides = lit([1 << bit for bit in reversed(range((len(starts) - 1).bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(starts_array, index + stride) <= place, index + stride
        ).otherwise(index)

    return get(starts_array, aggregate(strides, lit(0), advance_index))


def find_affected_range_starts(
    rows: DataFrame, key: str, starts: Sequence[int]
) -> set[int]:
    """Return the starts of the ranges that ``rows`` fall into."""
    if not starts:
        return set()
    affected_df = rows.select(range_start_for(position(rows, key), starts)).distinct()
    return {start for (start,) in affected_df.collect()}


def sample_range_starts(rows: DataFrame, key: str) -> set[int]:
    """Sample about one row in ``ROWS_PER_RANGE`` by hash and return their positions."""
    sampled_df = rows.where(xxhash64(*rows.columns) % ROWS_PER_RANGE == 0)
    return {
        start
        for (start,) in sampled_df.select(position(rows, key)).distinct().collect()
    }
