"""Small helpers for combining and transforming DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from math import ceil
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit, struct

# Sorting this many narrow rows takes a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(*dfs: DataFrame, counted_in: str | None = None) -> int:
    """Count the rows and return enough partitions for each one to be sorted in memory.

    Adaptive query execution never exceeds the session's shuffle partition count, and it coalesces
    partitions by compressed size, while ids and repeated strings are many times larger in memory.
    For pre-aggregated input, ``counted_in`` names the column that holds the row counts.
    """
    if counted_in:
        row_count = sum(df.agg(F.sum(counted_in)).first()[0] or 0 for df in dfs)
    else:
        row_count = sum(df.count() for df in dfs)
    return max(get_shuffle_partitions(dfs[0]), ceil(row_count / ROWS_PER_TASK))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid4().hex}"


def literal_array(rows: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Build an array-of-structs column from a few constant rows."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small constant DataFrame. Unlike ``createDataFrame``, it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(inline(literal_array(rows, schema)))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however often they are referenced.

    Catalyst inlines a projected expression into every downstream filter that uses it. It does not
    inline through generators, so the columns are wrapped in a generator that yields a single row.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def filter_to_value_range(
    rows: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Keep rows whose ``column`` lies between its minimum and maximum in ``reference_df``.

    The bounds are literals, so predicate pushdown can skip row groups outside the range. They are
    collected as strings because Python dates before 1583 do not round-trip to Spark correctly.
    """
    bounds = reference_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower_bound, upper_bound = (
        lit(bound).cast(rows.schema[column].dataType) for bound in bounds
    )
    return rows.where(col(column).between(lower_bound, upper_bound))


def prefilter_by_ids(
    rows: DataFrame, reference_df: DataFrame, column: str, max_ids: int = 1000
) -> DataFrame:
    """Like :func:`filter_to_value_range`, but push down exact ids if ``reference_df`` is small."""
    ids = [value for (value,) in reference_df.select(column).take(max_ids + 1)]
    if len(ids) > max_ids:
        return filter_to_value_range(rows, reference_df, column)
    in_range = col(column).between(min(ids, default=0), max(ids, default=0))
    return rows.where(in_range & col(column).isin(ids))
