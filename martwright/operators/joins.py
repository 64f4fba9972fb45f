"""A many-to-one join that handles lookup tables of any size and skewed join keys."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from martwright.operators.frames import get_shuffle_partitions, temp_column_name
from martwright.sources.scratch import is_retained, materialize

# Fraction of rows sampled to detect hot keys. Affects only partitioning, not the join result.
SKEW_SAMPLE_FRACTION = 0.01
# Maximum size of a hot key's salt bucket, as a fraction of an average task's rows.
SALT_BUCKET_TASK_FRACTION = 0.25

_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, DataFrame]] = (
    WeakKeyDictionary()
)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row, or a small bounded number, per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is broadcast if its
    source files, or failing that its materialized rows, are within the session's broadcast
    threshold. Otherwise both sides are shuffled, and each hot key is salted across a number of
    tasks proportional to its row count.

    Detecting hot keys requires a scan of ``rows``. If they are expensive to compute, pass their
    source table as ``probe``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not (fits_broadcast(lookup_df) or _is_file_scan(lookup_df)):
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    probe = rows if probe is None else probe
    if _is_file_scan(probe) and fits_broadcast(probe):
        # A small batch has no hot keys, and Spark may choose to broadcast it instead.
        return rows.join(lookup_df, keys, how)
    return _salted_join(rows, lookup_df, keys, how, _get_cached_hot_keys(probe, keys))


def join_by_shuffle(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join like :func:`join_lookup`, but never broadcast. Use for lookups that grow with ``rows``.

    A small trial run then has the same plan as a large run and predicts its resource needs. If
    ``tasks`` is set, the join uses exactly that many partitions, regardless of session settings.
    """
    hot_keys_df = _get_cached_hot_keys(rows if probe is None else probe, [key])
    return _salted_join(rows, lookup_df, [key], how, hot_keys_df, "merge", tasks)


def cache_key_counts(
    rows: DataFrame, keys: list[str], counts: DataFrame, counted_in: str
) -> None:
    """Cache the hot keys of ``rows`` from per-key ``counts``, so joins skip the sampling scan."""
    _hot_keys_cache.setdefault(rows, {})[tuple(keys)] = materialize(
        hot_keys(counts, keys, counted_in)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size for ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes, threshold = _get_size_and_broadcast_threshold(table)
    return size_bytes <= threshold


def broadcastable_fraction(table: DataFrame) -> float:
    """Return the fraction of ``table`` that fits within the broadcast threshold, from 0 to 1."""
    size_bytes, threshold = _get_size_and_broadcast_threshold(table)
    return min(max(threshold, 0) / max(size_bytes, 1), 1.0)


def _get_size_and_broadcast_threshold(table: DataFrame) -> tuple[int, int]:
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)), sql_conf.autoBroadcastJoinThreshold()


def _get_cached_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return :func:`hot_keys` with a broadcast hint, cached so a table's joins share one scan."""
    table_cache = _hot_keys_cache.setdefault(rows, {})
    hot_keys_df = table_cache.get(tuple(keys))
    if hot_keys_df is None or not is_retained(hot_keys_df):
        hot_keys_df = table_cache[tuple(keys)] = materialize(hot_keys(rows, keys))
    return broadcast(hot_keys_df)


def _is_file_scan(table: DataFrame) -> bool:
    """Return whether ``table`` is a plain file scan, optionally with a projection.

    Materializing such a table would not improve its size estimate.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return source.nodeName() == "LogicalRelation"


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys_df: DataFrame,
    hint: str = "",
    tasks: int | None = None,
) -> DataFrame:
    """Join with each hot key split into salt buckets and its lookup rows replicated per bucket."""
    num_buckets_col = temp_column_name()
    salt_col = temp_column_name()
    hot_keys_df = hot_keys_df.withColumnRenamed("_pieces", num_buckets_col)
    num_buckets = coalesce(num_buckets_col, lit(1))
    # Salt by partition id: unlike a row hash, it also spreads exact duplicates, and unlike a
    # random number, it stays the same when a failed task is retried.
    salted_df = rows.join(hot_keys_df, keys, "left").withColumn(
        salt_col, spark_partition_id() % num_buckets
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    if tasks:
        salted_df, replicated_df = (
            df.repartition(tasks, *keys, salt_col) for df in (salted_df, replicated_df)
        )
    replicated_df = replicated_df.hint(hint) if hint else replicated_df
    return (
        salted_df.drop(num_buckets_col)
        .join(replicated_df.drop(num_buckets_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def hot_keys(
    rows: DataFrame, keys: list[str], counted_in: str | None = None
) -> DataFrame:
    """Return the keys that need multiple salt buckets, with the bucket count in ``_pieces``.

    The result has fewer rows than the total number of buckets. If ``rows`` is already aggregated
    to one count per key, ``counted_in`` names the count column.
    """
    total_buckets = get_shuffle_partitions(rows) / SALT_BUCKET_TASK_FRACTION
    if counted_in:
        counts = rows.select(*keys, col(counted_in).alias("_rows"))
    else:
        sample_df = rows.select(*keys).sample(SKEW_SAMPLE_FRACTION, seed=0)
        counts = sample_df.groupBy(*keys).agg(count("*").alias("_rows"))
    row_fraction = col("_rows") / counts.agg(F.sum("_rows")).scalar()
    num_buckets = ceil(row_fraction * total_buckets).cast("int").alias("_pieces")
    return counts.select(*keys, num_buckets).where(col("_pieces") > 1)
