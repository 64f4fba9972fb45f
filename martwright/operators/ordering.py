"""Sequential ids, ranks, running totals and runs over groups too large for one task.

A window function processes a whole group in one task. These operators instead range-partition the
rows evenly, compute within each range, and carry aggregates across the range boundaries. A
boundary splits at most one group, so the carry-in data that is broadcast is bounded by the number
of shuffle partitions, regardless of data size.

Spark samples to choose range boundaries, which may differ on re-evaluation, so the partitioned
rows are materialized before anything is derived from them. Group columns must not be null.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from martwright.operators.frames import get_shuffle_partitions
from martwright.operators.joins import join_lookup
from martwright.sources.scratch import materialize

_RANGE_ID_COLUMN = "_range"


def row_index_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the lower 33 bits of its monotonic id."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def with_dense_ids(
    df: DataFrame, output_col: str, order_by: Sequence[str | Column], after: int = 0
) -> DataFrame:
    """Number the rows ``after + 1, after + 2, ...`` in the given order, as a new first column.

    The ids are deterministic provided that ``order_by`` has no ties.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_RANGE_ID_COLUMN: spark_partition_id(), "_index": row_index_in_partition()}
        )
    )
    row_id = after + _range_row_offset(partitioned_df) + col("_index") + 1
    return partitioned_df.select(row_id.alias(output_col), *df.columns)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    **measures: Column,
) -> DataFrame:
    """Add a running total per group for each named measure, including the current row.

    Measures must not be null, and ``order_by`` must have no ties within a group.
    """
    partitioned_df = materialize(_partition_by_range(df, [*group_by, *order_by]))
    running_window = (
        Window.partitionBy(_RANGE_ID_COLUMN, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {name: F.sum(measure) for name, measure in measures.items()}
    carry_in_df = _get_carry_in_totals(
        partitioned_df, group_by, {f"_{name}": sums[name] for name in measures}
    )
    return (
        _repartition_by_range_id(partitioned_df)
        .withColumns({name: sums[name].over(running_window) for name in measures})
        .join(carry_in_df, [_RANGE_ID_COLUMN, *group_by], "left")
        .withColumns(
            {name: col(name) + coalesce(f"_{name}", lit(0)) for name in measures}
        )
        .select(*df.columns, *measures)
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``."""
    numbered_df = with_dense_ids(df, output_col, [*group_by, *order_by])
    group_starts_df = numbered_df.groupBy(*group_by).agg(
        F.min(output_col).alias("_start")
    )
    row_number = col(output_col) - col("_start") + 1
    return join_lookup(numbered_df, group_starts_df, group_by).select(
        *df.columns, row_number.alias(output_col)
    )


def with_ranks(
    df: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    measure: Column,
    unique_col: str,
) -> DataFrame:
    """Rank the rows of each group by ascending ``measure``, like ``rank``.

    ``unique_col`` identifies rows within a group, so even a very large tie is spread across tasks.
    """
    tie_cols = [*group_by, "_measure"]
    partitioned_df = materialize(
        _partition_by_range(df.withColumn("_measure", measure), [*tie_cols, unique_col])
    )
    preceding_counts_df = _get_carry_in_totals(
        partitioned_df, group_by, {"_earlier": count("*")}
    )
    preceding_ties_df = _get_carry_in_totals(
        partitioned_df, tie_cols, {"_tied": count("*")}
    )
    range_window = Window.partitionBy(_RANGE_ID_COLUMN, *group_by).orderBy("_measure")
    rank = col("_rank") + coalesce("_earlier", lit(0)) - coalesce("_tied", lit(0))
    return (
        _repartition_by_range_id(partitioned_df)
        .withColumn("_rank", F.rank().over(range_window))
        .join(preceding_counts_df, [_RANGE_ID_COLUMN, *group_by], "left")
        .join(preceding_ties_df, [_RANGE_ID_COLUMN, *tie_cols], "left")
        .select(*df.columns, rank.alias(output_col))
    )


def collapse_runs(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_cols`` in a group to one row.

    Returns the group and value columns, a 1-based ``run_no``, ``run_start`` (a struct of the first
    row's ``order_by`` columns), ``run_length`` and ``is_last_run``.
    """
    run_value = struct(*value_cols)
    range_window = Window.partitionBy(_RANGE_ID_COLUMN, *group_by).orderBy(*order_by)
    partial_runs_df = materialize(
        _repartition_by_range_id(_partition_by_range(df, [*group_by, *order_by]))
        .withColumn("_opens", ~run_value.eqNullSafe(lag(run_value).over(range_window)))
        .withColumn("_final", lead(lit(False), 1, True).over(range_window))
        .withColumn("_piece", count_if("_opens").over(range_window))
        .groupBy(_RANGE_ID_COLUMN, *group_by, "_piece", *value_cols)
        .agg(
            F.min(struct(*order_by)).alias("run_start"),
            count("*").alias("run_length"),
            F.max("_final").alias("_final"),
        )
    )
    run_no = col("_piece") + coalesce("_offset", lit(0))
    return (
        partial_runs_df.join(
            _get_run_boundary_offsets(partial_runs_df, group_by, run_value),
            [_RANGE_ID_COLUMN, *group_by],
            "left",
        )
        .groupBy(*group_by, run_no.alias("run_no"), *value_cols)
        .agg(
            F.min("run_start").alias("run_start"),
            F.sum("run_length").alias("run_length"),
            F.max(col("_final") & col("_next_range").isNull()).alias("is_last_run"),
        )
    )


def _range_row_offset(partitioned_df: DataFrame) -> Column:
    """Return the number of rows in all preceding ranges.

    Collects one count per range to the driver, unless the table fits in a single file.
    """
    if len(partitioned_df.inputFiles()) <= 1:
        return lit(0).cast("long")
    counts_by_range = dict(partitioned_df.groupBy(_RANGE_ID_COLUMN).count().collect())
    row_counts = (
        counts_by_range.get(range_id, 0)
        for range_id in range(max(counts_by_range, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(row_counts, initial=0))
    return get(expr(f"array({offsets})"), _RANGE_ID_COLUMN)


def _partition_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(
        _RANGE_ID_COLUMN, spark_partition_id()
    )


def _repartition_by_range_id(partitioned_df: DataFrame) -> DataFrame:
    """Assign each range its own partition.

    A window would hash the few range ids, giving some tasks several ranges and others none.
    """
    return partitioned_df.repartitionById(
        get_shuffle_partitions(partitioned_df), _RANGE_ID_COLUMN
    )


def _get_carry_in_totals(
    partitioned_df: DataFrame, group_by: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    """Return the totals over preceding ranges for each group that continues into a range.

    The result has at most one row per range.
    """
    subtotals_df = partitioned_df.groupBy(_RANGE_ID_COLUMN, *group_by).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(_RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = subtotals_df.withColumns(
        {name: F.sum(name).over(preceding_window) for name in aggregates}
    )
    return broadcast(carry_in_df.dropna(subset=list(aggregates)))


def _get_run_boundary_offsets(
    partial_runs_df: DataFrame, group_by: Sequence[str], run_value: Column
) -> DataFrame:
    """Return each range's run number offset and next range id, for groups that span ranges.

    The result has at most two rows per range.
    """
    group_window = Window.partitionBy(*group_by).orderBy(_RANGE_ID_COLUMN)
    new_run_count = col("_pieces") - col("_head").eqNullSafe(col("_before")).cast("int")
    boundaries_df = (
        partial_runs_df.groupBy(_RANGE_ID_COLUMN, *group_by)
        .agg(
            count("*").alias("_pieces"),
            min_by(run_value, "_piece").alias("_head"),
            max_by(run_value, "_piece").alias("_tail"),
        )
        .withColumn("_before", lag("_tail").over(group_window))
        .withColumn("_next_range", lead(_RANGE_ID_COLUMN).over(group_window))
        .withColumn("_offset", F.sum(new_run_count).over(group_window) - col("_pieces"))
        .where(col("_before").isNotNull() | col("_next_range").isNotNull())
    )
    return broadcast(
        boundaries_df.select(_RANGE_ID_COLUMN, *group_by, "_offset", "_next_range")
    )
