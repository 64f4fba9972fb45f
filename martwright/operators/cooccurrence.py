"""Count item co-occurrences without exploding baskets into one row per pair.

The counts form an item-by-item matrix. Its rows are partitioned round-robin into *lanes*, enough
that one lane's counters fit in a task's memory, and each basket is sent once to every lane that
owns one of its items. If there are more shuffle partitions than lanes, the baskets are also split
into *shards*, and Spark sums their partial counts.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    size,
    spark_partition_id,
    transform,
)

from martwright.operators.frames import get_shuffle_partitions

COUNTERS_PER_TASK = 1 << 23
# Beyond this, extra lanes mostly just increase the replication of large baskets.
PREFERRED_LANES = 32
# Approximate number of counter increments buffered in memory at a time.
INCREMENTS_PER_STEP = 1 << 17


def count_pairs(baskets: DataFrame, item_count: int, at_least: int) -> DataFrame:
    """Count ``baskets`` per pair ``item`` < ``other_item``, keeping counts >= ``at_least``.

    Each basket's ``items`` must be an ascending array of distinct integers below ``item_count``.
    """
    num_partitions = get_shuffle_partitions(baskets)
    num_lanes = max(
        min(num_partitions, PREFERRED_LANES), ceil(item_count**2 / COUNTERS_PER_TASK)
    )
    num_shards = max(num_partitions // num_lanes, 1)
    min_partial_count = at_least if num_shards == 1 else 1

    # A nested function is pickled by value, so executors do not need this package installed.
    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lane = 0
        counters = np.zeros(ceil(item_count / num_lanes) * item_count, np.int64)
        for batch in batches:
            lane = batch["lane"][0].as_py()
            items = batch["items"].flatten().to_numpy().astype(np.int64)
            sizes = batch["items"].value_lengths().to_numpy()
            successor_counts = (
                np.repeat(np.cumsum(sizes), sizes) - np.arange(len(items)) - 1
            )
            lane_indices = np.flatnonzero(items % num_lanes == lane)
            chunk_ids = np.cumsum(successor_counts[lane_indices]) // INCREMENTS_PER_STEP
            for indices in np.split(
                lane_indices, np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                counts = successor_counts[indices]
                successor_offsets = indices + 1 - (np.cumsum(counts) - counts)
                columns = items[
                    np.repeat(successor_offsets, counts) + np.arange(counts.sum())
                ]
                row_starts = np.repeat(items[indices] // num_lanes * item_count, counts)
                np.add.at(counters, row_starts + columns, 1)
        cells = np.flatnonzero(counters >= min_partial_count)
        rows, columns = np.divmod(cells, max(item_count, 1))
        yield pa.record_batch(
            {
                "item": rows * num_lanes + lane,
                "other_item": columns,
                "baskets": counters[cells],
            }
        )

    items_except_last = F.slice("items", 1, size("items") - 1)
    target_lanes = array_distinct(
        transform(items_except_last, lambda item: item % num_lanes)
    )
    return (
        baskets.select("items", explode(target_lanes).alias("lane"))
        .withColumn(
            "task",
            (spark_partition_id() % num_shards * num_lanes + col("lane")).cast("int"),
        )
        .repartitionById(num_shards * num_lanes, "task")
        .mapInArrow(count_partition_pairs, "item long, other_item long, baskets long")
        .groupBy("item", "other_item")
        .agg(F.sum("baskets").alias("baskets"))
        .where(col("baskets") >= at_least)
    )
