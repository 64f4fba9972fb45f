"""Tests for matching an incoming batch against stored order lines."""

from pyspark.sql.functions import spark_partition_id

from martwright.operators import frames
from martwright.plans.maintenance.feed import find_existing_lines
from tests.support import collect_sorted_rows


def test_large_batch_lookup_limits_rows_per_partition(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200)
    stored_df = spark.range(4000).toDF("order_id")
    batch_df = spark.range(0, 5000, 2).toDF("order_id")
    matched_df = find_existing_lines(stored_df, batch_df)
    assert collect_sorted_rows(matched_df) == [
        (order_id,) for order_id in range(0, 4000, 2)
    ]
    assert (
        max(
            size
            for _, size in matched_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 200
    )
