"""Compute the time between a customer's orders.

Order lines are aggregated to one row per customer and day before any window function runs, so
window partitions are bounded by the date range, however many lines a customer has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    lag,
    lit,
    max_by,
    shiftleft,
    unix_date,
)


def order_days(lines_df: DataFrame) -> DataFrame:
    """Aggregate order lines to a ``line_count`` per ``customer_id`` and ``order_date``."""
    return lines_df.groupBy("customer_id", "order_date").agg(
        count("*").alias("line_count")
    )


def with_gaps(order_days_df: DataFrame) -> DataFrame:
    """Add ``gap``, the days since the customer's previous order date, or null for their first."""
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return order_days_df.withColumn("gap", datediff("order_date", previous_date))


def longest_gaps(order_days_df: DataFrame) -> DataFrame:
    """Return the longest gap for each customer with two or more lines. Ties go to the earliest.

    If all of a customer's lines fall on one day, the gap is 0 and both dates are that day.
    """
    gap = coalesce("gap", lit(0))
    # Rank by longest gap, then earliest date, packed into one long so the aggregate keeps codegen.
    sort_key = shiftleft(gap.cast("long"), 32) - unix_date("order_date")
    return (
        with_gaps(order_days_df)
        .groupBy("customer_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.max(gap).alias("gap"),
            max_by("order_date", sort_key).alias("order_date"),
        )
        .where(col("line_count") > 1)
        .select(
            "customer_id",
            "line_count",
            date_sub("order_date", "gap").alias("previous_order_date"),
            "order_date",
            col("gap").cast("long").alias("max_days_without_order"),
        )
    )
