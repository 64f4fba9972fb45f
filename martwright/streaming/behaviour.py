"""Streaming jobs that compute per-customer ordering patterns from the order feed."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from martwright.concurrency import run_concurrently
from martwright.functions.money import total_amount
from martwright.mart import Mart
from martwright.operators.gaps import longest_gaps, order_days
from martwright.sources.scratch import materialize
from martwright.sources.store import TableFiles, TableStore
from martwright.streaming.inputs import deduplicate_stream
from martwright.streaming.job import StreamJob

BASKET_SESSION_GAP = timedelta(minutes=30)
BASKET_KEY = ["customer_id", "first_sent_at"]


class LongestGaps(StreamJob):
    """Track each customer's longest gap between orders.

    A late line can split any earlier gap, so all order days are stored, range-partitioned by
    customer. A batch reads and rewrites only the ranges that contain its customers.
    """

    name = "longest_order_gap"
    DAYS = "customer_order_days"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("order_id", "customer_id", "order_date").dropna()
        )

    def fold(self, batch: DataFrame) -> list[TableFiles]:
        lines = materialize(batch, self.spark)
        customer_ids = lines.select("customer_id")
        daily_counts = materialize(
            self._with_stored(self.DAYS, order_days(lines), customer_ids)
            .groupBy("customer_id", "order_date")
            .agg(F.sum("line_count").alias("line_count"))
        )
        return run_concurrently(
            self.spark,
            partial(self.store.stage_merge, self.DAYS, daily_counts, customer_ids),
            partial(
                self.store.stage_merge,
                self.name,
                longest_gaps(daily_counts),
                customer_ids,
            ),
        )


class OrderBaskets(StreamJob):
    """Sessionize each customer's order lines into baskets by ``sent_at``.

    A gap longer than ``session_gap`` starts a new basket. Spark's session windows need a watermark
    to emit updates, whereas here an arbitrarily late line can still extend a stored basket or
    merge two of them.
    """

    name = "order_baskets"

    def __init__(
        self, store: TableStore, mart: Mart, session_gap: timedelta = BASKET_SESSION_GAP
    ) -> None:
        super().__init__(store)
        self.mart = mart
        self.pause = session_gap

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.drop("order_date").dropna())

    def fold(self, batch: DataFrame) -> list[TableFiles]:
        lines = materialize(batch, self.spark)
        # Lines in one tumbling window are never more than the session gap apart. Pre-aggregating
        # them bounds each customer's window partition in _joined_up by time span, not line count.
        tumbling_window = window("sent_at", f"{self.pause.total_seconds()} seconds")
        partial_baskets = (
            self.mart.replacing(order_detail=lines)
            .priced_lines()
            .groupBy("customer_id", tumbling_window)
            .agg(
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                count("*").alias("line_count"),
                total_amount(),
            )
            .drop("window")
        )
        if self.name not in self.store:
            baskets = self._joined_up(partial_baskets)
            return [
                self.store.stage_merge(self.name, baskets, baskets.select(BASKET_KEY))
            ]
        affected_baskets = materialize(self._within_reach(lines))
        baskets = self._joined_up(partial_baskets.unionByName(affected_baskets))
        return [
            self.store.stage_merge(
                self.name, baskets, affected_baskets.select(BASKET_KEY)
            )
        ]

    def result(self) -> DataFrame:
        baskets = self.store.read(self.name)
        return baskets.withColumn("total", col("amount").cast("double")).drop("amount")

    def _within_reach(self, lines: DataFrame) -> DataFrame:
        """Return stored baskets ending at most one session gap before their customer's first new line."""
        cutoffs = lines.groupBy("customer_id").agg(
            (F.min("sent_at") - self.pause).alias("reach")
        )
        baskets = self.store.read_keys(self.name, lines.select("customer_id"))
        recent_baskets = baskets.where(
            col("last_sent_at") >= cutoffs.agg(F.min("reach")).scalar()
        )
        baskets = recent_baskets.join(cutoffs, "customer_id")
        return baskets.where(col("last_sent_at") >= col("reach")).drop("reach")

    def _joined_up(self, partial_baskets: DataFrame) -> DataFrame:
        customer_window = Window.partitionBy("customer_id").orderBy("first_sent_at")
        previous_end = F.max("last_sent_at").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_baskets.withColumn(
                "opens", col("first_sent_at") > previous_end + self.pause
            )
            .withColumn("basket", count_if("opens").over(customer_window))
            .groupBy("customer_id", "basket")
            .agg(
                F.min("first_sent_at").alias("first_sent_at"),
                F.max("last_sent_at").alias("last_sent_at"),
                F.sum("line_count").alias("line_count"),
                total_amount(),
            )
            .drop("basket")
        )
