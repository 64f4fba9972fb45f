"""Hourly data quality metrics for the order feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit

from martwright.functions.lines import is_complete_line
from martwright.functions.periods import hour_start
from martwright.sources.store import TableFiles
from martwright.streaming.inputs import deduplicate_stream
from martwright.streaming.job import StreamJob

LATE_AFTER_DAYS = 7
COUNT_COLUMNS = (
    "deliveries",
    "line_count",
    "incomplete_lines",
    "late_lines",
    "future_lines",
)


class FeedHealth(StreamJob):
    """Count deliveries and distinct, incomplete, late and future-dated lines per ``sent_at`` hour."""

    name = "feed_health"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit one row of flags per delivery and another per deduplicated line."""
        lag_days = datediff(col("sent_at").cast("date"), "order_date")
        flagged = stream.select(
            "order_id",
            hour_start("sent_at").alias("hour_start"),
            (~is_complete_line()).alias("incomplete_lines"),
            (lag_days > LATE_AFTER_DAYS).alias("late_lines"),
            (lag_days < 0).alias("future_lines"),
        )
        lines = (
            deduplicate_stream(flagged)
            .drop("order_id")
            .withColumn("line_count", lit(True))
        )
        deliveries = flagged.select("hour_start", lit(True).alias("deliveries"))
        return lines.unionByName(deliveries, allowMissingColumns=True)

    def fold(self, batch: DataFrame) -> list[TableFiles]:
        batch_counts = batch.groupBy("hour_start").agg(
            *(count_if(name).alias(name) for name in COUNT_COLUMNS)
        )
        hourly_counts = (
            self._with_stored(self.name, batch_counts)
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )
        return [self.store.stage(self.name, hourly_counts)]
