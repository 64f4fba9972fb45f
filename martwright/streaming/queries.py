"""Entry points that run the streaming jobs over all available input in a dataset folder.

Each job keeps its tables and checkpoint in the table store at ``output``, which defaults to a new
store in scratch space. Rerunning with the same ``output`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources import dataset
from martwright.sources.dataset import (
    EXPORT_LINES,
    ORDER_CORRECTIONS,
    ORDER_FEED,
    read_mart,
)
from martwright.sources.store import TableStore
from martwright.streaming.behaviour import LongestGaps, OrderBaskets
from martwright.streaming.corrections import OrderCorrections
from martwright.streaming.exports import CustomerKeys, ExportIngest
from martwright.streaming.health import FeedHealth
from martwright.streaming.inputs import stream_parquet
from martwright.streaming.sales import DailyRegionSales, TopCustomers


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming export lines and append each valid purchase to a typed table exactly once."""
    return ExportIngest(TableStore(spark, output)).catch_up(
        _stream_table(spark, data_dir, EXPORT_LINES)
    )


def stream_customer_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the customer name lookup, assigning stable surrogate keys to new names."""
    job = CustomerKeys(TableStore(spark, output), read_mart(spark, data_dir))
    return job.catch_up(_stream_table(spark, data_dir, EXPORT_LINES))


def stream_daily_region_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily sales per region, handling redelivered and late-arriving lines."""
    job = DailyRegionSales(TableStore(spark, output), read_mart(spark, data_dir))
    return job.catch_up(_stream_table(spark, data_dir, ORDER_FEED))


def stream_top_customers_per_quarter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top five customers per quarter across stored history and incoming lines."""
    job = TopCustomers(TableStore(spark, output), read_mart(spark, data_dir))
    return job.catch_up(_stream_table(spark, data_dir, ORDER_FEED))


def stream_longest_order_gap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each customer's longest gap between orders, which a late line can split."""
    return LongestGaps(TableStore(spark, output)).catch_up(
        _stream_table(spark, data_dir, ORDER_FEED)
    )


def stream_order_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize incoming lines, which have no basket id, into per-customer baskets."""
    job = OrderBaskets(TableStore(spark, output), read_mart(spark, data_dir))
    return job.catch_up(_stream_table(spark, data_dir, ORDER_FEED))


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the feed's redeliveries and its incomplete, late and future-dated lines by hour."""
    return FeedHealth(TableStore(spark, output)).catch_up(
        _stream_table(spark, data_dir, ORDER_FEED)
    )


def stream_order_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply out-of-order upserts and deletes to a copy of the stored order lines."""
    job = OrderCorrections(dataset.copy_mart(spark, data_dir, output))
    return job.catch_up(_stream_table(spark, data_dir, ORDER_CORRECTIONS))


def _stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(
        spark, dataset.table_path(data_dir, name), dataset.SCHEMAS[name]
    )
