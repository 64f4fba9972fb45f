"""Price and address histories built from the export in a dataset directory.

Histories are written to the table store at ``output``, by default a new one in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.history.addresses import build_address_history
from martwright.plans.history.prices import (
    get_daily_prices,
    build_price_history,
    join_prices_as_of,
)
from martwright.sources.dataset import ORDER_FEED, read_export, read_mart, read_table
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import TableStore


def product_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each product's prices with their validity periods."""
    periods = build_price_history(get_daily_prices(read_export(spark, data_dir)))
    return TableStore(spark, output).create(
        "product_price_history", periods, replace=True
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the address history of each customer name as numbered versions."""
    with scratch_scope():
        versions = build_address_history(read_export(spark, data_dir))
        return TableStore(spark, output).create(
            "customer_address_history", versions, replace=True
        )


def feed_sales_at_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value new order lines at the price effective on their date instead of the stored price."""
    feed = read_table(spark, data_dir, ORDER_FEED)
    prices = get_daily_prices(read_export(spark, data_dir))
    return join_prices_as_of(feed, prices, read_mart(spark, data_dir))
