"""Product price history.

Listings are first aggregated to one price per product and day, so the size of each window
partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    struct,
)

from martwright.functions.money import line_amount
from martwright.mart import Mart
from martwright.operators.joins import join_lookup
from martwright.sources.export import Export, explode_items
from martwright.sources.scratch import materialize


def get_daily_prices(export: Export) -> DataFrame:
    """Return the highest listed ``unit_price`` per ``product_name`` and ``price_date``."""
    return (
        explode_items(
            export.records(), ["product_name", "product_unit_price", "order_date"]
        )
        .dropna(subset=["product_unit_price", "order_date"])
        .groupBy("product_name", col("order_date").alias("price_date"))
        .agg(F.max("product_unit_price").alias("unit_price"))
    )


def build_price_history(daily_prices: DataFrame) -> DataFrame:
    """Collapse consecutive equal prices from :func:`get_daily_prices` into validity periods.

    Each period is valid until the next one starts.
    """
    date_window = Window.partitionBy("product_name").orderBy("price_date")
    period_window = Window.partitionBy("product_name").orderBy("period")
    price_changed = ~col("unit_price").eqNullSafe(lag("unit_price").over(date_window))
    return (
        daily_prices.withColumn("changed", price_changed)
        .withColumn("period", count_if("changed").over(date_window))
        .groupBy("product_name", "period", "unit_price")
        .agg(F.min("price_date").alias("valid_from"), count("*").alias("listed_days"))
        .withColumn("valid_to", lead("valid_from").over(period_window))
        .select("product_name", "valid_from", "valid_to", "unit_price", "listed_days")
    )


def join_prices_as_of(
    feed: DataFrame, daily_prices: DataFrame, mart: Mart
) -> DataFrame:
    """Join each feed line to the latest :func:`get_daily_prices` price on or before its date.

    If there is none, ``price_date`` is null and the stored price is used. To avoid a range join
    between every line and every earlier price, the order dates are unioned with the price dates
    and the price is forward-filled.
    """
    lines = feed.select(
        "order_id", "product_id", "order_date", "quantity_ordered"
    ).dropna()
    mart = mart.replacing(order_detail=lines.distinct())
    product_lines = materialize(mart.priced_lines("product_name").drop("amount"))
    join_keys = ["product_name", "order_date"]
    listed_prices = daily_prices.select(
        "product_name",
        col("price_date").alias("order_date"),
        struct("price_date", "unit_price").alias("listed"),
    )
    lookup_dates = product_lines.select(*join_keys).distinct()
    fill_window = (
        Window.partitionBy("product_name")
        .orderBy("order_date", col("listed").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_prices = materialize(
        listed_prices.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("latest", last("listed", ignorenulls=True).over(fill_window))
        .where(col("listed").isNull())
        .select(*join_keys, "latest.*")
    )
    return (
        join_lookup(product_lines, effective_prices, join_keys)
        .withColumn("unit_price", coalesce("unit_price", "product_unit_price"))
        .withColumn("total", line_amount("unit_price").cast("double"))
        .select("order_id", "price_date", "unit_price", "total")
    )
