"""Seasonal sales forecasting and price sensitivity models per product category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    day,
    explode,
    floor,
    last_day,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from martwright.functions.money import total_amount
from martwright.functions.periods import month_index, month_start
from martwright.mart import Mart
from martwright.schema import CATEGORY, PRODUCT
from martwright.sources.scratch import materialize

# Yearly decay factors for historical weights. Seasonality changes more slowly than the level.
LEVEL_DISCOUNT = 0.5
SEASON_DISCOUNT = 0.8
# Monthly line count at which a category's own seasonality and the pooled one have equal weight.
POOLING_LINES = 100


def forecast_year(mart: Mart, year: int) -> DataFrame:
    """Forecast monthly sales per category for ``year`` from prior years, alongside actual sales.

    The forecast is a recent level multiplied by a seasonal index. The index uses line counts, so
    mistyped quantities cannot distort it, and is shrunk toward the pooled index of all categories
    when a category has few lines. All prior months contribute, with weights that decay with age.
    After the first aggregation there is only one row per category and month.
    """
    start_month = year * 12
    month = col("month_index")
    is_past = month < start_month
    category_window = Window.partitionBy("product_category")
    season_window = Window.partitionBy(month % 12)
    category_season_window = Window.partitionBy("product_category", month % 12)
    pooled_index = try_divide(
        F.sum("seen").over(season_window), F.sum("usual").over(season_window)
    )
    observed, expected = (
        zeroifnull(F.sum(column).over(category_season_window))
        for column in ("seen", "usual")
    )
    seasonal_index = (observed + POOLING_LINES * col("pooled")) / (
        expected + POOLING_LINES
    )
    level_weight, season_weight = (
        when(is_past, F.pow(discount, year - 1 - floor(month / 12)))
        for discount in (LEVEL_DISCOUNT, SEASON_DISCOUNT)
    )
    weighted_sales = F.sum(level_weight * col("amount")).over(category_window)
    weighted_months = F.sum(level_weight * col("covered") * col("index")).over(
        category_window
    )
    exposure = season_weight * col("covered")
    avg_monthly_lines = try_divide(
        F.sum("seen").over(category_window), F.sum(exposure).over(category_window)
    )
    return (
        _aggregate_monthly_sales(mart, start_month)
        .withColumn("seen", season_weight * col("lines"))
        .withColumn("usual", exposure * avg_monthly_lines)
        .withColumn("pooled", coalesce(pooled_index, lit(1.0)))
        .withColumn("index", seasonal_index)
        .withColumn(
            "forecast_total",
            zeroifnull(try_divide(weighted_sales, weighted_months)) * col("index"),
        )
        .where(~is_past)
        .select(
            "product_category",
            month_start(month).alias("month_start"),
            "forecast_total",
            col("amount").cast("double").alias("actual_total"),
        )
    )


def _aggregate_monthly_sales(mart: Mart, start_month: int) -> DataFrame:
    """Return ``lines`` and ``amount`` per category for each historical and forecast month.

    ``covered`` is the fraction of the month's days on or after the mart's first order date.
    """
    month = col("month_index")
    sales = materialize(
        mart.attach(mart.priced_lines(CATEGORY.key), CATEGORY, "product_category")
        .groupBy("product_category", month_index())
        .agg(
            total_amount(),
            count("*").alias("lines"),
            F.min("order_date").alias("first_day"),
        )
    )
    first_order_date = sales.agg(F.min("first_day")).scalar()
    month_end = last_day(month_start(month))
    coverage = least(
        (datediff(month_end, first_order_date) + 1) / day(month_end), lit(1.0)
    )
    return (
        sales.where(month < start_month)
        .groupBy("product_category")
        .agg(sequence(F.min(month), lit(start_month + 11)).alias("months"))
        .select("product_category", explode("months").alias("month_index"))
        .join(sales, ["product_category", "month_index"], "left")
        .fillna(0)
        .withColumn("covered", coverage)
    )


def fit_price_sensitivity(mart: Mart) -> DataFrame:
    """Regress log quantity on log price per category; coefficients are null for a single price."""
    price = col("product_unit_price")
    quantity = col("quantity_ordered")
    priced_mart = mart.replacing(product=mart.product.where(price > 0))
    lines = priced_mart.attach(
        mart.order_detail.where(quantity > 0),
        PRODUCT,
        CATEGORY.key,
        price,
        log(price).alias("x"),
    )
    prices_differ = F.min(price) < F.max(price)
    return (
        mart.attach(lines, CATEGORY, "product_category")
        .withColumn("y", log(quantity))
        .groupBy("product_category")
        .agg(
            count("*").alias("line_count"),
            when(prices_differ, regr_slope("y", "x")).alias("slope"),
            when(prices_differ, regr_intercept("y", "x")).alias("intercept"),
        )
    )
