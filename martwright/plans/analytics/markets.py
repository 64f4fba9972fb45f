"""Sales by geography, category and period. Countries and categories are grouped by name, not id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    desc,
    grouping,
    lead,
    least,
    lit,
    posexplode,
    unix_date,
    when,
)

from martwright.functions.money import (
    CENTS_SCALE,
    line_amount,
    round_amount,
    safe_ratio,
    total_amount,
)
from martwright.functions.periods import quarter_index, quarter_label, quarter_year
from martwright.mart import Mart
from martwright.plans.reports.sales import aggregate_quarterly_amounts
from martwright.schema import CATEGORY, COUNTRY, CUSTOMER, PRODUCT, REGION
from martwright.sources.scratch import materialize


def rollup_sales_by_geography(mart: Mart) -> DataFrame:
    """Roll up lines, buyers and sales to the levels ``city``, ``country``, ``region`` and ``all``.

    Each customer has one city, so counting per-customer rows gives distinct buyers at any level.
    """
    geo_cols = ["region", "country", "city"]
    buyers_df = (
        mart.priced_lines()
        .groupBy("customer_id")
        .agg(total_amount(), count("*").alias("n"))
    )
    buyers_df = mart.label(buyers_df, CUSTOMER, "city", "country_id")
    buyers_df = mart.attach(
        mart.attach(buyers_df, COUNTRY, "country", "region_id"), REGION, "region"
    )
    level = coalesce(
        *(when(grouping(geo_col) == 0, geo_col) for geo_col in reversed(geo_cols)),
        lit("all"),
    )
    totals_df = buyers_df.rollup(*geo_cols).agg(
        level.alias("level"),
        F.sum("n").alias("line_count"),
        count("*").alias("customer_count"),
        round_amount(F.sum("amount"), CENTS_SCALE).alias("total"),
    )
    return totals_df.select("level", *geo_cols, "line_count", "customer_count", "total")


def pivot_category_sales(mart: Mart) -> DataFrame:
    """Pivot sales per category and year into quarter columns. Each sum is rounded independently."""
    amounts_df = (
        mart.priced_lines(CATEGORY.key)
        .groupBy(CATEGORY.key, quarter_index())
        .agg(total_amount())
    )

    def quarter_total(quarter: int) -> Column:
        amount = when(quarter_label() == f"Q{quarter}", col("amount")).otherwise(0)
        return round_amount(F.sum(amount), CENTS_SCALE).alias(f"q{quarter}_total")

    return (
        mart.attach(amounts_df, CATEGORY, "product_category")
        .groupBy("product_category", quarter_year())
        .agg(
            *map(quarter_total, range(1, 5)),
            round_amount(F.sum("amount"), CENTS_SCALE).alias("year_total"),
        )
    )


def rank_top_products(mart: Mart, top_n: int) -> DataFrame:
    """Return each country's ``top_n`` products, including ties, with their share of its sales."""
    quantities_df = (
        mart.attach(
            mart.attach(mart.order_detail, CUSTOMER, "country_id"), COUNTRY, "country"
        )
        .groupBy("country", "product_id")
        .agg(F.sum("quantity_ordered").alias("quantity_ordered"))
    )
    priced_df = mart.label(quantities_df, PRODUCT, "product_unit_price")
    sales_df = materialize(
        priced_df.select("country", "product_id", line_amount().alias("amount"))
    )
    # Spark applies the rank limit before the shuffle, so no task receives all of a country's rows.
    rank = F.rank().over(Window.partitionBy("country").orderBy(desc("amount")))
    top_products_df = sales_df.withColumn("product_rank", rank).where(
        col("product_rank") <= top_n
    )
    country_totals_df = sales_df.groupBy("country").agg(F.sum("amount").alias("whole"))
    return mart.label(
        top_products_df.join(country_totals_df, "country"), PRODUCT, "product_name"
    ).select(
        "country",
        "product_id",
        "product_name",
        col("amount").cast("double").alias("total"),
        col("product_rank").cast("long"),
        safe_ratio(col("amount"), col("whole")).alias("share"),
    )


def compute_quarterly_growth(mart: Mart) -> DataFrame:
    """Compute quarterly sales per country, with quarter-over-quarter and year-over-year growth.

    Growth is null unless the comparison quarter exists and has a positive total.
    """

    def growth_rate(lag_quarters: int) -> Column:
        country_window = Window.partitionBy("country").orderBy("quarter_index")
        prior_amount = F.max("amount").over(
            country_window.rangeBetween(-lag_quarters, -lag_quarters)
        )
        return safe_ratio(col("amount") - prior_amount, prior_amount)

    return (
        _with_country(mart, aggregate_quarterly_amounts(mart))
        .groupBy("country", "quarter_index")
        .agg(total_amount())
        .select(
            "country",
            quarter_year(),
            quarter_label(),
            col("amount").cast("double").alias("total"),
            growth_rate(1).alias("quarter_growth"),
            growth_rate(4).alias("year_growth"),
        )
    )


def compute_trailing_sales(mart: Mart, window_days: int) -> DataFrame:
    """Compute daily sales per country, with trailing-window sales and exact distinct buyers.

    Each order day counts its customer as active until their next order day, or until it leaves the
    window. A running sum of these entry and exit events gives the buyers without a distinct count.
    """
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    order_days_df = (
        mart.priced_lines()
        .groupBy("customer_id", "order_date")
        .agg(total_amount())
        .withColumn(
            "exit_date", least(next_order_date, date_add("order_date", window_days))
        )
    )
    entry_and_exit = posexplode(array("order_date", "exit_date")).alias(
        "is_exit", "day"
    )
    events_df = _with_country(mart, order_days_df).select(
        "country", "amount", entry_and_exit
    )
    country_window = Window.partitionBy("country").orderBy(unix_date("day"))
    return (
        events_df.groupBy("country", "day")
        .agg(
            F.sum(when(col("is_exit") == 0, col("amount"))).alias("amount"),
            F.sum(1 - 2 * col("is_exit")).alias("net_entries"),
        )
        .select(
            "country",
            col("day").alias("order_date"),
            col("amount").cast("double").alias("day_total"),
            F.sum("amount")
            .over(country_window.rangeBetween(1 - window_days, 0))
            .cast("double")
            .alias(f"total_{window_days}d"),
            F.sum("net_entries")
            .over(country_window)
            .alias(f"customers_{window_days}d"),
        )
        .where(col("day_total").isNotNull())
    )


def _with_country(mart: Mart, totals_df: DataFrame) -> DataFrame:
    return mart.attach(
        mart.label(totals_df, CUSTOMER, "country_id"), COUNTRY, "country"
    )
