"""Entry points for the analytics queries, run against the mart in a dataset directory."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.analytics import customers, markets, products
from martwright.sources.dataset import read_mart

DEFAULT_AS_OF = date(2024, 12, 31)


def sales_rollup_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and buyers by city, with country and region subtotals and a grand total."""
    return markets.rollup_sales_by_geography(read_mart(spark, data_dir))


def category_quarter_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per category and year, with one column per quarter."""
    return markets.pivot_category_sales(read_mart(spark, data_dir))


def top_products_per_country(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Find each country's best-selling products and their share of its sales."""
    return markets.rank_top_products(read_mart(spark, data_dir), places)


def country_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's quarter-over-quarter and year-over-year sales growth."""
    return markets.compute_quarterly_growth(read_mart(spark, data_dir))


def country_trailing_sales(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Aggregate daily sales per country, with sales and distinct buyers over a trailing window."""
    return markets.compute_trailing_sales(read_mart(spark, data_dir), days)


def customer_running_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all customers' order lines in date order, with a running total per customer."""
    return customers.compute_running_totals(read_mart(spark, data_dir))


def customer_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers per quarter, with the rank change from the previous quarter."""
    return customers.compute_rank_changes(read_mart(spark, data_dir))


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as A, B or C by their cumulative share of sales."""
    return customers.assign_abc_classes(read_mart(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_mart(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first order."""
    return customers.compute_cohort_retention(read_mart(spark, data_dir))


def overdue_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    min_order_days: int = 5,
) -> DataFrame:
    """Find regular customers who have been inactive longer than any gap between their orders."""
    return customers.overdue_customers(
        read_mart(spark, data_dir), as_of, min_order_days
    )


def products_bought_together(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    min_share: Fraction = Fraction(1, 10000),
) -> DataFrame:
    """Find product pairs that customers frequently buy on the same day, with their lift."""
    return products.find_frequent_pairs(
        read_mart(spark, data_dir).order_detail, min_baskets, min_share
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find bundle candidates: three or more products frequently bought on the same day."""
    return products.find_frequent_itemsets(
        read_mart(spark, data_dir).order_detail, min_baskets, min_share
    )


def widest_reach_assortment(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Greedily select the products that together cover the most customers."""
    return products.select_max_coverage_products(read_mart(spark, data_dir), size)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns per product, which the net sales reports do not break out."""
    return products.compute_return_rates(read_mart(spark, data_dir))
