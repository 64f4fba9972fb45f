"""Entry points for running the standard reports on the mart in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import union_all
from martwright.plans.reports.adhoc import REGION_SALES_BY_CATEGORY, run_sql
from martwright.plans.reports.publishing import (
    compute_control_totals,
    publish,
    summarize_published,
)
from martwright.plans.reports.sales import Reports
from martwright.plans.reports.statements import REPORT_NAMES, build_report_sql
from martwright.sources.dataset import read_mart

DEFAULT_CUSTOMER = "Zorvane O'Quillomar"
DEFAULT_REGION = "North Velmora"


def customer_order_lines(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_CUSTOMER
) -> DataFrame:
    """List every order line for the named customer, with its price and total."""
    return Reports(read_mart(spark, data_dir)).customer_order_lines(name)


def customer_total(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_CUSTOMER
) -> DataFrame:
    """Return total sales for each customer with the given name."""
    return Reports(read_mart(spark, data_dir)).customer_total(name)


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer, in descending order."""
    return Reports(read_mart(spark, data_dir)).sales_by_customer()


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per region, in descending order."""
    return Reports(read_mart(spark, data_dir)).sales_by_region()


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per country name, rounded to whole units, in descending order."""
    return Reports(read_mart(spark, data_dir)).sales_by_country()


def country_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries within each region by rounded sales."""
    return Reports(read_mart(spark, data_dir)).country_rank_in_region()


def top_country_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country with the highest unrounded sales in each region."""
    return Reports(read_mart(spark, data_dir)).top_country_per_region()


def customer_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per quarter and customer, rounded to whole units."""
    return Reports(read_mart(spark, data_dir)).customer_quarterly_sales()


def top_customers_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five customers by sales in each quarter, including ties."""
    return Reports(read_mart(spark, data_dir)).top_customers_per_quarter()


def monthly_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twelve calendar months by total sales across all years."""
    return Reports(read_mart(spark, data_dir)).monthly_sales_rank()


def longest_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's longest gap between orders."""
    return Reports(read_mart(spark, data_dir)).longest_order_gap()


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = DEFAULT_CUSTOMER,
) -> DataFrame:
    """Publish all eleven reports as CSV, and return control totals read back from the files."""
    return summarize_published(publish(spark, data_dir, output, name))


def adhoc_sql(
    spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION
) -> DataFrame:
    """Return total sales per category for one region, using parameterized SQL."""
    return run_sql(
        read_mart(spark, data_dir), REGION_SALES_BY_CATEGORY, {"region": region}
    )


def editable_report_sql(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_CUSTOMER,
    condition: str = "quantity_ordered > 0",
) -> DataFrame:
    """Return control totals for each report's SQL, with and without an order line filter."""
    mart = read_mart(spark, data_dir)
    control_totals = []
    for report in REPORT_NAMES:
        original_sql = build_report_sql(report)
        filtered_sql = original_sql.replace(
            "FROM order_detail", f"FROM order_detail WHERE {condition}"
        )
        for variant, statement in (
            ("original", original_sql),
            ("edited", filtered_sql),
        ):
            report_df = run_sql(mart, statement, {"name": name})
            control_totals.append(
                compute_control_totals(report_df, report=report, edition=variant)
            )
    return union_all(control_totals)
