"""Reconciliation of grand totals across the sales reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from martwright.functions.money import total_amount
from martwright.mart import Mart
from martwright.operators.frames import union_all
from martwright.plans.reports.sales import Reports
from martwright.schema import COUNTRY, CUSTOMER, REGION


def reconcile_totals(mart: Mart) -> DataFrame:
    """Reconcile the grand total of each report covering all sales against the exact total.

    ``reported_total`` equals the ``exact_total`` of all priced lines, minus the amount ``omitted``
    due to orphan keys in the report's joins, plus the report's own ``rounding`` error.
    """
    reports = Reports.sharing_one_scan(mart)
    priced = reports.shared_amounts
    with_customer = mart.label(priced, CUSTOMER, "country_id")
    with_country = mart.attach(with_customer, COUNTRY, "region_id")
    coverage = {
        "customer_quarterly_sales": (reports.customer_quarterly_sales(), priced),
        "monthly_sales_rank": (reports.monthly_sales_rank(), priced),
        "sales_by_customer": (reports.sales_by_customer(), with_customer),
        "sales_by_country": (reports.sales_by_country(), with_country),
        "sales_by_region": (
            reports.sales_by_region(),
            mart.attach(with_country, REGION),
        ),
    }
    # Aggregating each report separately lets Spark optimize away its ranking and sorting.
    totals = union_all(
        df.agg(lit(name).alias("report"), lit(metric).alias("figure"), total_amount())
        for name, (report, covered) in coverage.items()
        for metric, df in (
            ("exact", priced),
            ("covered", covered),
            (
                "reported",
                report.withColumn("amount", col("total").cast("decimal(38,4)")),
            ),
        )
    )
    exact, covered, reported = (
        zeroifnull(F.sum(when(col("figure") == metric, col("amount"))))
        for metric in ("exact", "covered", "reported")
    )
    return totals.groupBy("report").agg(
        exact.cast("double").alias("exact_total"),
        (exact - covered).cast("double").alias("omitted"),
        (reported - covered).cast("double").alias("rounding"),
        reported.cast("double").alias("reported_total"),
    )
