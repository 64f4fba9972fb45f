"""The eleven standard sales reports.

Reports differ in their grouping keys and in when they round. Both affect the results, so each
docstring specifies them. A report joins only the tables it needs, so an order line with an orphaned
foreign key is excluded only from reports that join on that key. Lines are aggregated per customer
before joining the customer, country or region dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, month, row_number

from martwright.functions.money import (
    CENTS_SCALE,
    WHOLE_UNITS_SCALE,
    round_amount,
    total_amount,
)
from martwright.functions.periods import (
    month_name,
    quarter_index,
    quarter_label,
    quarter_year,
)
from martwright.functions.text import display_name, full_name
from martwright.mart import Mart
from martwright.operators.frames import prefilter_by_ids
from martwright.operators.gaps import longest_gaps, order_days
from martwright.operators.joins import fits_broadcast
from martwright.schema import COUNTRY, CUSTOMER, REGION
from martwright.sources.scratch import materialize

TOP_CUSTOMERS = 5


def aggregate_quarterly_amounts(mart: Mart) -> DataFrame:
    """Sum the unrounded ``amount`` per ``customer_id`` and ``quarter_index``."""
    return (
        mart.priced_lines().groupBy("customer_id", quarter_index()).agg(total_amount())
    )


def format_quarterly_totals(amounts: DataFrame) -> DataFrame:
    """Format :func:`aggregate_quarterly_amounts` by ``quarter`` and ``year``, in whole units."""
    total = round_amount("amount", WHOLE_UNITS_SCALE).alias("total")
    return amounts.select(quarter_label(), quarter_year(), "customer_id", total)


def rank_top_amounts(amounts: DataFrame, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Add ``customer_rank`` by rounded ``total`` and keep the ``top_n`` per quarter, with ties.

    Spark applies the rank limit before the shuffle, so no task receives all of a quarter's rows.
    """
    rank = F.rank().over(Window.partitionBy("quarter_index").orderBy(desc("total")))
    return (
        amounts.withColumn("total", F.round("amount", WHOLE_UNITS_SCALE))
        .withColumn("customer_rank", rank)
        .where(col("customer_rank") <= top_n)
    )


def report_top_customers(amounts: DataFrame, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the result of :func:`rank_top_amounts` in the report's output schema."""
    return rank_top_amounts(amounts, top_n).select(
        quarter_label(),
        quarter_year(),
        "customer_id",
        col("total").cast("double"),
        col("customer_rank").cast("long"),
    )


@dataclass(frozen=True)
class Reports:
    """Builds the standard reports for a mart as lazy DataFrames."""

    mart: Mart
    shared_amounts: DataFrame | None = None

    @classmethod
    def sharing_one_scan(cls, mart: Mart) -> Reports:
        """Create an instance for batch runs, where seven reports share a materialized aggregate."""
        return cls(mart, materialize(aggregate_quarterly_amounts(mart)))

    def customer_order_lines(self, name: str) -> DataFrame:
        """List the order lines of the highest-id customer named ``name``, each rounded to cents."""
        matching_customers = self.mart.customer.where(full_name() == name)
        customer_id = matching_customers.agg(F.max("customer_id")).scalar()
        customer_mart = self.mart.replacing(customer=matching_customers).where(
            col("customer_id") == customer_id
        )
        return customer_mart.attach(
            customer_mart.priced_lines("product_name"), CUSTOMER, _name_column()
        ).select(
            "name",
            "product_name",
            col("order_date").cast("string"),
            col("product_unit_price").cast("double"),
            "quantity_ordered",
            round_amount("amount", CENTS_SCALE).alias("total"),
        )

    def customer_total(self, name: str) -> DataFrame:
        """Return the :meth:`sales_by_customer` rows for all customers named ``name``."""
        matching_customers = self.mart.customer.where(full_name() == name)
        prefiltered_lines = prefilter_by_ids(
            self.mart.order_detail, matching_customers, "customer_id"
        )
        filtered_mart = self.mart.replacing(
            customer=matching_customers, order_detail=prefiltered_lines
        )
        lines = filtered_mart.attach(prefiltered_lines, CUSTOMER, _name_column())
        if not fits_broadcast(self.mart.product):
            # Materialize so that detecting skewed product keys does not rescan the order lines.
            lines = materialize(lines)
        return (
            filtered_mart.replacing(order_detail=lines)
            .priced_lines()
            .groupBy("customer_id", "name")
            .agg(round_amount(F.sum("amount"), CENTS_SCALE).alias("total"))
            .drop("customer_id")
        )

    def sales_by_customer(self) -> DataFrame:
        """Sum sales per customer id, then round to cents. Same-name customers are not merged."""
        return (
            self.mart.label(self._customer_amounts(), CUSTOMER, _name_column())
            .select("name", round_amount("amount", CENTS_SCALE).alias("total"))
            .orderBy(desc("total"), "name")
        )

    def sales_by_region(self) -> DataFrame:
        """Sum sales per region id, then round to cents."""
        return (
            self.mart.attach(self._country_amounts(), REGION, "region")
            .groupBy("region_id", "region")
            .agg(round_amount(F.sum("amount"), CENTS_SCALE).alias("total"))
            .drop("region_id")
            .orderBy(desc("total"), "region")
        )

    def sales_by_country(self) -> DataFrame:
        """Sum sales per country name, then round to whole units."""
        return (
            self._country_amounts()
            .groupBy("country")
            .agg(round_amount(F.sum("amount"), WHOLE_UNITS_SCALE).alias("total"))
            .orderBy(desc("total"), "country")
        )

    def country_rank_in_region(self) -> DataFrame:
        """Rank countries within each region by *rounded* sales; ties share a rank."""
        ranked = self._ranked_countries(
            F.round("amount", WHOLE_UNITS_SCALE), "total_rank"
        )
        return ranked.orderBy("region", "total_rank", "country")

    def top_country_per_region(self) -> DataFrame:
        """Return each region's top country by *unrounded* sales, including exact ties."""
        ranked = self._ranked_countries(col("amount"), "country_regional_rank")
        return ranked.where(col("country_regional_rank") == 1).orderBy(
            "region", "country"
        )

    def customer_quarterly_sales(self) -> DataFrame:
        """Sum sales per quarter and customer id, then round to whole units."""
        return format_quarterly_totals(self._quarter_amounts()).orderBy(
            "year", "quarter", "customer_id"
        )

    def top_customers_per_quarter(self, top_n: int = TOP_CUSTOMERS) -> DataFrame:
        """Return each quarter's ``top_n`` customers by rounded sales; ties can add extra rows."""
        top_customers = report_top_customers(self._quarter_amounts(), top_n)
        return top_customers.orderBy("year", "quarter", "customer_rank", "customer_id")

    def monthly_sales_rank(self) -> DataFrame:
        """Rank calendar months by sales across all years, rounding *each line* to whole units."""
        monthly_totals = (
            self.mart.priced_lines()
            .groupBy(month("order_date").alias("month_no"))
            .agg(F.sum(F.round("amount", WHOLE_UNITS_SCALE)).alias("amount"))
        )
        month_rank_window = Window.orderBy(desc("amount"), "month_no")
        return monthly_totals.select(
            month_name("month_no").alias("month"),
            col("amount").cast("double").alias("total"),
            row_number().over(month_rank_window).cast("long").alias("total_rank"),
        ).orderBy("total_rank")

    def longest_order_gap(self) -> DataFrame:
        """Return each customer's longest gap between orders, with its start and end dates."""
        gaps = longest_gaps(order_days(self.mart.order_detail))
        customer_gaps = self.mart.label(
            gaps, CUSTOMER, "first_name", "last_name", "country_id"
        )
        return (
            self.mart.attach(customer_gaps, COUNTRY, "country")
            .select(
                "customer_id",
                "first_name",
                "last_name",
                "country",
                col("order_date").cast("string"),
                col("previous_order_date").cast("string"),
                col("max_days_without_order").cast("double"),
            )
            .orderBy(desc("max_days_without_order"), desc("customer_id"))
        )

    def all(self, customer_name: str) -> dict[str, DataFrame]:
        """Return all eleven reports keyed by name; the first two filter on ``customer_name``."""
        return {
            "customer_order_lines": self.customer_order_lines(customer_name),
            "customer_total": self.customer_total(customer_name),
            "sales_by_customer": self.sales_by_customer(),
            "sales_by_region": self.sales_by_region(),
            "sales_by_country": self.sales_by_country(),
            "country_rank_in_region": self.country_rank_in_region(),
            "top_country_per_region": self.top_country_per_region(),
            "customer_quarterly_sales": self.customer_quarterly_sales(),
            "top_customers_per_quarter": self.top_customers_per_quarter(),
            "monthly_sales_rank": self.monthly_sales_rank(),
            "longest_order_gap": self.longest_order_gap(),
        }

    def _quarter_amounts(self) -> DataFrame:
        return (
            aggregate_quarterly_amounts(self.mart)
            if self.shared_amounts is None
            else self.shared_amounts
        )

    def _customer_amounts(self) -> DataFrame:
        sales = (
            self.mart.priced_lines()
            if self.shared_amounts is None
            else self.shared_amounts
        )
        return sales.groupBy("customer_id").agg(total_amount())

    def _country_amounts(self) -> DataFrame:
        """Return each customer's total amount, enriched with ``country`` and ``region_id``."""
        customer_amounts = self.mart.label(
            self._customer_amounts(), CUSTOMER, "country_id"
        )
        return self.mart.attach(customer_amounts, COUNTRY, "country", "region_id")

    def _ranked_countries(self, measure: Column, rank_name: str) -> DataFrame:
        rank = F.rank().over(Window.partitionBy("region").orderBy(measure.desc()))
        return (
            self.mart.attach(self._country_amounts(), REGION, "region")
            .groupBy("region", "country")
            .agg(total_amount())
            .select(
                "region",
                "country",
                round_amount("amount", WHOLE_UNITS_SCALE).alias("country_total"),
                rank.cast("long").alias(rank_name),
            )
        )


def _name_column() -> Column:
    return display_name().alias("name")
