"""Customer statements, rankings, scores and cohorts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    lit,
    median,
    when,
)

from martwright.functions.money import (
    CENTS_SCALE,
    WHOLE_UNITS_SCALE,
    round_amount,
    safe_ratio,
    total_amount,
)
from martwright.functions.periods import (
    month_index,
    month_start,
    quarter_label,
    quarter_year,
)
from martwright.mart import Mart
from martwright.operators.gaps import order_days, with_gaps
from martwright.operators.ordering import with_ranks, with_running_totals
from martwright.plans.reports.sales import aggregate_quarterly_amounts
from martwright.schema import CUSTOMER
from martwright.sources.scratch import materialize

# A customer gets the first class whose threshold exceeds the sales share of those ranked above.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}
RFM_SCORES = 5


def compute_running_totals(mart: Mart) -> DataFrame:
    """Number each customer's order lines by date and id, and add the customer's running total."""
    lines_df = mart.attach(mart.priced_lines(), CUSTOMER)
    return with_running_totals(
        lines_df.select("order_id", "customer_id", "order_date", "amount"),
        group_by=["customer_id"],
        order_by=["order_date", "order_id"],
        line_number=lit(1),
        so_far=col("amount"),
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "line_number",
        round_amount("amount", CENTS_SCALE).alias("total"),
        round_amount("so_far", CENTS_SCALE).alias("running_total"),
    )


def compute_rank_changes(mart: Mart) -> DataFrame:
    """Rank customers per quarter and compute the places gained since the previous quarter."""
    totals_df = materialize(
        aggregate_quarterly_amounts(mart).withColumn(
            "amount", F.round("amount", WHOLE_UNITS_SCALE)
        )
    )
    ranked_df = with_ranks(
        totals_df, "customer_rank", ["quarter_index"], -col("amount"), "customer_id"
    )
    previous_quarter_window = (
        Window.partitionBy("customer_id").orderBy("quarter_index").rangeBetween(-1, -1)
    )
    return ranked_df.select(
        quarter_label(),
        quarter_year(),
        "customer_id",
        col("amount").cast("double").alias("total"),
        "customer_rank",
        (
            F.max("customer_rank").over(previous_quarter_window) - col("customer_rank")
        ).alias("places_gained"),
    )


def assign_abc_classes(mart: Mart) -> DataFrame:
    """Rank customers with positive sales, largest first, with cumulative share and ABC class."""
    amounts_df = mart.priced_lines().groupBy("customer_id").agg(total_amount())
    totals_df = materialize(mart.label(amounts_df.where(col("amount") > 0), CUSTOMER))
    grand_total = lit(totals_df.agg(total_amount()).first().amount)
    preceding_total = col("so_far") - col("amount")
    class_cases = (
        when(preceding_total * 100 < grand_total * percentage, abc_class)
        for abc_class, percentage in ABC_PERCENTAGES.items()
    )
    return with_running_totals(
        totals_df,
        [],
        [desc("amount"), "customer_id"],
        place=lit(1),
        so_far=col("amount"),
    ).select(
        "customer_id",
        col("amount").cast("double").alias("total"),
        "place",
        safe_ratio(col("so_far"), grand_total).alias("cumulative_share"),
        coalesce(*class_cases).alias("abc_class"),
    )


def compute_rfm_metrics(mart: Mart, as_of: date) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``order_days`` and exact ``amount`` as of a date."""
    metrics_df = (
        mart.where(col("order_date") <= as_of)
        .priced_lines()
        .groupBy("customer_id", "order_date")
        .agg(total_amount())
        .groupBy("customer_id")
        .agg(
            _days_until(as_of, F.max("order_date")).alias("recency_days"),
            count("*").alias("order_days"),
            total_amount(),
        )
    )
    return mart.label(metrics_df, CUSTOMER)


def compute_rfm_scores(mart: Mart, as_of: date) -> DataFrame:
    """Score customers from 1 to 5 by the share who rank strictly worse. Ties get the same score."""
    metrics_df = materialize(compute_rfm_metrics(mart, as_of))
    buyer_count = max(metrics_df.count(), 1)
    ranked_df = with_ranks(
        metrics_df, "monetary_rank", [], col("amount"), "customer_id"
    )
    # Both day counts are bounded by the date range, so their cardinality is low.
    for rank_col, metric_col, worst_first in (
        ("recency_rank", "recency_days", desc),
        ("frequency_rank", "order_days", asc),
    ):
        rank = (
            F.sum("count").over(Window.orderBy(worst_first(metric_col)))
            - col("count")
            + 1
        )
        rank_lookup_df = (
            metrics_df.groupBy(metric_col)
            .count()
            .select(metric_col, rank.alias(rank_col))
        )
        ranked_df = ranked_df.join(broadcast(rank_lookup_df), metric_col)
    scores = (
        expr(f"{RFM_SCORES} * ({metric}_rank - 1) div {buyer_count} + 1").alias(
            f"{metric}_score"
        )
        for metric in ("recency", "frequency", "monetary")
    )
    total = col("amount").cast("double").alias("total")
    return ranked_df.select("customer_id", "recency_days", "order_days", total, *scores)


def compute_cohort_retention(mart: Mart) -> DataFrame:
    """Compute monthly active customers, retention and sales for each first-order-month cohort."""
    monthly_sales_df = (
        mart.priced_lines().groupBy("customer_id", month_index()).agg(total_amount())
    )
    first_month = F.min("month_index").over(Window.partitionBy("customer_id"))
    # Every member orders in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        mart.label(monthly_sales_df.withColumn("cohort", first_month), CUSTOMER)
        .groupBy("cohort", "month_index")
        .agg(count("*").alias("active_customers"), total_amount())
        .withColumn("cohort_size", cohort_size)
        .select(
            month_start(col("cohort")).alias("cohort_month"),
            (col("month_index") - col("cohort")).cast("long").alias("months_since"),
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            col("amount").cast("double").alias("total"),
        )
    )


def overdue_customers(mart: Mart, as_of: date, min_order_days: int) -> DataFrame:
    """Find regular customers who have been inactive longer than any gap between their orders."""
    order_days_df = order_days(mart.order_detail.where(col("order_date") <= as_of))
    overdue_df = (
        with_gaps(order_days_df)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_days"),
            F.max("order_date").alias("last_order_date"),
            _days_until(as_of, F.max("order_date")).alias("days_silent"),
            F.max("gap").cast("long").alias("longest_gap"),
            median("gap").alias("median_gap"),
        )
        .where(col("order_days") >= min_order_days)
        .where(col("days_silent") > col("longest_gap"))
    )
    return mart.label(overdue_df, CUSTOMER)


def _days_until(end: date, start: Column) -> Column:
    return datediff(lit(end), start).cast("long")
