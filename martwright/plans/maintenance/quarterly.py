"""Store a quarterly sales report and refresh only the partitions affected by corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.concurrency import run_concurrently
from martwright.functions.periods import (
    month_start,
    quarter_index,
    quarter_label,
    quarter_year,
)
from martwright.mart import Mart
from martwright.operators.joins import join_lookup
from martwright.plans.maintenance.corrections import (
    merge_corrections,
    get_upserted_lines,
    get_latest_corrections,
)
from martwright.plans.maintenance.feed import find_existing_lines
from martwright.plans.reports.sales import (
    aggregate_quarterly_amounts,
    format_quarterly_totals,
)
from martwright.sources.scratch import keeps_only_result, materialize
from martwright.sources.store import TableStore

QUARTERLY_SALES = "customer_quarterly_sales"
APPLIED_CORRECTIONS = "quarterly_sales_corrections"
QUARTER_KEY = ["year", "quarter"]


def store_quarterly_sales(store: TableStore, mart: Mart) -> None:
    """Write the full report, partitioned by year and quarter, and clear the applied corrections."""
    staged = [
        store.stage(
            QUARTERLY_SALES,
            format_quarterly_totals(aggregate_quarterly_amounts(mart)),
            QUARTER_KEY,
        )
    ]
    if APPLIED_CORRECTIONS in store:
        staged.append(store.tables[APPLIED_CORRECTIONS].only([]))
    store.commit(*staged)


def refresh_quarterly_sales(
    store: TableStore, mart: Mart, corrections: DataFrame
) -> DataFrame:
    """Recompute the quarters that contain a corrected line, before or after its correction.

    ``mart`` must be the mart the report was originally built from. Each line's latest correction is
    committed with the report, so corrections can arrive in any batches and in any order. Files for
    other quarters are not rewritten. Returns the stored report with a ``refreshed`` flag.
    """
    refreshed_quarters = _refresh_affected_quarters(
        store, mart, corrections
    ).withColumn("refreshed", lit(True))
    report = store.read(QUARTERLY_SALES)
    return join_lookup(report, refreshed_quarters, QUARTER_KEY, "left").select(
        *report.columns, col("refreshed").isNotNull().alias("refreshed")
    )


@keeps_only_result
def _refresh_affected_quarters(
    store: TableStore, mart: Mart, corrections: DataFrame
) -> DataFrame:
    """Rewrite the quarters affected by ``corrections`` and return their keys."""
    latest_corrections = materialize(get_latest_corrections(corrections))
    previous_lines = find_existing_lines(mart.order_detail, latest_corrections)
    if APPLIED_CORRECTIONS in store:
        previous_corrections = materialize(
            store.read_keys(APPLIED_CORRECTIONS, latest_corrections.select("order_id"))
        )
        previous_lines = previous_lines.unionByName(
            get_upserted_lines(previous_corrections)
        )
        latest_corrections = materialize(
            get_latest_corrections(latest_corrections.unionByName(previous_corrections))
        )
    affected_quarters = (
        previous_lines.unionByName(get_upserted_lines(latest_corrections))
        .select(quarter_index())
        .distinct()
    )
    affected_quarters, correction_files = run_concurrently(
        store.spark,
        partial(materialize, affected_quarters),
        partial(
            store.stage_merge,
            APPLIED_CORRECTIONS,
            latest_corrections,
            latest_corrections.select("order_id"),
        ),
    )
    lines = _filter_to_quarters(
        merge_corrections(mart.order_detail, store.read(correction_files)),
        affected_quarters,
    )
    totals = format_quarterly_totals(
        aggregate_quarterly_amounts(mart.replacing(order_detail=lines))
    )
    quarter_keys = affected_quarters.select(quarter_year(), quarter_label())
    store.commit(
        store.stage_merge(QUARTERLY_SALES, totals, quarter_keys), correction_files
    )
    return quarter_keys


def _filter_to_quarters(lines: DataFrame, quarters: DataFrame) -> DataFrame:
    """Return the lines whose order date falls in one of ``quarters``.

    The number of calendar quarters is bounded, so they are safe to collect to the driver. The date
    range predicate lets the scan skip row groups.
    """
    quarter_indexes = [row.quarter_index for row in quarters.collect()]
    start_date = month_start(lit(3 * min(quarter_indexes, default=0)))
    end_date = month_start(lit(3 * max(quarter_indexes, default=0) + 3))
    order_date = col("order_date")
    return lines.where(
        (order_date >= start_date)
        & (order_date < end_date)
        & quarter_index().isin(quarter_indexes)
    )
