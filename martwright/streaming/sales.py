"""Sales aggregates maintained incrementally from the order feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from martwright.concurrency import run_concurrently
from martwright.functions.lines import is_complete_line
from martwright.functions.money import CENTS_SCALE, round_amount, total_amount
from martwright.mart import Mart
from martwright.operators.frames import union_all
from martwright.plans.maintenance.feed import find_existing_lines
from martwright.plans.reports.sales import (
    report_top_customers,
    rank_top_amounts,
    aggregate_quarterly_amounts,
)
from martwright.schema import COUNTRY, CUSTOMER, ORDER_DETAIL, REGION
from martwright.sources.scratch import materialize
from martwright.sources.store import TableFiles, TableStore
from martwright.streaming.inputs import deduplicate_stream
from martwright.streaming.job import StreamJob


class _SalesJob(StreamJob):
    """Base class for jobs that deduplicate complete feed lines and price them using a mart."""

    def __init__(self, store: TableStore, mart: Mart) -> None:
        super().__init__(store)
        self.mart = mart

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.where(is_complete_line()).select(ORDER_DETAIL.columns)
        )


class DailyRegionSales(_SalesJob):
    """Aggregate line counts and sales by order date and region.

    The table stores exact sums, which are rounded on read.
    """

    name = "daily_region_sales"

    def fold(self, batch: DataFrame) -> list[TableFiles]:
        mart = self.mart.replacing(order_detail=materialize(batch, self.spark))
        lines = mart.attach(mart.priced_lines(), CUSTOMER, "country_id")
        lines = mart.attach(mart.attach(lines, COUNTRY, "region_id"), REGION)
        group_columns = ("order_date", "region_id")
        totals = (
            self._with_stored(
                self.name,
                lines.select(*group_columns, lit(1).alias("line_count"), "amount"),
            )
            .groupBy(*group_columns)
            .agg(F.sum("line_count").alias("line_count"), total_amount())
        )
        return [self.store.stage(self.name, totals)]

    def result(self) -> DataFrame:
        daily_sales = self.mart.label(self.store.read(self.name), REGION, "region")
        total = round_amount("amount", CENTS_SCALE).alias("total")
        return daily_sales.select(
            "order_date", "region_id", "region", "line_count", total
        )


class TopCustomers(_SalesJob):
    """Rank the top customers per quarter over the mart's lines plus feed lines not in the mart.

    Exact totals are stored for all customers, range-partitioned by quarter and customer. A batch
    updates its own customers and ranks them against the current top customers. A full quarter is
    rescanned only when a return lowers a top customer's total. The first batch loads the mart's
    lines, so always resume the job with the same mart snapshot.
    """

    name = "top_customers_per_quarter"
    AMOUNTS = "customer_quarter_amounts"
    LEADERS = "leading_quarter_amounts"
    # The slot key is the quarter index followed by this many bits of the customer id's hash.
    SLOT_BITS = 40
    KEY = ("slot", "customer_id", "quarter_index")

    def fold(self, batch: DataFrame) -> list[TableFiles]:
        batch_lines = materialize(batch, self.spark)
        existing_ids = find_existing_lines(self.mart.order_detail, batch_lines).select(
            "order_id"
        )
        lines = batch_lines.join(existing_ids, "order_id", "left_anti")
        if self.AMOUNTS not in self.store:
            lines = lines.unionByName(self.mart.order_detail)
        num_slots = 1 << self.SLOT_BITS
        slot = col("quarter_index") * num_slots + pmod(
            xxhash64("customer_id"), lit(num_slots)
        )
        deltas = aggregate_quarterly_amounts(self.mart.replacing(order_detail=lines))
        deltas = materialize(deltas.select(slot.alias("slot"), "*"))
        keys = deltas.select(*self.KEY)
        updated_totals = materialize(
            self._with_stored(self.AMOUNTS, deltas, keys)
            .groupBy(*self.KEY)
            .agg(total_amount())
        )
        staged_totals = self.store.stage_merge(self.AMOUNTS, updated_totals, keys)
        top_totals = materialize(
            rank_top_amounts(self._contenders(deltas, updated_totals, staged_totals))
        )
        staged_rankings = run_concurrently(
            self.spark,
            partial(
                self.store.stage,
                self.LEADERS,
                top_totals.select(updated_totals.columns),
            ),
            partial(self.store.stage, self.name, report_top_customers(top_totals)),
        )
        return [staged_totals, *staged_rankings]

    def _contenders(
        self, deltas: DataFrame, updated_totals: DataFrame, staged_totals: TableFiles
    ) -> DataFrame:
        """Return the candidate totals for the top ranks after this batch.

        Collecting quarters to the driver is safe because the calendar bounds their number.
        """
        if self.LEADERS not in self.store:
            return self.store.read(staged_totals)
        top_totals = self.store.read(self.LEADERS)
        join_keys = list(self.KEY)
        decreased = top_totals.join(
            deltas.where(col("amount") < 0), join_keys, "left_semi"
        )
        stale_quarters = [
            quarter
            for (quarter,) in decreased.select("quarter_index").distinct().collect()
        ]
        candidates = top_totals.join(
            updated_totals, join_keys, "left_anti"
        ).unionByName(updated_totals)
        slot_ranges = (
            (q << self.SLOT_BITS, ((q + 1) << self.SLOT_BITS) - 1)
            for q in stale_quarters
        )
        rescanned = (
            self.store.read_between(staged_totals, "slot", *bounds)
            for bounds in slot_ranges
        )
        return union_all(
            [candidates.where(~col("quarter_index").isin(stale_quarters)), *rescanned]
        )
