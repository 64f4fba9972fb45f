"""Build a small, referentially consistent sample of the mart for testing reports."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64, zeroifnull

from martwright.concurrency import run_concurrently
from martwright.mart import Mart
from martwright.operators.joins import join_lookup
from martwright.operators.ordering import with_row_numbers
from martwright.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    Table,
)
from martwright.sources.scratch import materialize
from martwright.sources.store import TableFiles, TableStore


def sample_customers(customers: DataFrame, fraction: Fraction, seed: int) -> DataFrame:
    """Return a sample of customers, stratified by country, with their sampling ``weight``.

    Each country contributes exactly ``fraction`` of its customers, rounded up. Customers are ranked
    by a seeded hash of their id, so the sample does not depend on row order or partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {fraction}")
    quota = expr(f"(count * {fraction.numerator} - 1) div {fraction.denominator} + 1")
    quotas = customers.groupBy("country_id").count().withColumn("quota", quota)
    id_hash = xxhash64(lit(seed).cast("long"), "customer_id")
    ranked_customers = with_row_numbers(
        customers, "draw", ["country_id"], [id_hash, "customer_id"]
    )
    return (
        join_lookup(ranked_customers, quotas, "country_id")
        .where(col("draw") <= col("quota"))
        .select(*customers.columns, (col("count") / col("quota")).alias("weight"))
    )


def write_sample(
    store: TableStore, mart: Mart, fraction: Fraction, seed: int
) -> DataFrame:
    """Write a mart of sampled customers, all their order lines and all referenced dimension rows.

    Returns the sampled customers with their ``weight`` and ``line_count``.
    """

    def stage_with_ancestors(
        rows: DataFrame, table: Table, *ancestors: Table
    ) -> list[TableFiles]:
        """Stage ``rows``, then each ancestor's rows that the previously staged table references."""
        staged = [store.stage(table.name, rows.select(table.columns))]
        for parent in ancestors:
            referenced_keys = store.read(staged[-1]).select(parent.key).distinct()
            staged.append(
                store.stage(parent.name, mart[parent].join(referenced_keys, parent.key))
            )
        return staged

    sampled_customers = materialize(sample_customers(mart.customer, fraction, seed))
    lines = join_lookup(
        mart.order_detail, sampled_customers.select("customer_id"), "customer_id"
    )
    customer_files, order_files = run_concurrently(
        store.spark,
        lambda: stage_with_ancestors(sampled_customers, CUSTOMER, COUNTRY, REGION),
        lambda: stage_with_ancestors(lines, ORDER_DETAIL, PRODUCT, CATEGORY),
    )
    store.commit(*customer_files, *order_files)
    line_counts = store.read(ORDER_DETAIL.name).groupBy("customer_id").count()
    return sampled_customers.join(line_counts, "customer_id", "left").select(
        "customer_id", "country_id", "weight", zeroifnull("count").alias("line_count")
    )
