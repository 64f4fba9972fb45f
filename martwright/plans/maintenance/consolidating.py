"""Deduplicate customers who are registered more than once at the same address."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count

from martwright.concurrency import run_concurrently
from martwright.operators.components import connected_components
from martwright.operators.edit_distance import similar_texts
from martwright.operators.joins import join_lookup
from martwright.plans.identity.duplicates import CITY_KEY, get_customers_with_city
from martwright.schema import CUSTOMER, ORDER_DETAIL
from martwright.sources.dataset import read_mart_snapshot
from martwright.sources.scratch import keeps_only_result, materialize
from martwright.sources.store import TableStore

_ADDRESS_KEY = [*CITY_KEY, "address"]


@keeps_only_result
def consolidate_customers(store: TableStore) -> DataFrame:
    """Keep the highest id in each group of duplicates and reassign the others' order lines to it.

    Both tables are updated in one commit, and only files containing a changed row are rewritten.
    Returns each original customer with its surviving id and order line counts before and after.
    """
    before = read_mart_snapshot(store)
    id_mapping = materialize(_resolve_survivor_ids(before.customer))
    reassigned_lines = materialize(
        join_lookup(before.order_detail, id_mapping, "customer_id")
        .withColumn("customer_id", col("kept_customer_id"))
        .select(ORDER_DETAIL.columns)
    )
    duplicate_ids = id_mapping.select("customer_id")
    staged = run_concurrently(
        store.spark,
        partial(
            store.stage_merge, CUSTOMER.name, before.customer.limit(0), duplicate_ids
        ),
        partial(
            store.stage_merge,
            ORDER_DETAIL.name,
            reassigned_lines,
            reassigned_lines.select("order_id"),
        ),
    )
    store.commit(*staged)

    report = before.customer.select("customer_id").join(
        id_mapping, "customer_id", "left"
    )
    for count_col, mart in (
        ("lines_before", before),
        ("lines_after", read_mart_snapshot(store)),
    ):
        counts = mart.order_detail.groupBy("customer_id").agg(
            count("*").alias(count_col)
        )
        report = report.join(counts, "customer_id", "left").fillna(0, [count_col])
    return report.withColumn(
        "kept_customer_id", coalesce("kept_customer_id", "customer_id")
    )


def _resolve_survivor_ids(customers: DataFrame) -> DataFrame:
    """Map each non-surviving duplicate to the highest customer id in its connected component.

    Duplicates share a city and address and have names within an edit distance of two. Each customer
    links to just one representative with the same name, which avoids a quadratic number of pairs
    when many customers share a name and address.
    """
    with_address = get_customers_with_city(customers).where(col("address") != "")
    match_key = [*_ADDRESS_KEY, "name"]
    representatives = materialize(
        with_address.groupBy(*match_key).agg(F.max("customer_id").alias("bearer"))
    )
    similar_pairs = similar_texts(representatives, _ADDRESS_KEY, "name").join(
        representatives, match_key
    )
    similar_pairs = similar_pairs.join(
        representatives.toDF(*_ADDRESS_KEY, "other_name", "customer_id"),
        [*_ADDRESS_KEY, "other_name"],
    )

    # Bitwise NOT reverses the id order, so each component's root is its highest id.
    edge_cols = [
        bitwise_not(id_col).alias(id_col) for id_col in ("customer_id", "bearer")
    ]
    edges = (
        join_lookup(with_address, representatives, match_key)
        .select(edge_cols)
        .union(similar_pairs.select(edge_cols))
    )
    return connected_components(edges).select(
        bitwise_not("node").alias("customer_id"),
        bitwise_not("root").alias("kept_customer_id"),
    )
