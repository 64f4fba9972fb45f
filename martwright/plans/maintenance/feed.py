"""Insert a batch from the order feed, enforcing the mart's constraints."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from martwright.concurrency import run_concurrently
from martwright.functions.lines import is_complete_line
from martwright.mart import Mart
from martwright.operators.frames import estimate_sort_partitions, filter_to_value_range
from martwright.operators.joins import fits_broadcast, join_lookup
from martwright.plans.maintenance.changes import INSERTED
from martwright.schema import ORDER_DETAIL
from martwright.sources.dataset import read_mart_snapshot
from martwright.sources.scratch import keeps_only_result, materialize
from martwright.sources.store import TableStore

FEED_QUARANTINE = "feed_quarantine"


def find_existing_lines(stored_lines: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored lines whose ``order_id`` is in ``batch``, which has one row per id.

    If the batch is small enough to broadcast, the large table is scanned within the batch's id
    range without a shuffle. A larger batch's range may cover the whole table, so both sides are
    repartitioned for the join, with a partition count based on their row counts.
    """
    candidates, batch_ids = filter_to_value_range(
        stored_lines, batch, "order_id"
    ), batch.select("order_id")
    if not fits_broadcast(batch_ids):
        num_partitions = estimate_sort_partitions(candidates, batch_ids)
        candidates, batch_ids = (
            df.repartition(num_partitions, "order_id") for df in (candidates, batch_ids)
        )
    return candidates.join(batch_ids, "order_id", "left_semi")


def validate_feed(feed: DataFrame, mart: Mart) -> DataFrame:
    """Return each distinct feed line with its number of ``deliveries`` and its ``outcome``.

    The outcome is the first validation rule that the line fails, or ``inserted`` if it is valid.
    """
    lines = materialize(feed.groupBy(*feed.columns).agg(count("*").alias("deliveries")))
    existing_ids = find_existing_lines(mart.order_detail, lines).select("order_id")
    flagged_lines = lines.join(
        existing_ids.withColumn("is_stored", lit(True)), "order_id", "left"
    )
    for table in ORDER_DETAIL.parents:
        parent_ids = mart[table].select(table.key, lit(True).alias(f"has_{table.name}"))
        flagged_lines = join_lookup(
            flagged_lines, parent_ids, table.key, "left", probe=lines
        )
    outcome = (
        when(col("is_stored"), "already_stored")
        .when(~is_complete_line(), "null_value")
        .when(col("has_customer").isNull(), "unknown_customer")
        .when(col("has_product").isNull(), "unknown_product")
        .otherwise(INSERTED)
    )
    return flagged_lines.select(*lines.columns, outcome.alias("outcome"))


@keeps_only_result
def load_feed(store: TableStore, feed: DataFrame) -> DataFrame:
    """Append the feed's valid lines to a stored mart and quarantine the rest.

    Returns the result of :func:`validate_feed`. Reloading the same batch inserts nothing.
    """
    validated = materialize(validate_feed(feed, read_mart_snapshot(store)))
    is_valid = col("outcome") == INSERTED
    valid_lines = validated.where(is_valid)
    rejected_lines = validated.where(~is_valid)
    staged = run_concurrently(
        store.spark,
        partial(store.stage_append, ORDER_DETAIL.name, valid_lines),
        partial(
            store.stage_merge,
            FEED_QUARANTINE,
            rejected_lines,
            validated.select("order_id"),
        ),
    )
    store.commit(*staged)
    return validated
