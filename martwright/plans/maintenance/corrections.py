"""Apply upserts and deletes to stored order lines, using the latest correction for each line."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct, when

from martwright.concurrency import run_concurrently
from martwright.functions.lines import is_complete_line
from martwright.plans.maintenance.changes import INSERTED, UNCHANGED, UPDATED
from martwright.schema import ORDER_DETAIL
from martwright.sources.scratch import keeps_only_result, materialize
from martwright.sources.store import TableFiles, TableStore

UPSERT = "upsert"
DELETE = "delete"
CORRECTION_QUARANTINE = "correction_quarantine"
# If a line has several corrections, the one with the highest values in these columns is applied.
PRECEDENCE_COLUMNS = ("corrected_at", "correction_id")


def is_valid_correction() -> Column:
    """Return true for deletes with an ``order_id`` and upserts with a complete order line."""
    change_kind = col("change_kind")
    has_order_id = col("order_id").isNotNull()
    return (change_kind.eqNullSafe(DELETE) & has_order_id) | (
        change_kind.eqNullSafe(UPSERT) & is_complete_line()
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each ``order_id``.

    Spark keeps only each task's top row per key before the shuffle, so a line with many
    corrections does not cause skew.
    """
    latest_first = Window.partitionBy("order_id").orderBy(
        *map(desc, PRECEDENCE_COLUMNS)
    )
    return (
        corrections.where(is_valid_correction())
        .withColumn("place", row_number().over(latest_first))
        .where(col("place") == 1)
        .drop("place")
    )


def get_upserted_lines(winners: DataFrame) -> DataFrame:
    """Return the upserts in ``winners`` as order lines."""
    return winners.where(col("change_kind") == UPSERT).select(ORDER_DETAIL.columns)


def merge_corrections(lines: DataFrame, winners: DataFrame) -> DataFrame:
    """Return ``lines`` with the corrections in ``winners`` applied."""
    unaffected_lines = lines.join(winners.select("order_id"), "order_id", "left_anti")
    return unaffected_lines.unionByName(get_upserted_lines(winners))


def stage_corrected_lines(store: TableStore, winners: DataFrame) -> TableFiles:
    """Stage the corrected order lines, rewriting only the files that contain an affected line."""
    return store.stage_merge(
        ORDER_DETAIL.name, get_upserted_lines(winners), winners.select("order_id")
    )


def stage_unusable(store: TableStore, corrections: DataFrame) -> TableFiles:
    """Stage invalid corrections for quarantine, deduplicating repeated deliveries."""
    invalid_corrections = corrections.where(~is_valid_correction()).distinct()
    return store.stage_merge(
        CORRECTION_QUARANTINE,
        invalid_corrections,
        invalid_corrections.select("correction_id"),
    )


@keeps_only_result
def apply_corrections(store: TableStore, corrections: DataFrame) -> DataFrame:
    """Merge corrections into a stored order line table, and return each upsert's ``change``."""
    latest_corrections = materialize(get_latest_corrections(corrections))
    values = struct(*ORDER_DETAIL.values)
    existing_lines = store.read_keys(
        ORDER_DETAIL.name, latest_corrections.select("order_id")
    )
    change_type = (
        when(col("before").isNull(), INSERTED)
        .when(col("before") != values, UPDATED)
        .otherwise(UNCHANGED)
    )
    changes = (
        get_upserted_lines(latest_corrections)
        .join(
            existing_lines.select("order_id", values.alias("before")),
            "order_id",
            "left",
        )
        .select("order_id", change_type.alias("change"))
    )
    changes, *staged = run_concurrently(
        store.spark,
        partial(materialize, changes),
        partial(stage_corrected_lines, store, latest_corrections),
        partial(stage_unusable, store, corrections),
    )
    store.commit(*staged)
    return changes
