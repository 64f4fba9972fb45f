"""Maintenance jobs for the mart in a dataset folder.

The source dataset is never modified. Each job works on a copy in the table store at ``output``,
which defaults to a new store in scratch space, and can be rerun on the same ``output``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.plans.maintenance import incremental, quarterly
from martwright.plans.maintenance.changes import INSERTED, label_changes
from martwright.plans.maintenance.consolidating import consolidate_customers
from martwright.plans.maintenance.corrections import apply_corrections
from martwright.plans.maintenance.denormalizing import denormalize
from martwright.plans.maintenance.feed import load_feed
from martwright.plans.maintenance.renumbering import renumber_keys
from martwright.plans.maintenance.restoring import restore_lost_rows
from martwright.plans.maintenance.sampling import write_sample
from martwright.schema import CUSTOMER, ORDER_DETAIL, PRODUCT
from martwright.sources.dataset import (
    EXPORT_LINES,
    ORDER_CORRECTIONS,
    ORDER_FEED,
    copy_mart,
    read_export,
    read_mart,
    read_table,
    read_mart_snapshot,
    table_path,
)
from martwright.sources.export_files import write_export_files
from martwright.sources.scratch import new_scratch_path
from martwright.sources.store import TableStore


def merge_export_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the export's customers, preserving existing ids, and return the merged table."""
    store = copy_mart(spark, data_dir, output)
    export = read_export(spark, data_dir)
    increment = incremental.build_customer_increment(export, read_mart_snapshot(store))
    incremental.apply_increment(store, export, increment)
    return label_changes(CUSTOMER, store.read(CUSTOMER.name), increment.rows)


def merge_export_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the export's new products and prices, and return the merged table."""
    store = copy_mart(spark, data_dir, output)
    export = read_export(spark, data_dir)
    increment = incremental.build_product_increment(export, read_mart_snapshot(store))
    incremental.apply_increment(store, export, increment)
    merged = label_changes(PRODUCT, store.read(PRODUCT.name), increment.rows)
    return merged.select(*PRODUCT.columns, (col("change") == INSERTED).alias("is_new"))


def append_export_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the purchases of an overlapping export that are not stored yet, and return them."""
    store = copy_mart(spark, data_dir, output)
    export = read_export(spark, data_dir)
    increment = incremental.order_increment(export, read_mart_snapshot(store))
    incremental.apply_increment(store, export, increment)
    return increment.rows.select(ORDER_DETAIL.columns)


def incremental_export_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge customers and products and append new purchases in one commit; return the counts."""
    mart_location = copy_mart(spark, data_dir, output).folder.path
    export_location = table_path(data_dir, EXPORT_LINES)
    return incremental.load_export_incrementally(spark, export_location, mart_location)


def load_order_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the feed lines that satisfy the mart's constraints, and return each line's outcome."""
    store = copy_mart(spark, data_dir, output)
    feed = read_table(spark, data_dir, ORDER_FEED)
    return load_feed(store, feed).select("order_id", "deliveries", "outcome")


def apply_order_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the order lines, and return the corrected table."""
    store = copy_mart(spark, data_dir, output)
    changes = apply_corrections(store, read_table(spark, data_dir, ORDER_CORRECTIONS))
    return label_changes(ORDER_DETAIL, store.read(ORDER_DETAIL.name), changes)


def refresh_quarterly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the quarterly sales report if missing, then rewrite only the corrected quarters."""
    store = TableStore(spark, output)
    mart = read_mart(spark, data_dir)
    if quarterly.QUARTERLY_SALES not in store:
        quarterly.store_quarterly_sales(store, mart)
    corrections = read_table(spark, data_dir, ORDER_CORRECTIONS)
    return quarterly.refresh_quarterly_sales(store, mart, corrections)


def renumber_mart_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign dense customer and product ids in name order, and return the remapped order lines."""
    store = copy_mart(spark, data_dir, output)
    renumber_keys(store)
    return store.read(ORDER_DETAIL.name)


def consolidate_duplicate_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate customers registered twice at the same address, and remap their order lines."""
    return consolidate_customers(copy_mart(spark, data_dir, output))


def restore_lost_dimension_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore missing customers and products from the export, keeping their original ids."""
    mart_location = copy_mart(spark, data_dir, output).folder.path
    return restore_lost_rows(spark, table_path(data_dir, EXPORT_LINES), mart_location)


def denormalize_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mart as export text files in the new folder ``output``, and return their lines."""
    lines = denormalize(read_mart(spark, data_dir))
    write_export_files(lines, output or new_scratch_path(spark))
    return lines


def sample_mart_by_customer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: Fraction = Fraction(1, 10),
    seed: int = 0,
) -> DataFrame:
    """Write a sample mart of customers, stratified by country, with their full order histories."""
    return write_sample(
        TableStore(spark, output), read_mart(spark, data_dir), share, seed
    )
