"""Data quality checks on the stored mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from martwright.functions.money import line_amount
from martwright.functions.text import display_name
from martwright.mart import Mart
from martwright.operators.frames import union_all
from martwright.operators.joins import join_lookup
from martwright.operators.lookups import stored_name
from martwright.operators.medians import exact_medians
from martwright.schema import CUSTOMER, MART_TABLES, ORDER_DETAIL, Table
from martwright.sources.scratch import materialize_all


def find_duplicate_order_lines(mart: Mart) -> DataFrame:
    """Return purchases stored under multiple ids.

    ``surplus_amount`` is null if the product is missing.
    """
    duplicates = (
        mart.order_detail.groupBy(*ORDER_DETAIL.values)
        .agg(count("*").alias("copies"), F.min("order_id").alias("first_order_id"))
        .where(col("copies") > 1)
    )
    prices = mart.product.select("product_id", "product_unit_price")
    surplus_amount = (col("copies") - 1) * line_amount()
    return join_lookup(
        duplicates, prices, "product_id", "left", probe=mart.order_detail
    ).select(*duplicates.columns, surplus_amount.cast("double").alias("surplus_amount"))


def find_unused_dimension_rows(mart: Mart) -> DataFrame:
    """Return dimension rows that no order line references, directly or transitively."""

    def find_unused(table: Table, used_ids: DataFrame) -> list[DataFrame]:
        name = display_name() if table is CUSTOMER else stored_name(table)
        unused_dfs = [
            mart[table]
            .join(used_ids, table.key, "left_anti")
            .select(lit(table.name), table.key, name)
            .toDF("dimension", "id", "name")
        ]
        used_rows = mart[table].join(used_ids, table.key, "left_semi")
        for parent in table.parents:
            unused_dfs += find_unused(parent, used_rows.select(parent.key).distinct())
        return unused_dfs

    tables = ORDER_DETAIL.parents
    referenced_ids = materialize_all(
        *(mart.order_detail.select(table.key).distinct() for table in tables)
    )
    return union_all(
        df
        for table, ids in zip(tables, referenced_ids)
        for df in find_unused(table, ids)
    )


def find_orphan_keys(mart: Mart) -> DataFrame:
    """Return orphan foreign key values, with the count and lowest id of the referencing rows."""
    return union_all(
        mart[table]
        .groupBy(parent.key)
        .agg(count("*"), F.min(table.key))
        .join(mart[parent], parent.key, "left_anti")
        .select(lit(table.name), lit(parent.key), "*")
        .toDF("table_name", "column_name", "missing_id", "row_count", "first_row_id")
        for table in MART_TABLES
        for parent in table.parents
    )


def find_quantity_outliers(lines: DataFrame, factor: float) -> DataFrame:
    """Return lines whose quantity exceeds ``factor`` times both the customer and product medians.

    Only positive quantities are considered.
    """
    quantity = col("quantity_ordered")
    positive_lines = lines.where(quantity > 0)
    customer_medians, product_medians = materialize_all(
        exact_medians(
            positive_lines, "customer_id", "quantity_ordered", "customer_median"
        ),
        exact_medians(
            positive_lines, "product_id", "quantity_ordered", "product_median"
        ),
    )
    # Every median is at least 1, so quantities up to the factor can be filtered out at the scan.
    large_lines = positive_lines.where(quantity > factor)
    candidates = join_lookup(large_lines, customer_medians, "customer_id")
    median_columns = ("customer_median", "product_median")
    return (
        join_lookup(candidates, product_medians, "product_id", probe=large_lines)
        .where(quantity > factor * greatest(*median_columns))
        .select("order_id", "customer_id", "product_id", quantity, *median_columns)
    )
