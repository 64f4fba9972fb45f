"""Individual load steps, each runnable on its own against a dataset directory.

Steps that persist a table write to the table store at ``output`` (by default a new store in
scratch space) and return the stored rows.
"""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.concurrency import run_concurrently
from martwright.functions.text import name_parts
from martwright.operators import lists
from martwright.operators.frames import union_all
from martwright.operators.lookups import build_name_lookup, stored_name
from martwright.operators.ordering import with_dense_ids
from martwright.plans.load.screening import EXPORT_QUARANTINE, find_export_errors
from martwright.plans.load.single_table import (
    CHILD_TABLES,
    load_against_parents,
    load_table,
)
from martwright.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    Table,
)
from martwright.sources.dataset import (
    ORDER_FEED,
    copy_mart,
    read_export,
    read_mart,
    read_table,
)
from martwright.sources.export import LINE_KEY
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import TableExistsError, TableStore


def dim_region(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export's regions, with ids assigned in name order."""
    return load_table(read_export(spark, data_dir), TableStore(spark, output), REGION)


def dim_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export's countries, each with its region id."""
    return load_table(read_export(spark, data_dir), TableStore(spark, output), COUNTRY)


def dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export's distinct customers, with first name, last name and country id."""
    return load_table(read_export(spark, data_dir), TableStore(spark, output), CUSTOMER)


def dim_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export's product categories with their descriptions."""
    return load_table(read_export(spark, data_dir), TableStore(spark, output), CATEGORY)


def dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export's products, one row per name, price and category."""
    return load_table(read_export(spark, data_dir), TableStore(spark, output), PRODUCT)


def fact_order_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one order line per exported purchase, with names resolved to ids."""
    with scratch_scope():
        export = read_export(spark, data_dir).materialized()
        return load_table(export, TableStore(spark, output), ORDER_DETAIL)


def load_against_stored_parents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each child table into a separate store, against a copy of its ancestors in the mart."""

    def load_child(table: Table) -> DataFrame:
        store = copy_mart(
            spark, data_dir, output and f"{output}/{table.name}", table.ancestors
        )
        parent_id = col(table.parents[0].key).alias("parent_id")
        if table is ORDER_DETAIL:
            value_cols = [parent_id, *table.values[1:]]
        else:
            value_cols = [stored_name(table).alias("name"), parent_id]
        df = load_against_parents(export, store, table)
        return df.select(
            lit(table.name).alias("table_name"), df[0].alias("id"), *value_cols
        )

    with scratch_scope():
        export = read_export(spark, data_dir).materialized()
        tables = run_concurrently(
            spark, *(partial(load_child, table) for table in CHILD_TABLES.values())
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def export_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every line and list item that a load would reject, with the reason."""
    with scratch_scope():
        errors = find_export_errors(read_export(spark, data_dir).materialized())
        quarantine = TableStore(spark, output).create(
            EXPORT_QUARANTINE, errors, replace=True
        )
    return quarantine.drop("offending_text")


def explode_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's product, quantity and date lists into rows of unvalidated strings."""
    records = read_export(spark, data_dir).raw_records()
    items = lists.explode_lists(
        records, ["product_name", "quantity_ordered", "order_date"], keep=LINE_KEY
    )
    return items.withColumnsRenamed(
        {"quantity_ordered": "quantity_text", "order_date": "date_text"}
    )


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct raw customer name in the export into first and last name."""
    name_counts = read_export(spark, data_dir).raw_records().groupBy("name").count()
    return name_counts.withColumns(name_parts()).select(
        "name", "first_name", "last_name", col("count").alias("record_count")
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys from 1 to all order lines, ordered by customer, date and order id."""
    order_lines = read_mart(spark, data_dir).order_detail.select(
        "order_id", "customer_id", "order_date"
    )
    numbered = with_dense_ids(
        order_lines, "surrogate_id", ["customer_id", "order_date", "order_id"]
    )
    return numbered.select(*order_lines.columns, "surrogate_id")


def lookup_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region name-to-id lookup used by loads."""
    return build_name_lookup(REGION, read_mart(spark, data_dir).region)


def lookup_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country name-to-id lookup used by loads."""
    return build_name_lookup(COUNTRY, read_mart(spark, data_dir).country)


def lookup_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer name-to-id lookup used by loads, keyed by full name."""
    return build_name_lookup(CUSTOMER, read_mart(spark, data_dir).customer)


def lookup_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product category name-to-id lookup used by loads."""
    return build_name_lookup(CATEGORY, read_mart(spark, data_dir).product_category)


def lookup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name-to-id lookup used by loads, with each id's unit price."""
    return build_name_lookup(
        PRODUCT, read_mart(spark, data_dir).product, "product_unit_price"
    )


def lookup_region_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the name lookups of the three small dimensions."""
    mart = read_mart(spark, data_dir)
    return union_all(
        build_name_lookup(table, mart[table])
        .toDF("name", "id")
        .select(lit(table.name).alias("dimension"), "name", "id")
        for table in (REGION, COUNTRY, CATEGORY)
    )


def replace_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bulk-load the feed, then overwrite it with the mart's order lines.

    A final create without ``replace`` is expected to be rejected and leave the table unchanged.
    """
    store = TableStore(spark, output)
    name = ORDER_DETAIL.name
    schema = ORDER_DETAIL.schema
    feed = read_table(spark, data_dir, ORDER_FEED)
    store.create(name, feed, schema)
    store.create(name, read_mart(spark, data_dir).order_detail, schema, replace=True)
    with suppress(TableExistsError):
        store.create(name, feed, schema)
    return store.read(name)
