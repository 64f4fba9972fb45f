"""Load a new export into an existing mart. Stored ids never change, and a rerun adds no rows."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, struct

from martwright.concurrency import run_concurrently
from martwright.functions.text import name_parts
from martwright.mart import Mart
from martwright.operators.frames import union_all, filter_to_value_range
from martwright.operators.joins import join_lookup
from martwright.operators.lookups import (
    get_max_id,
    build_name_lookup,
    stored_name,
    with_ids,
)
from martwright.operators.ordering import with_dense_ids, with_row_numbers
from martwright.plans.load.screening import (
    LINE_ERROR_REASONS,
    ValidationResult,
    find_line_errors,
    validate_listings,
    validate_purchases,
    validate_records,
    stage_quarantine,
)
from martwright.plans.maintenance.changes import INSERTED, UPDATED
from martwright.schema import CATEGORY, COUNTRY, CUSTOMER, ORDER_DETAIL, PRODUCT, Table
from martwright.sources.dataset import read_mart_snapshot
from martwright.sources.export import LINE_KEY, SOURCE_ORDER, Export
from martwright.sources.export_files import open_export
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.store import TableFiles, TableStore

LOAD_COUNTS = "incremental_load_counts"


class Increment(NamedTuple):
    """A table's new and updated rows, each with its ``change``, and their validation result."""

    table: Table
    rows: DataFrame
    screened: ValidationResult

    def stage(self, store: TableStore) -> TableFiles:
        """Stage the table's changes. Customers are upserted; the other tables are append-only."""
        if self.table is not CUSTOMER:
            return store.stage_append(self.table.name, self.rows)
        updated_keys = self.rows.where(col("change") == UPDATED).select(self.table.key)
        return store.stage_merge(self.table.name, self.rows, updated_keys)


def build_customer_increment(export: Export, mart: Mart) -> Increment:
    """Build customer upserts, matched by name, from the latest address for each name.

    Records whose country is not in the mart are rejected.
    """
    address_columns = ("address", "city", "country_id")
    validation = validate_records(export, COUNTRY, mart.country)
    latest_addresses = validation.accepted.groupBy("name").agg(
        max_by(struct(*address_columns), struct(*LINE_KEY)).alias("home")
    )
    stored_customers = mart.customer.withColumn("stored", struct(*CUSTOMER.values))
    joined = materialize(
        latest_addresses.join(
            build_name_lookup(CUSTOMER, stored_customers, "stored"), "name", "left"
        )
    )

    is_stored = col("customer_id").isNotNull()
    address_changed = col("home") != struct(
        *(f"stored.{column}" for column in address_columns)
    )
    updates = joined.where(is_stored & address_changed).select(
        "customer_id", "stored.first_name", "stored.last_name", "home.*"
    )
    new_customers = joined.where(~is_stored).withColumns(name_parts())
    inserts = _build_inserts(
        CUSTOMER, mart, new_customers.select("*", "home.*"), "first_name", "last_name"
    )
    rows = inserts.unionByName(updates.withColumn("change", lit(UPDATED)))
    return Increment(CUSTOMER, rows, validation)


def build_product_increment(export: Export, mart: Mart) -> Increment:
    """Build a product insert for each new combination of name, price and category."""
    natural_key = ["product_name", "product_unit_price", "product_category"]
    validation = validate_listings(export, mart.product_category)
    export_products = validation.accepted.select(*natural_key, CATEGORY.key).distinct()
    stored_products = (
        mart.attach(mart.product, CATEGORY, "product_category")
        .select(*natural_key)
        .distinct()
    )
    new_products = export_products.join(stored_products, natural_key, "left_anti")
    return Increment(
        PRODUCT, _build_inserts(PRODUCT, mart, new_products, *natural_key), validation
    )


def order_increment(
    export: Export, mart: Mart, match_by_name: bool = False
) -> Increment:
    """Build order line inserts for the purchases that are not in the mart yet.

    If a purchase is already stored k times, its first k occurrences in the export are skipped.
    With ``match_by_name``, stored lines also match if they reference an older id for the same
    customer or product name, as happens after a price change gives a product name a new id.
    """
    purchase_columns = ORDER_DETAIL.values
    validation = validate_purchases(export, mart.product, mart.customer).materialized(
        *purchase_columns
    )
    order_dates = validation.accepted.select("order_date").distinct()
    stored_lines = join_lookup(
        filter_to_value_range(mart.order_detail, order_dates, "order_date"),
        order_dates,
        "order_date",
    )
    if match_by_name:
        stored_lines = _with_current_ids(stored_lines, mart)
    stored_counts = materialize(
        stored_lines.groupBy(*purchase_columns).agg(count("*").alias("held"))
    )

    matched = join_lookup(validation.accepted, stored_counts, purchase_columns)
    extra_occurrences = with_row_numbers(
        matched, "copy", purchase_columns, SOURCE_ORDER
    ).where("copy > held")
    unmatched = join_lookup(
        validation.accepted, stored_counts, purchase_columns, "left_anti"
    )
    new_purchases = unmatched.unionByName(extra_occurrences.drop("copy", "held"))
    rows = _build_inserts(ORDER_DETAIL, mart, new_purchases, *SOURCE_ORDER)
    return Increment(ORDER_DETAIL, rows, validation)


def apply_increment(store: TableStore, export: Export, increment: Increment) -> None:
    """Commit one table's changes together with its quarantined records."""
    validation = increment.screened
    with scratch_scope():
        staged = run_concurrently(
            store.spark,
            partial(increment.stage, store),
            partial(
                stage_quarantine, store, export, validation.faults, validation.reasons
            ),
        )
    store.commit(*staged)


def load_export_incrementally(
    spark: SparkSession, export_location: str, mart_location: str
) -> DataFrame:
    """Merge an export's customers and products into a stored mart and append its new purchases.

    The three tables and the quarantine are committed atomically, so an interrupted run never leaves
    a line without its customer or product. Stores and returns one row of counts per table.
    """
    store = TableStore(spark, mart_location)
    snapshot = read_mart_snapshot(store)

    def stage_increment(increment: Increment) -> tuple[Increment, TableFiles]:
        return increment, increment.stage(store)

    with scratch_scope():
        export = open_export(spark, export_location)
        (customers, customer_files), (products, product_files) = run_concurrently(
            spark,
            lambda: stage_increment(build_customer_increment(export, snapshot)),
            lambda: stage_increment(build_product_increment(export, snapshot)),
        )
        merged_mart = snapshot.replacing(
            customer=store.read(customer_files), product=store.read(product_files)
        )
        orders = order_increment(export, merged_mart, match_by_name=True)
        increments = (customers, products, orders)
        errors = union_all(
            [
                find_line_errors(export),
                *(increment.screened.faults for increment in increments),
            ]
        )
        reasons = sum(
            (increment.screened.reasons for increment in increments), LINE_ERROR_REASONS
        )
        counts = union_all(
            _count_changes(snapshot, increment) for increment in increments
        )
        remaining_files = run_concurrently(
            spark,
            partial(orders.stage, store),
            partial(stage_quarantine, store, export, errors, reasons),
            partial(store.stage, LOAD_COUNTS, counts),
        )
        store.commit(customer_files, product_files, *remaining_files)
    return store.read(LOAD_COUNTS)


def _build_inserts(
    table: Table, mart: Mart, rows: DataFrame, *order_by: str
) -> DataFrame:
    """Label ``rows`` as inserts and assign sequential ids after the highest stored id."""
    values = rows.select(*dict.fromkeys([*order_by, *table.values]))
    numbered = with_dense_ids(
        values, table.key, order_by, after=get_max_id(table, mart[table])
    )
    return numbered.select(*table.columns, lit(INSERTED).alias("change"))


def _with_current_ids(lines: DataFrame, mart: Mart) -> DataFrame:
    """Remap each line's foreign keys to the current id for the same name, dropping orphan lines."""
    remapped = lines
    for table in ORDER_DETAIL.parents:
        names = mart[table].select(col(table.key).alias("own_id"), stored_name(table))
        id_map = with_ids(names, table, mart[table]).select("own_id", table.key)
        remapped = (
            join_lookup(
                remapped, id_map.toDF(table.key, "current_id"), table.key, probe=lines
            )
            .drop(table.key)
            .withColumnRenamed("current_id", table.key)
        )
    return remapped


def _count_changes(snapshot: Mart, increment: Increment) -> DataFrame:
    table, change = increment.table, col("change")
    stored_keys = snapshot[table].select(table.key)
    changed_keys = increment.rows.select(table.key, change)
    return stored_keys.unionByName(changed_keys, allowMissingColumns=True).agg(
        lit(table.name).alias("table_name"),
        count_if(change.isNull()).alias("rows_before"),
        count_if(change == INSERTED).alias("inserted"),
        count_if(change == UPDATED).alias("updated"),
        coalesce(F.max(table.key), lit(0)).alias("max_id"),
    )
