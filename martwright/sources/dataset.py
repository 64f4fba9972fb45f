"""Read a dataset folder, which holds the mart and its inputs as ``<name>.parquet`` paths.

A table store written by a load can also be used as a dataset folder for reading its mart.
"""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from martwright import schema
from martwright.mart import Mart
from martwright.sources.export import Export
from martwright.sources.store import TableStore

EXPORT_LINES = "export_lines"
ORDER_FEED = "order_feed"
ORDER_CORRECTIONS = "order_corrections"
MART_FILES = {
    schema.REGION: "mart_region",
    schema.COUNTRY: "mart_country",
    schema.CUSTOMER: "mart_customer",
    schema.CATEGORY: "mart_category",
    schema.PRODUCT: "mart_product",
    schema.ORDER_DETAIL: "mart_order_detail",
}
SCHEMAS = {
    EXPORT_LINES: schema.EXPORT_LINES,
    ORDER_FEED: schema.ORDER_FEED,
    ORDER_CORRECTIONS: schema.ORDER_CORRECTIONS,
    **{name: table.schema for table, name in MART_FILES.items()},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str) -> Export:
    """Read the dataset's export. It is not materialized, so every scan splits the lines again."""
    return Export.from_lines(read_table(spark, data_dir, EXPORT_LINES))


def read_mart_snapshot(store: TableStore) -> Mart:
    """Return a snapshot of the mart in ``store`` that is unaffected by later commits."""
    snapshot = copy(store)
    return Mart(lambda table: snapshot.read(table.name))


def read_mart(spark: SparkSession, location: str) -> Mart:
    """Read the mart from a dataset folder or a table store."""
    store = TableStore(spark, location)
    if store.version:
        return read_mart_snapshot(store)
    return Mart(lambda table: read_table(spark, location, MART_FILES[table]))


def copy_mart(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    tables: Sequence[schema.Table] = schema.MART_TABLES,
) -> TableStore:
    """Shallow-clone the mart at ``location`` into a writable store at ``output``.

    The clone references the source files, so no data is copied regardless of size; changes are
    written to new files in the target store. Tables that already exist there are left unchanged.
    """
    source_store = TableStore(spark, location)
    target_store = TableStore(spark, output)
    staged = [
        (
            source_store.share(table.name)
            if source_store.version
            else target_store.stage_existing(
                table.name, table_path(location, MART_FILES[table]), table.schema
            )
        )
        for table in tables
        if table.name not in target_store
    ]
    if staged:
        target_store.commit(*staged)
    return target_store
