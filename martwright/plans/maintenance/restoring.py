"""Restore customers and products lost in a table rebuild, using an overlapping export.

An order line whose customer is missing still has its date, quantity and product. If an exported
purchase matches on these fields and its customer name is not in the mart, that name is a candidate
for the missing id. Missing products are matched the same way. The candidate supported by the most
order lines is selected.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    lit,
    struct,
    when,
    zeroifnull,
)

from martwright.concurrency import run_concurrently
from martwright.functions.text import name_parts
from martwright.mart import Mart
from martwright.operators.frames import union_all
from martwright.operators.joins import join_lookup
from martwright.operators.lookups import NAME_COLUMN, stored_name, with_ids
from martwright.operators.pairs import expand_group_pairs
from martwright.schema import CUSTOMER, ORDER_DETAIL, PRICE, PRODUCT, TEXT, Table
from martwright.sources.dataset import read_mart_snapshot
from martwright.sources.export import SOURCE_ORDER, Export
from martwright.sources.export_files import open_export
from martwright.sources.scratch import keeps_only_result, materialize
from martwright.sources.store import TableStore

_MATCH_KEY = ["order_date", "quantity_ordered", "partner"]
# For each dimension, maps report column names to the purchase columns that populate them.
_ATTRIBUTE_COLUMNS = {
    CUSTOMER: {"address": "address", "city": "city"},
    PRODUCT: {"unit_price": "product_unit_price"},
}
_ATTRIBUTE_TYPES = {"address": TEXT, "city": TEXT, "unit_price": PRICE}


@keeps_only_result
def restore_lost_rows(
    spark: SparkSession, export_location: str, mart_location: str
) -> DataFrame:
    """Append fully identified missing rows to a stored mart, keeping their original ids.

    Returns each missing ``id`` with the ``support`` for its best candidate, that candidate's values
    unless there is a tie, and whether it was ``restored``. Existing rows never change, and a
    restored id is no longer missing, so a rerun creates no duplicates.
    """
    store = TableStore(spark, mart_location)
    mart = read_mart_snapshot(store)
    export = open_export(spark, export_location)
    tables = ORDER_DETAIL.parents
    reports = run_concurrently(
        spark,
        *(partial(_identify_missing_rows, export, mart, table) for table in tables),
    )
    append_jobs = (
        partial(store.stage_append, table.name, _build_restored_rows(table, report))
        for table, report in zip(tables, reports)
    )
    store.commit(*run_concurrently(spark, *append_jobs))
    return union_all(reports)


def _identify_missing_rows(export: Export, mart: Mart, table: Table) -> DataFrame:
    (parent,) = table.parents
    orphan_lines = materialize(
        join_lookup(
            mart.order_detail, mart[table].select(table.key), table.key, "left_anti"
        )
    )
    ranking_key = struct("support", "rivals", "first")
    best_candidates = (
        _find_candidates(export, mart, table, orphan_lines)
        .groupBy("id", "support")
        .agg(count("*").alias("rivals"), F.min("first").alias("first"))
        .groupBy("id")
        .agg(F.max(ranking_key).alias("best"))
        .select("id", "best.support", when(col("best.rivals") == 1, col("best.first")))
        .toDF("id", "support", "first")
    )
    missing_rows = (
        orphan_lines.select(col(table.key).alias("id"))
        .distinct()
        .join(best_candidates, "id", "left")
    )
    resolved_rows = with_ids(
        materialize(missing_rows.select("id", "support", "first.*")),
        parent,
        mart[parent],
    )

    def build_attribute_column(name: str) -> Column:
        value = (
            col(_ATTRIBUTE_COLUMNS[table][name])
            if name in _ATTRIBUTE_COLUMNS[table]
            else lit(None)
        )
        return value.cast(_ATTRIBUTE_TYPES[name]).alias(name)

    not_null_checks = array(
        *(
            col(name).isNotNull()
            for name in (*_ATTRIBUTE_COLUMNS[table].values(), parent.key)
        )
    )
    return materialize(
        resolved_rows.select(
            lit(table.name).alias("dimension"),
            "id",
            zeroifnull("support").alias("support"),
            col(NAME_COLUMN[table]).alias("name"),
            *map(build_attribute_column, _ATTRIBUTE_TYPES),
            col(parent.key).alias("parent_id"),
            array_min(not_null_checks).alias("restored"),
        )
    )


def _find_candidates(
    export: Export, mart: Mart, table: Table, orphan_lines: DataFrame
) -> DataFrame:
    """Return one row per missing ``id`` and candidate name.

    ``support`` counts the matching order lines, and ``first`` is the first matching purchase in
    source order.
    """
    (other_table,) = set(ORDER_DETAIL.parents) - {table}
    name_column = NAME_COLUMN[table]
    other_name = col(NAME_COLUMN[other_table]).alias("partner")
    line_counts = materialize(
        join_lookup(
            orphan_lines,
            mart[other_table].select(other_table.key, stored_name(other_table)),
            other_table.key,
        )
        .groupBy(
            "order_date", "quantity_ordered", other_name, col(table.key).alias("id")
        )
        .count()
    )
    match_keys = materialize(line_counts.select(_MATCH_KEY).distinct())
    purchases = export.purchases(optional=["product_category", "product_unit_price"])
    candidate_columns = (
        name_column,
        *_ATTRIBUTE_COLUMNS[table].values(),
        NAME_COLUMN[table.parents[0]],
    )
    candidates = (
        join_lookup(
            purchases.select("*", other_name), match_keys, _MATCH_KEY, "left_semi"
        )
        .groupBy(*_MATCH_KEY, name_column)
        .agg(F.min(struct(*SOURCE_ORDER, *candidate_columns)).alias("first"))
    )
    candidates = with_ids(materialize(candidates), table, mart[table]).where(
        f"{table.key} IS NULL"
    )
    group_key = struct(*_MATCH_KEY).alias("group")
    return (
        expand_group_pairs(
            match_keys.select(group_key, group_key.alias("other_group")),
            line_counts.select(group_key, "id", "count"),
            materialize(candidates.select(group_key, name_column, "first")),
        )
        .groupBy("one.id", f"other.{name_column}")
        .agg(F.sum("one.count").alias("support"), F.min("other.first").alias("first"))
    )


def _build_restored_rows(table: Table, report: DataFrame) -> DataFrame:
    column_mapping = {
        "id": table.key,
        "parent_id": table.parents[0].key,
        **_ATTRIBUTE_COLUMNS[table],
    }
    rows = report.where("restored").withColumnsRenamed(column_mapping)
    name_columns = (
        name_parts() if table is CUSTOMER else {NAME_COLUMN[table]: col("name")}
    )
    return rows.withColumns(name_columns).select(table.columns)
