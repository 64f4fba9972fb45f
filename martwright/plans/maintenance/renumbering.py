"""Reassign dense customer and product ids in name order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from martwright.concurrency import run_concurrently
from martwright.operators.joins import fits_broadcast, join_lookup
from martwright.operators.ordering import with_dense_ids
from martwright.schema import ORDER_DETAIL, Table
from martwright.sources.dataset import read_mart_snapshot
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.store import TableStore

ORPHAN_LINES = "dangling_lines"


def id_map_name(table: Table) -> str:
    """Return the name of the table that maps each ``old_id`` of ``table`` to its ``new_id``."""
    return f"{table.name}_id_map"


def renumber_keys(store: TableStore) -> None:
    """Renumber a stored mart's customers and products and remap its order lines in one commit.

    Lines whose customer or product is missing are moved to a quarantine table, because their
    old ids could collide with newly assigned ones. A table whose ids are already in order is not
    rewritten and keeps its existing id map, so retries are safe.
    """
    mart = read_mart_snapshot(store)
    parents = ORDER_DETAIL.parents
    with scratch_scope():
        renumber_jobs = (
            partial(_assign_new_ids, table, mart[table]) for table in parents
        )
        renumbered = dict(zip(parents, run_concurrently(store.spark, *renumber_jobs)))
        id_maps = {
            table: rows.select("old_id", "new_id") for table, rows in renumbered.items()
        }
        lines, orphan_lines = _remap_foreign_keys(mart.order_detail, id_maps)
        pending_writes = {}
        for table, rows in renumbered.items():
            if not rows.where(col("old_id") != col("new_id")).isEmpty():
                pending_writes[table.name] = rows.select(
                    col("new_id").alias(table.key), *table.values
                )
            if table.name in pending_writes or id_map_name(table) not in store:
                pending_writes[id_map_name(table)] = id_maps[table]
        if pending_writes or not orphan_lines.isEmpty():
            staged = run_concurrently(
                store.spark,
                partial(store.stage, ORDER_DETAIL.name, lines),
                partial(store.stage_append, ORPHAN_LINES, orphan_lines),
                *(
                    partial(store.stage, name, rows)
                    for name, rows in pending_writes.items()
                ),
            )
            store.commit(*staged)


def _assign_new_ids(table: Table, rows: DataFrame) -> DataFrame:
    rows = rows.withColumnRenamed(table.key, "old_id")
    return with_dense_ids(rows, "new_id", [*table.values, "old_id"])


def _remap_foreign_keys(
    lines: DataFrame, id_maps: dict[Table, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the remapped lines, and the orphan lines with their old ids and a ``reason``."""
    joined = lines
    for table, id_map in id_maps.items():
        new_ids = id_map.toDF(table.key, f"new_{table.key}")
        joined = join_lookup(joined, new_ids, table.key, "left", probe=lines)
    if not all(map(fits_broadcast, id_maps.values())):
        # Both outputs use these joins, and materializing is cheaper than repeating the shuffles.
        joined = materialize(joined)

    new_key_columns = {table.key: col(f"new_{table.key}") for table in id_maps}
    reason = coalesce(
        *(
            when(new_key_columns[table.key].isNull(), f"unknown_{table.name}")
            for table in id_maps
        )
    )
    return (
        joined.where(reason.isNull())
        .withColumns(new_key_columns)
        .select(lines.columns),
        joined.where(reason.isNotNull()).select(*lines.columns, reason.alias("reason")),
    )
