"""Load a single mart table while preserving the referential integrity of its child tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.concurrency import run_concurrently
from martwright.operators.frames import union_all
from martwright.plans.load.job import raise_on_errors
from martwright.plans.load.screening import (
    LINE_ERROR_REASONS,
    find_line_errors,
    stage_quarantine,
)
from martwright.plans.load.tables import BUILDERS, VALIDATING_BUILDERS
from martwright.schema import MART_TABLES, Table
from martwright.sources.dataset import read_mart_snapshot
from martwright.sources.export import Export
from martwright.sources.export_files import open_export
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.store import (
    MissingTableError,
    StoreError,
    TableFiles,
    TableStore,
)

CHILD_TABLES = {table.name: table for table in MART_TABLES if table.parents}


class StaleChildrenError(StoreError):
    """Raised when replacing a table would invalidate foreign keys in a stored child table."""


def load_table(export: Export, store: TableStore, table: Table) -> DataFrame:
    """Rebuild one table and its ancestors from the export, and return the stored table.

    Raises :class:`StaleChildrenError` without committing if a stored table that is not rebuilt has
    a foreign key that would be orphaned or point to a different row. A full load replaces all six.
    """
    staged: dict[Table, TableFiles] = {}
    validations = []
    with scratch_scope():
        for target in (*table.ancestors, table):
            parents = {
                parent.name: store.read(staged[parent]) for parent in target.parents
            }
            result = BUILDERS[target](
                export, read_mart_snapshot(store).replacing(**parents)
            )
            staged[target] = store.stage(target.name, result.rows)
            validations += filter(None, [result.screened])
        _check_no_stale_children(store, staged)
        quarantine = []
        if validations:
            errors = union_all(validation.faults for validation in validations)
            reasons = [
                reason for validation in validations for reason in validation.reasons
            ]
            quarantine.append(stage_quarantine(store, export, errors, reasons))
        store.commit(*staged.values(), *quarantine)
    return store.read(table.name)


def load_child_table(
    spark: SparkSession,
    name: str,
    export_location: str,
    store_location: str,
    strict: bool = False,
) -> DataFrame:
    """Open the export and store, and run :func:`load_against_parents` for the table ``name``."""
    if name not in CHILD_TABLES:
        raise ValueError(f"{name} is not one of {', '.join(CHILD_TABLES)}")
    with scratch_scope():
        export = open_export(spark, export_location)
        store = TableStore(spark, store_location)
        return load_against_parents(export, store, CHILD_TABLES[name], strict)


def load_against_parents(
    export: Export, store: TableStore, table: Table, strict: bool = False
) -> DataFrame:
    """Replace only ``table``, resolving names against its stored parents, and return it.

    Invalid rows and rows with unresolved names are quarantined before ids are assigned; with
    ``strict``, an unresolved name fails the run. The run also fails if a parent table is missing
    or a stored child's foreign keys would become stale. A failed run changes no tables.
    """
    for parent in table.parents:
        if parent.name not in store:
            raise MissingTableError(f"{table.name} needs a stored {parent.name} table")
    with scratch_scope():
        result = VALIDATING_BUILDERS[table](export, read_mart_snapshot(store))
        staged_files, errors = run_concurrently(
            store.spark,
            partial(store.stage, table.name, result.rows),
            partial(
                materialize,
                find_line_errors(export).unionByName(result.screened.faults),
            ),
        )
        if strict:
            raise_on_errors(errors.where(col("reason").startswith("unknown_")))
        _check_no_stale_children(store, {table: staged_files})
        reasons = [*LINE_ERROR_REASONS, *result.screened.reasons]
        store.commit(staged_files, stage_quarantine(store, export, errors, reasons))
    return store.read(table.name)


def _check_no_stale_children(
    store: TableStore, staged: Mapping[Table, TableFiles]
) -> None:
    retained_tables = (
        table for table in MART_TABLES if table.name in store and table not in staged
    )
    for child, parent in (
        (c, p) for c in retained_tables for p in c.parents if p in staged
    ):
        stale_keys = store.read(child.name).select(parent.key).distinct()
        if parent.name in store:
            unchanged_rows = store.read(parent.name).intersect(
                store.read(staged[parent])
            )
            stale_keys = stale_keys.join(unchanged_rows, parent.key, "left_anti")
        if example := stale_keys.first():
            raise StaleChildrenError(
                f"the stored {child.name} table refers to {parent.key} {example[0]}, which the new"
                f" {parent.name} table lacks or gives to another row"
            )
