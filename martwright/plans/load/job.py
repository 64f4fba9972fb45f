"""Run the full load: build the tables, validate them, and publish them atomically."""

from dataclasses import asdict, replace
from functools import partial
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from martwright.concurrency import run_concurrently
from martwright.mart import Mart
from martwright.operators.constraints import require_constraints
from martwright.operators.frames import literal_table, union_all
from martwright.plans.load.screening import EXPORT_QUARANTINE, find_line_errors
from martwright.plans.load.tables import BUILDERS, BuildResult
from martwright.schema import DIMENSIONS, MART_TABLES, ORDER_DETAIL, Table
from martwright.sources.export import SOURCE_ORDER, Export
from martwright.sources.export_files import fingerprint, open_export, read_export_files
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import TableFiles, TableStore

PROGRESS_METADATA_KEY = "load"


class InvalidExportError(Exception):
    """Raised when a strict load encounters an invalid line or item."""


class LoadAttempt:
    """A single attempt to load an export into a store.

    Each table is checkpointed in the store's metadata once fully written, but none is visible to
    readers until :meth:`publish`. With ``resume``, tables completed by earlier attempts for the
    same ``export_id`` are reused, and the remaining tables are built from them.
    """

    def __init__(
        self, store: TableStore, export_id: str = "", resume: bool = False
    ) -> None:
        self.store = store
        self._lock = Lock()
        checkpoint = store.notes.get(PROGRESS_METADATA_KEY)
        if not (resume and checkpoint and checkpoint["export_id"] == export_id):
            checkpoint = {
                "export_id": export_id,
                "attempt": 0,
                "finished": {},
                "published": False,
            }
        self._progress = {**checkpoint, "attempt": checkpoint["attempt"] + 1}

    @property
    def is_published(self) -> bool:
        return self._progress["published"]

    @property
    def mart(self) -> Mart:
        """A mart backed by the tables staged so far."""
        return Mart(lambda table: self.store.read(self._staged("rows")[table.name]))

    def build(self, export: Export, *tables: Table) -> None:
        """Build ``tables`` and their ancestors concurrently, skipping those already completed.

        A table blocks on a parent only when it needs that parent's ids.
        """
        required = dict.fromkeys(
            dependency for table in tables for dependency in (*table.ancestors, table)
        )
        done_events = {
            table: Event()
            for table in required
            if table.name not in self._progress["finished"]
        }

        def wait_for_table(table: Table) -> DataFrame:
            if table in done_events:
                done_events[table].wait()
            return self.mart[table]

        def build_table(table: Table) -> None:
            try:
                self._store(table, BUILDERS[table](export, Mart(wait_for_table)))
            finally:
                done_events[table].set()

        # Parents are listed first, so a parent's error is raised rather than a downstream failure.
        run_concurrently(
            self.store.spark, *(partial(build_table, table) for table in done_events)
        )

    def publish(self, extra_errors: TableFiles, strict: bool = False) -> None:
        """Publish the completed tables and the quarantine table in a single commit."""
        error_files = [*self._staged("faults").values(), extra_errors]
        quarantine = replace(
            error_files[0],
            paths=[path for files in error_files for path in files.paths],
        )
        if strict:
            raise_on_errors(self.store.read(quarantine))
        staged = [*self._staged("rows").values(), quarantine]
        finished = self._progress["finished"].items()
        attempts = {name: {"attempt": entry["attempt"]} for name, entry in finished}
        self._note(*staged, finished=attempts, published=True)

    def _store(self, table: Table, result: BuildResult) -> None:
        writes = {"rows": partial(self.store.stage, table.name, result.rows)}
        if result.screened:
            writes["faults"] = partial(
                self.store.stage, EXPORT_QUARANTINE, result.screened.faults
            )
        staged = run_concurrently(self.store.spark, *writes.values())
        entry = {
            "attempt": self._progress["attempt"],
            **dict(zip(writes, map(asdict, staged))),
        }
        with self._lock:
            self._note(finished={**self._progress["finished"], table.name: entry})

    def _staged(self, kind: str) -> dict[str, TableFiles]:
        finished = self._progress["finished"].items()
        return {
            name: TableFiles(**entry[kind]) for name, entry in finished if kind in entry
        }

    def _note(self, *staged: TableFiles, **progress: object) -> None:
        progress = {**self._progress, **progress}
        self.store.commit(*staged, notes={PROGRESS_METADATA_KEY: progress})
        self._progress = progress


def load_export(
    spark: SparkSession,
    export_location: str,
    output: str,
    strict: bool = False,
    resume: bool = False,
) -> TableStore:
    """Load an export into the six mart tables and a quarantine table in the store at ``output``.

    The tables atomically replace those of any previous load, and only if all constraints pass.
    Invalid lines and items are quarantined; with ``strict`` they fail the load instead.
    With ``resume``, an interrupted load of the same files continues from its checkpoint.
    """
    store = TableStore(spark, output)
    compute_fingerprint = partial(fingerprint, spark, export_location)
    if resume and LoadAttempt(store, compute_fingerprint(), resume).is_published:
        return store
    with scratch_scope():
        read_source = partial(open_export, spark, export_location)
        export, export_id = run_concurrently(spark, read_source, compute_fingerprint)
        load = LoadAttempt(store, export_id, resume)
        _, line_errors = run_concurrently(
            spark,
            partial(load.build, export, *DIMENSIONS),
            lambda: store.stage(EXPORT_QUARANTINE, find_line_errors(export)),
        )

        def build_fact_table() -> None:
            load.build(export, ORDER_DETAIL)
            require_constraints(load.mart, [ORDER_DETAIL])

        run_concurrently(
            spark, partial(require_constraints, load.mart, DIMENSIONS), build_fact_table
        )
        load.publish(line_errors, strict)
    return store


def scan_export(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Return the raw records in an export folder, quarantining unreadable input at ``output``."""
    export = read_export_files(spark, folder)
    TableStore(spark, output).create(
        EXPORT_QUARANTINE, find_line_errors(export), replace=True
    )
    return export.raw_records()


def summarize_load(store: TableStore) -> DataFrame:
    """Return control totals for the six stored tables, and the attempt that wrote each."""

    def select_control_columns(table: Table) -> DataFrame:
        parent_id_sum_expr = " + ".join(
            ["0L", *(parent.key for parent in table.parents)]
        )
        df = store.read(table.name)
        return df.selectExpr(
            str(MART_TABLES.index(table)), table.key, parent_id_sum_expr
        )

    combined = union_all(
        select_control_columns(table).toDF("place", "id", "ids")
        for table in MART_TABLES
    )
    totals = combined.groupBy("place").agg(
        count("*").alias("row_count"),
        F.max("id").alias("max_id"),
        F.sum("ids").alias("parent_id_sum"),
    )
    finished = store.notes[PROGRESS_METADATA_KEY]["finished"]
    table_rows = (
        {
            "place": index,
            "table_name": table.name,
            "attempt": finished[table.name]["attempt"],
        }
        for index, table in enumerate(MART_TABLES)
    )
    tables = literal_table(
        store.spark, table_rows, "place int, table_name string, attempt long"
    )
    return tables.join(broadcast(totals), "place", "left").drop("place").fillna(0)


def raise_on_errors(errors: DataFrame) -> None:
    error = errors.orderBy(*SOURCE_ORDER, "reason").first()
    if error:
        raise InvalidExportError(
            f"{error.reason} in {error.file_name}, line {error.line_no}, item {error.position}"
            f" (faults in all: {errors.count()})"
        )
