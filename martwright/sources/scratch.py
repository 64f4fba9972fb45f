"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives the executors that computed it. Unlike an RDD checkpoint it is also
columnar and has a measured size, which later scans and joins make use of.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, partial, wraps
from tempfile import TemporaryDirectory
from typing import ParamSpec
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")


@dataclass(eq=False)
class _MaterializedTable:
    """A folder written by :func:`materialize`. This module never deletes any other path."""

    spark: SparkSession
    path: str
    is_scoped: bool = False
    is_removed: bool = False


_scoped_tables: ContextVar[list[_MaterializedTable] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_tables: WeakKeyDictionary[DataFrame, _MaterializedTable] = (
    WeakKeyDictionary()
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/martwright-{uuid4().hex}"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, **write_options: str
) -> DataFrame:
    """Write ``rows`` to Parquet to truncate lineage. ``reader`` is the session that reads it back."""
    spark = reader or rows.sparkSession
    table = _MaterializedTable(spark, new_scratch_path(spark))
    _add_to_scope(table)
    rows.write.options(**write_options).parquet(table.path)
    materialized_df = spark.read.schema(rows.schema).parquet(table.path)
    _materialized_tables[materialized_df] = table
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Others are ignored."""
    _delete_tables(_materialized_tables[df] for df in dfs if df in _materialized_tables)


def is_retained(df: DataFrame) -> bool:
    """Return whether ``df`` came from :func:`materialize` and stays valid for the current scope."""
    table = _materialized_tables.get(df)
    if table is None or table.is_removed:
        return False
    return not table.is_scoped or table in (_scoped_tables.get() or [])


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created within this context.

    Tables created outside any scope are retained, because a lazy result may still depend on them.
    """
    tables: list[_MaterializedTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        _delete_tables(tables)


def keeps_only_result(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope():
            tables_in_scope = _scoped_tables.get()
            result = build(*args, **kwargs)
            if _materialized_tables.get(result) not in tables_in_scope:
                result = materialize(result)
            tables_in_scope.remove(_materialized_tables[result])
        _add_to_scope(_materialized_tables[result])
        return result

    return wrapper


def _add_to_scope(table: _MaterializedTable) -> None:
    scope = _scoped_tables.get()
    table.is_scoped = scope is not None
    if table.is_scoped:
        scope.append(table)


def _delete_tables(tables: Iterable[_MaterializedTable]) -> None:
    for table in tables:
        if not table.is_removed:
            hadoop_conf = table.spark.sparkContext._jsc.hadoopConfiguration()
            hadoop_path = table.spark._jvm.org.apache.hadoop.fs.Path(table.path)
            hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)
            table.is_removed = True


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return TemporaryDirectory(prefix="martwright-", ignore_cleanup_errors=True)
