"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.sources.dataset import SCHEMAS, table_path
from martwright.sources.export_files import HEADER

parse_date = date.fromisoformat

# Exercise the large-data code paths on small inputs: no auto-broadcast or partition coalescing. The
# time zone has daylight saving and a half-hour offset, neither of which should affect any result.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.session.timeZone": "America/St_Johns",
}
# Planning and scheduling overhead dominates small queries, so run several concurrently.
MAX_CONCURRENT_QUERIES = 6


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table. Decimals, dates and timestamps may be passed as strings."""
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [[] for _ in arrow_schema]
    return pa.table(
        [_to_arrow_array(*column) for column in zip(columns, arrow_schema.types)],
        arrow_schema.names,
    )


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    if any(isinstance(value, str) for value in values):
        return pa.array(values, pa.string()).cast(data_type)
    return pa.array(values, data_type)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_export_rows(lines_by_file: dict[str, list[str]]) -> list[tuple[str, int, str]]:
    """Build export rows, prepending a header to each file and replacing ``|`` with tabs."""
    return [
        (file_name, line_no, text.replace("|", "\t"))
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate([HEADER, *lines], start=1)
    ]


def write_text_files(output_dir: Path, lines: Iterable[tuple[str, int, str]]) -> str:
    """Write one text file per file name in ``lines`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for file_name, _, text in sorted(lines):
        with open(output_dir / file_name, "a", encoding="utf-8", newline="") as file:
            file.write(text + "\n")
    return str(output_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in order, converting decimals to floats for easy comparison."""
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.collect()
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        collect_rows(df), key=lambda row: [(value is None, value) for value in row]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def query_arrow_table(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return _table_to_tuples(query_arrow_table(data_dir, sql))


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = True
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result.

    Row order is checked only if ``ordered`` is true and the query has a top-level ORDER BY.
    """
    actual = df.toArrow()
    expected = query_arrow_table(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema}\nis not\n{expected.schema}"
    actual_rows = _table_to_tuples(actual)
    expected_rows = _table_to_tuples(expected)
    if not (ordered and "\nORDER BY " in sql):
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> list:
    """Compare exact values before floats so that floating-point error cannot reorder rows."""
    values = sorted(row, key=lambda value: isinstance(value, float) or value is None)
    return [
        [value is None for value in row],
        [0 if value is None else value for value in values],
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-14, abs_tol=1e-9)
    return actual == expected
