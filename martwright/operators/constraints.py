"""Primary key, not-null and foreign key checks, since Parquet does not enforce constraints."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from martwright.mart import Mart
from martwright.operators.frames import literal_table, union_all
from martwright.schema import MART_TABLES, Table

PRIMARY_KEY = "primary_key"
NOT_NULL = "not_null"
FOREIGN_KEY = "foreign_key"


class ConstraintError(Exception):
    """Raised when a mart violates its declared constraints."""


class Constraint(NamedTuple):
    table_name: str
    constraint_kind: str
    column_name: str


CONSTRAINTS = [
    Constraint(table.name, kind, column)
    for table in MART_TABLES
    for kind, columns in (
        (PRIMARY_KEY, [table.key]),
        (NOT_NULL, table.columns),
        (FOREIGN_KEY, [parent.key for parent in table.parents]),
    )
    for column in columns
]


def count_violations(mart: Mart) -> DataFrame:
    """Return one row per constraint with its number of ``violations``.

    For a primary key, this is the number of duplicate rows beyond the first for each value. Null
    keys count against the not-null constraint only.
    """
    constraints_df = literal_table(
        mart.order_detail.sparkSession,
        (
            {"check": check_id, **constraint._asdict()}
            for check_id, constraint in enumerate(CONSTRAINTS)
        ),
        "check int, table_name string, constraint_kind string, column_name string",
    )
    violations_df = _count_violations_by_check(mart, MART_TABLES)
    return constraints_df.join(broadcast(violations_df), "check", "left").select(
        *Constraint._fields, coalesce("violations", lit(0)).alias("violations")
    )


def require_constraints(mart: Mart, tables: Sequence[Table] = MART_TABLES) -> None:
    """Raise :class:`ConstraintError` if any of the mart's ``tables`` violates a constraint."""
    counts = sorted(_count_violations_by_check(mart, tables).collect())
    failures = [(*CONSTRAINTS[check_id], count) for check_id, count in counts if count]
    if failures:
        raise ConstraintError(
            "; ".join(
                f"{table}.{column} {kind}: {count}"
                for table, kind, column, count in failures
            )
        )


def _count_violations_by_check(mart: Mart, tables: Sequence[Table]) -> DataFrame:
    null_violation_dfs = [
        _count_null_violations(table, mart[table]) for table in tables
    ]
    violations_df = union_all(
        [_count_key_violations(mart, tables), *null_violation_dfs]
    )
    return violations_df.groupBy("check").agg(F.sum("violations").alias("violations"))


def _get_check_id(table: Table, kind: str, column: str) -> int:
    """Return a constraint's integer id, which is cheaper to shuffle than its name."""
    return CONSTRAINTS.index(Constraint(table.name, kind, column))


def _count_null_violations(table: Table, df: DataFrame) -> DataFrame:
    """Emit one violation per null value. Filter pushdown skips row groups that have no nulls."""
    is_null = {column: col(column).isNull() for column in table.columns}
    failed_checks = (
        when(condition, _get_check_id(table, NOT_NULL, column))
        for column, condition in is_null.items()
    )
    return (
        df.where(reduce(or_, is_null.values()))
        .select(
            explode(array(*failed_checks)).alias("check"), lit(1).alias("violations")
        )
        .where(col("check").isNotNull())
    )


def _count_key_violations(mart: Mart, tables: Sequence[Table]) -> DataFrame:
    """Count duplicate primary keys and orphaned foreign keys in a single aggregation.

    Partial aggregation collapses hot keys before the shuffle. Primary keys are packed into 64-bit
    bitmaps, so dense id ranges collapse as well.
    """

    def select_keys(table: Table, column: str, check_id: int, role: str) -> DataFrame:
        role_flags = (
            f"{int(name == role)} AS {name}" for name in ("own", "child", "parent")
        )
        key, bit = (
            (f"{column} >> 6", f"1L << int({column} & 63)")
            if role == "own"
            else (column, 0)
        )
        key_exprs = f"{check_id} AS check", f"{key} AS key", f"{bit} AS bit"
        return mart[table].selectExpr(*key_exprs, *role_flags)

    key_dfs = []
    for table in tables:
        key_dfs.append(
            select_keys(
                table, table.key, _get_check_id(table, PRIMARY_KEY, table.key), "own"
            )
        )
        for parent in table.parents:
            check_id = _get_check_id(table, FOREIGN_KEY, parent.key)
            key_dfs.append(select_keys(table, parent.key, check_id, "child"))
            key_dfs.append(select_keys(parent, parent.key, check_id, "parent"))
    duplicate_count = F.sum("own") - bit_count(bit_or("bit"))
    orphan_count = when(F.sum("parent") == 0, F.sum("child")).otherwise(0)
    return (
        union_all(key_dfs)
        .where(col("key").isNotNull())
        .groupBy("check", "key")
        .agg((duplicate_count + orphan_count).alias("violations"))
        .drop("key")
    )
