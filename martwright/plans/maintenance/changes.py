"""Row-level change types reported by maintenance jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from martwright.schema import Table

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def label_changes(table: Table, df: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each row of ``df`` with its ``change`` from ``changes``, defaulting to ``unchanged``."""
    return df.join(changes.select(table.key, "change"), table.key, "left").select(
        *table.columns, coalesce("change", lit(UNCHANGED)).alias("change")
    )
