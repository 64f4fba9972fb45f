"""Test helpers for building synthetic corpora and comparing results with reference SQL."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import to_arrow_table, create_df

TEXT_SCHEMA = "doc_id long, text string"
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\v\f",
    "x",
    "\0",
    "İK ß É é 😀\N{NO-BREAK SPACE}中文",
    "12 + 34 ...!",
]


def words(seed: object, count: int) -> list[str]:
    """Generate seeded random words with few duplicates."""
    choice = Random(str(seed)).choice
    return [
        "".join(
            choice("bdfgklmnprstv") + choice("aeiou") for _ in range(choice([2, 3, 4]))
        )
        for _ in range(count)
    ]


def prose(seed: object, count: int) -> str:
    return " ".join(words(seed, count))


def make_near_duplicates(count: int) -> tuple[str, list[str]]:
    """Return a ``count``-line text and ``count`` copies, each adding a word to a different line."""
    lines = [prose(("line", line_no), 25) for line_no in range(count)]
    original = "\n".join(lines)
    return original, [original.replace(line, f"{line} indeed") for line in lines]


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with ids starting at 0, coalesced to two partitions."""
    return create_df(spark, enumerate(texts), TEXT_SCHEMA).coalesce(2)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables to a dataset folder and return its path. Documents are (id, text) pairs."""
    documents = tables.get("documents", [])
    tables["documents"] = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in documents
    ]
    for name, schema in TABLE_SCHEMAS.items():
        table = to_arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_agrees_with_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the DuckDB query's columns, with the same types and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query).to_arrow_table()
    actual = result.select(expected.column_names).toArrow()
    sort_key = expected.column_names[0]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
