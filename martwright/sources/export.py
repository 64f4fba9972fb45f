"""Parse the denormalized export: one customer per line, with purchases in parallel lists.

Line 1 of each file is a header. All other lines are trimmed and split on tabs, with no quote
handling. Each is classified as *blank*, *short* (fewer than eleven fields) or a *record*. A
record's lists may differ in length, so each item type is truncated to its shortest required list:

* a *category pair* requires a category and a description;
* a *listing* requires a product, a category and a price;
* a *purchase* requires a product, a quantity and a date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, spark_partition_id, split

from martwright.functions.parsing import parse_date, parse_price, parse_quantity
from martwright.functions.text import clean_name, strip
from martwright.operators.frames import with_columns_evaluated_once
from martwright.operators.lists import explode_lists
from martwright.schema import EXPORT_FIELDS, FIELD_SEPARATOR, LIST_FIELDS
from martwright.sources.scratch import materialize

LINE_KEY = ("file_name", "line_no")
SOURCE_ORDER = (*LINE_KEY, "position")
# Column identifying a block of consecutive lines that a single task reads in order.
BLOCK = "block"

CATEGORY_FIELDS = ("product_category", "product_category_description")
LISTING_FIELDS = ("product_name", "product_category", "product_unit_price")
PURCHASE_FIELDS = ("product_name", "quantity_ordered", "order_date")

# Maps each typed list field to its raw text column and its parser.
_TYPED_LISTS = {
    "product_unit_price": ("price_text", parse_price),
    "quantity_ordered": ("quantity_text", parse_quantity),
    "order_date": ("date_text", parse_date),
}


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into the eleven fields and ``extra_fields``. Missing fields are null."""
    field_names = (*EXPORT_FIELDS, "extra_fields")
    fields = split(strip("line_text"), FIELD_SEPARATOR, len(field_names))
    return (
        with_columns_evaluated_once(lines, _fields=fields)
        .withColumns(
            {name: get("_fields", index) for index, name in enumerate(field_names)}
        )
        .drop("line_text", "_fields")
    )


def reconstruct_line_text() -> Column:
    """Concatenate the split fields back into a single line."""
    return concat_ws(FIELD_SEPARATOR, *EXPORT_FIELDS, "extra_fields")


def follows_header() -> Column:
    return col("line_no") > 1


def is_record() -> Column:
    return follows_header() & col(EXPORT_FIELDS[-1]).isNotNull()


def is_blank() -> Column:
    return follows_header() & (col(EXPORT_FIELDS[0]) == "")


def is_short() -> Column:
    return (
        follows_header()
        & col(EXPORT_FIELDS[-1]).isNull()
        & (col(EXPORT_FIELDS[0]) != "")
    )


def explode_items(
    records: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Explode to one row per ``position`` in all ``required`` lists, keeping non-list columns.

    Prices, quantities and dates are parsed, and are null if invalid or past the end of an
    ``optional`` list. Raw values are kept as ``price_text``, ``quantity_text`` and ``date_text``.
    """
    passthrough_cols = [
        column for column in records.columns if column not in LIST_FIELDS
    ]
    exploded_df = explode_lists(records, required, passthrough_cols, optional)
    typed_fields = {
        name: _TYPED_LISTS[name]
        for name in (*required, *optional)
        if name in _TYPED_LISTS
    }
    if not typed_fields:
        return exploded_df
    return with_columns_evaluated_once(
        exploded_df.withColumnsRenamed(
            {name: raw_col for name, (raw_col, _) in typed_fields.items()}
        ),
        **{
            name: parse(col(raw_col)) for name, (raw_col, parse) in typed_fields.items()
        },
    )


@dataclass(frozen=True)
class Export:
    """Lazy views of an export. ``lines`` holds every line, split by :func:`split_fields`.

    ``hidden_files`` lists files in the export folder that Spark skips because of their names.
    """

    lines: DataFrame
    hidden_files: tuple[str, ...] = ()

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Export:
        """Build an export from batch or streaming ``(file_name, line_no, line_text)`` rows."""
        return cls(split_fields(lines))

    def materialized(self, reader_session: SparkSession | None = None) -> Export:
        """Materialize the split lines in columnar format, for jobs that scan them repeatedly."""
        return replace(self, lines=materialize(self.lines.drop(BLOCK), reader_session))

    def in_blocks(self) -> Export:
        """Return the export with a ``BLOCK`` column, for single-pass processing.

        Exports read from text files already have one. A table of lines is unordered, so it is
        range-partitioned and sorted first.
        """
        if BLOCK in self.lines.columns:
            return self
        sorted_df = self.lines.repartitionByRange(*LINE_KEY).sortWithinPartitions(
            *LINE_KEY
        )
        return replace(self, lines=sorted_df.withColumn(BLOCK, spark_partition_id()))

    def raw_records(self, *extra_cols: str) -> DataFrame:
        """Return each record's file name, line number and eleven unmodified fields."""
        return self.lines.where(is_record()).select(
            *LINE_KEY, *EXPORT_FIELDS, *extra_cols
        )

    def records(self, *extra_cols: str) -> DataFrame:
        """Return the records with whitespace in ``name`` normalized for use as a lookup key."""
        return self.raw_records(*extra_cols).withColumn("name", clean_name())

    def category_pairs(self) -> DataFrame:
        return explode_items(self.records(), CATEGORY_FIELDS)

    def listings(self, optional: Sequence[str] = ()) -> DataFrame:
        return explode_items(self.records(), LISTING_FIELDS, optional)

    def purchases(self, optional: Sequence[str] = ()) -> DataFrame:
        return explode_items(self.records(), PURCHASE_FIELDS, optional)
