"""Validate export data, separating valid rows from those to quarantine.

An error row has ``file_name``, ``line_no``, ``position`` (0 for a whole line), ``reason`` and
``offending_text``. An item produces one error row for each rule it fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from martwright.operators.frames import literal_table, union_all
from martwright.operators.lookups import NAME_COLUMN, with_ids
from martwright.schema import CATEGORY, CUSTOMER, PRODUCT, Table
from martwright.sources.export import (
    LINE_KEY,
    PURCHASE_FIELDS,
    SOURCE_ORDER,
    Export,
    is_short,
    reconstruct_line_text,
    explode_items,
)
from martwright.sources.scratch import materialize
from martwright.sources.store import TableFiles, TableStore

EXPORT_QUARANTINE = "export_quarantine"
WHOLE_LINE_POSITION = 0
LINE_ERROR_REASONS = SHORT_LINE, HIDDEN_FILE = "short_line", "hidden_file"

# Error reason -> (column that is null when the rule fails, column with the offending text).
VALIDATION_RULES = {
    "bad_price": ("product_unit_price", "price_text"),
    "bad_quantity": ("quantity_ordered", "quantity_text"),
    "bad_date": ("order_date", "date_text"),
    "unknown_region": ("region_id", "region"),
    "unknown_country": ("country_id", "country"),
    "unknown_customer": ("customer_id", "name"),
    "unknown_category": ("product_category_id", "product_category"),
    "unknown_product": ("product_id", "product_name"),
}


@dataclass(frozen=True)
class ValidationResult:
    """Items annotated with their errors (null for valid items), and the error reasons checked."""

    items: DataFrame
    reasons: tuple[str, ...]

    @property
    def accepted(self) -> DataFrame:
        return self.items.where(~col("_faulty")).drop("_faulty", "_faults")

    @property
    def faults(self) -> DataFrame:
        errors = self.items.where("_faulty").select(*SOURCE_ORDER, inline("_faults"))
        return errors.where(col("reason").isNotNull())

    def if_accepted(self, value: Column) -> Column:
        """Return ``value`` for valid items, and null without evaluating it for invalid ones."""
        return when(~col("_faulty"), value)

    def materialized(self, *columns: str | Column) -> ValidationResult:
        """Materialize the source positions and ``columns`` so the export is parsed only once."""
        projected = self.items.select(*SOURCE_ORDER, *columns, "_faulty", "_faults")
        return ValidationResult(materialize(projected), self.reasons)


def validate_items(items: DataFrame, *reasons: str) -> ValidationResult:
    """Validate the items against the :data:`VALIDATION_RULES` named in ``reasons``."""
    null_checks, errors = [], []
    for reason in reasons:
        value_col, text_col = VALIDATION_RULES[reason]
        error = struct(
            lit(reason).alias("reason"), col(text_col).alias("offending_text")
        )
        null_checks.append(col(value_col).isNull())
        errors.append(when(null_checks[-1], error))
    is_invalid = reduce(or_, null_checks)
    validated = items.withColumns(
        {"_faulty": is_invalid, "_faults": when(is_invalid, array(*errors))}
    )
    return ValidationResult(validated, reasons)


def find_line_errors(export: Export) -> DataFrame:
    """Return an error row for each non-blank line with too few fields and each hidden file."""
    errors = export.lines.where(is_short()).select(
        *LINE_KEY,
        lit(WHOLE_LINE_POSITION).cast("long").alias("position"),
        lit(SHORT_LINE).alias("reason"),
        reconstruct_line_text().alias("offending_text"),
    )
    if not export.hidden_files:
        return errors
    hidden_file_errors = (
        (name, 0, WHOLE_LINE_POSITION, HIDDEN_FILE, name)
        for name in export.hidden_files
    )
    rows = (dict(zip(errors.columns, error)) for error in hidden_file_errors)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in errors.dtypes)
    return errors.union(literal_table(errors.sparkSession, rows, schema))


def stage_quarantine(
    store: TableStore, export: Export, faults: DataFrame, reasons: Sequence[str]
) -> TableFiles:
    """Stage a merge of ``faults`` into the quarantine table.

    Only existing rows for the export's files and the checked ``reasons`` are replaced.
    """
    checked_keys = export.lines.select(
        "file_name", explode(lit(list(reasons))).alias("reason")
    )
    return store.stage_merge(
        EXPORT_QUARANTINE,
        faults,
        checked_keys.union(faults.select(checked_keys.columns)),
    )


def validate_records(
    export: Export, table: Table, dimension: DataFrame
) -> ValidationResult:
    """Check that each record's region or country name resolves in ``dimension``."""
    records = with_ids(export.records(), table, dimension)
    items = records.withColumn("position", lit(WHOLE_LINE_POSITION).cast("long"))
    return validate_items(items, f"unknown_{table.name}")


def validate_listings(export: Export, categories: DataFrame) -> ValidationResult:
    """Check that each listing has a parseable price and a known category."""
    listings = with_ids(export.listings(), CATEGORY, categories)
    return validate_items(listings, "bad_price", "unknown_category")


def validate_purchases(
    export: Export, products: DataFrame, customers: DataFrame | None = None
) -> ValidationResult:
    """Check that each purchase has a parseable quantity and date, and a known product.

    If ``customers`` is given, the customer must also be known.
    """
    records = export.records()
    reasons = ["bad_quantity", "bad_date", "unknown_product"]
    if customers is not None:
        # Join before exploding the lists, while there are far fewer rows.
        records = with_ids(records, CUSTOMER, customers)
        reasons.append("unknown_customer")
    purchases = with_ids(
        explode_items(records, PURCHASE_FIELDS),
        PRODUCT,
        products,
        probe=export.purchases(),
    )
    return validate_items(purchases, *reasons)


def find_export_errors(export: Export) -> DataFrame:
    """Return every error that a full load would quarantine, without running the load."""
    listings = validate_listings(
        export, _build_name_lookup(CATEGORY, export.category_pairs())
    )
    purchases = validate_purchases(
        export, _build_name_lookup(PRODUCT, listings.accepted)
    )
    return union_all([find_line_errors(export), listings.faults, purchases.faults])


def _build_name_lookup(table: Table, source_df: DataFrame) -> DataFrame:
    """Build a stub dimension for existence checks, avoiding the cost of assigning real ids."""
    names = source_df.select(NAME_COLUMN[table]).distinct()
    return materialize(names.withColumn(table.key, lit(0)))
