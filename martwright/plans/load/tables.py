"""Builders that derive each mart table from the export and its parent tables.

A dimension holds the distinct combinations of its attributes, with surrogate keys assigned from 1
in attribute order. Strings are compared verbatim and sorted by code point; prices are compared
numerically.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from martwright.functions.text import name_parts
from martwright.mart import Mart
from martwright.operators.lookups import with_required_ids
from martwright.operators.ordering import with_dense_ids
from martwright.plans.load.order_lines import assign_order_ids
from martwright.plans.load.screening import (
    ValidationResult,
    validate_listings,
    validate_records,
)
from martwright.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    Table,
)
from martwright.sources.export import Export

_NATURAL_KEYS = {
    COUNTRY: ("country", "region"),
    CUSTOMER: ("first_name", "last_name", "address", "city", "country"),
}


class BuildResult(NamedTuple):
    """A table's rows and the validation result for its source items, if any."""

    rows: DataFrame
    screened: ValidationResult | None = None


def build_region(export: Export, parents: Mart) -> BuildResult:
    """Build one row per distinct region name, including the empty string."""
    return BuildResult(_build_dimension(REGION, export.records(), "region"))


def build_country(export: Export, parents: Mart) -> BuildResult:
    """Build one row per country and region, so a country in two regions gets two rows."""
    countries = _build_dimension(COUNTRY, export.records(), *_NATURAL_KEYS[COUNTRY])
    return BuildResult(
        with_required_ids(countries, REGION, parents.region).select(COUNTRY.columns)
    )


def build_customer(export: Export, parents: Mart) -> BuildResult:
    """Build one row per distinct customer name and full address."""
    records = export.raw_records().withColumns(name_parts())
    customers = _build_dimension(CUSTOMER, records, *_NATURAL_KEYS[CUSTOMER])
    return BuildResult(
        with_required_ids(customers, COUNTRY, parents.country).select(CUSTOMER.columns)
    )


def build_category(export: Export, parents: Mart) -> BuildResult:
    """Build one row per distinct category name and description."""
    return BuildResult(
        _build_dimension(CATEGORY, export.category_pairs(), *CATEGORY.values)
    )


def build_product(export: Export, parents: Mart) -> BuildResult:
    """Build one row per product name, price and category, including products never purchased."""
    listings = validate_listings(export, parents.product_category)
    products = _build_dimension(
        PRODUCT,
        listings.accepted,
        "product_name",
        "product_unit_price",
        "product_category",
        "product_category_id",
    )
    return BuildResult(products.select(PRODUCT.columns), listings)


def build_order_detail(export: Export, parents: Mart) -> BuildResult:
    """Build one row per valid purchase, without deduplicating.

    Ids are assigned in order of file, line and list position.
    """
    order_lines, validation = assign_order_ids(export, parents)
    return BuildResult(order_lines.select(ORDER_DETAIL.columns), validation)


def build_from_records(table: Table, export: Export, parents: Mart) -> BuildResult:
    """Build the country or customer dimension from only the records whose parent name resolves."""
    (parent,) = table.parents
    validation = validate_records(export, parent, parents[parent])
    valid_records = validation.accepted.withColumns(name_parts())
    dimension = _build_dimension(
        table, valid_records, *_NATURAL_KEYS[table], parent.key
    )
    return BuildResult(dimension.select(table.columns), validation)


BUILDERS: dict[Table, Callable[[Export, Mart], BuildResult]] = {
    REGION: build_region,
    COUNTRY: build_country,
    CUSTOMER: build_customer,
    CATEGORY: build_category,
    PRODUCT: build_product,
    ORDER_DETAIL: build_order_detail,
}
# Used when the parents were not built from the same export, so any name lookup may fail.
VALIDATING_BUILDERS = BUILDERS | {
    table: partial(build_from_records, table) for table in _NATURAL_KEYS
}


def _build_dimension(table: Table, source_df: DataFrame, *attributes: str) -> DataFrame:
    return with_dense_ids(
        source_df.select(*attributes).distinct(), table.key, attributes
    )
