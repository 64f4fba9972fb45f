"""Tests for loading a single table into a populated store, using synthetic export lines."""

import pytest

from martwright.plans.load import queries
from martwright.plans.load.job import InvalidExportError
from martwright.plans.load.screening import EXPORT_QUARANTINE
from martwright.plans.load.single_table import StaleChildrenError, load_child_table
from martwright.schema import PRODUCT
from martwright.sources.dataset import copy_mart, table_path
from martwright.sources.store import MissingTableError, TableStore
from tests.support import make_export_rows, collect_sorted_rows, write_dataset


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def listing(tmp_path):
    """Return a factory for datasets whose export lists the given (product, category) pairs.

    The mart always contains a single product, "Saw", referenced by one order line.
    """

    def make_dataset(*products):
        lines = [
            f"Al|a|b|Ard|North|{name}|{category}|Sharp|5|1|20240101"
            for name, category in products
        ]
        return write_dataset(
            tmp_path / "".join(name for name, _ in products),
            export_lines=make_export_rows({"f.tsv": lines}),
            mart_category=[(1, "Tools", "Sharp")],
            mart_product=[(1, "Saw", "5", 1)],
            mart_order_detail=[(1, 1, 1, "2024-01-01", 1)],
        )

    return make_dataset


def test_rebuild_allows_new_ids_but_rejects_reassigned_ids(spark, listing, output):
    reassigned_id_dataset = listing(("Axe", "Tools"), ("Saw", "Tools"))
    tables_before = copy_mart(spark, reassigned_id_dataset, output).tables
    with pytest.raises(
        StaleChildrenError, match="order_detail table refers to product_id 1"
    ):
        queries.dim_product(spark, reassigned_id_dataset, output)
    with pytest.raises(StaleChildrenError):
        load_child_table(
            spark, "product", table_path(reassigned_id_dataset, "export_lines"), output
        )
    assert TableStore(spark, output).tables == tables_before
    product_df = queries.dim_product(
        spark, listing(("Saw", "Tools"), ("Vice", "Tools")), output
    )
    assert collect_sorted_rows(product_df) == [(1, "Saw", 5, 1), (2, "Vice", 5, 1)]


def test_foreign_keys_resolve_only_against_stored_parent_tables(spark, listing, output):
    dataset = listing(("Mop", "Cleaning"), ("Saw", "Tools"))
    export_path = table_path(dataset, "export_lines")
    with pytest.raises(MissingTableError, match="product_category"):
        load_child_table(spark, "product", export_path, output)
    store = copy_mart(spark, dataset, output, PRODUCT.ancestors)
    parent_tables = store.tables
    with pytest.raises(InvalidExportError, match="unknown_category"):
        load_child_table(spark, "product", export_path, output, strict=True)
    assert TableStore(spark, output).version == store.version

    for _ in range(2):
        assert collect_sorted_rows(
            load_child_table(spark, "product", export_path, output)
        ) == [(1, "Saw", 5, 1)]
    store.refresh()
    assert parent_tables.items() <= store.tables.items()
    assert collect_sorted_rows(store.read(EXPORT_QUARANTINE)) == [
        ("f.tsv", 2, 1, "unknown_category", "Cleaning")
    ]
