"""DataFrame access to the six tables of the sales mart."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame

from martwright.functions.money import line_amount
from martwright.operators.joins import join_lookup
from martwright.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    Table,
)


class Mart:
    """A read-only view of a mart. Tables are loaded lazily on first access."""

    def __init__(self, open_table: Callable[[Table], DataFrame]) -> None:
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **dfs: DataFrame) -> Mart:
        """Create a mart from DataFrames keyed by table name."""
        return cls(lambda table: dfs[table.name])

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    @property
    def region(self) -> DataFrame:
        return self[REGION]

    @property
    def country(self) -> DataFrame:
        return self[COUNTRY]

    @property
    def customer(self) -> DataFrame:
        return self[CUSTOMER]

    @property
    def product_category(self) -> DataFrame:
        return self[CATEGORY]

    @property
    def product(self) -> DataFrame:
        return self[PRODUCT]

    @property
    def order_detail(self) -> DataFrame:
        return self[ORDER_DETAIL]

    def replacing(self, **overrides: DataFrame) -> Mart:
        """Return a new mart with the named tables replaced by the given DataFrames."""
        return Mart(
            lambda table: (
                overrides[table.name] if table.name in overrides else self[table]
            )
        )

    def where(self, condition: Column) -> Mart:
        """Return a new mart with the order lines filtered by ``condition``."""
        return self.replacing(order_detail=self.order_detail.where(condition))

    def attach(self, df: DataFrame, table: Table, *columns: str | Column) -> DataFrame:
        """Inner join ``df`` to ``table`` on that table's key, adding its ``columns``.

        Handles arbitrary skew in the join key.
        """
        probe_df = self.order_detail if table in ORDER_DETAIL.parents else None
        return join_lookup(
            df, self[table].select(table.key, *columns), table.key, probe=probe_df
        )

    def label(
        self, totals_df: DataFrame, table: Table, *columns: str | Column
    ) -> DataFrame:
        """Like :meth:`attach`, for aggregates, which have few rows per key and need no salting."""
        return totals_df.join(self[table].select(table.key, *columns), table.key)

    def priced_lines(self, *product_columns: str) -> DataFrame:
        """Inner join order lines to products, adding the unit price and exact ``amount``."""
        lines_df = self.attach(
            self.order_detail, PRODUCT, "product_unit_price", *product_columns
        )
        return lines_df.withColumn("amount", line_amount())
