"""Resolve names to the ids of dimension rows.

Names are not unique: a product has a row per price, and a customer a row per address. A name
always resolves to its highest id, so joining by name never duplicates rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, max_by, raise_error

from martwright.functions.text import full_name
from martwright.operators.joins import join_lookup
from martwright.schema import CATEGORY, COUNTRY, CUSTOMER, PRODUCT, REGION, Table

# The export column used as the lookup key for each dimension.
NAME_COLUMN = {
    REGION: "region",
    COUNTRY: "country",
    CUSTOMER: "name",
    CATEGORY: "product_category",
    PRODUCT: "product_name",
}


def stored_name(table: Table) -> Column:
    """Return the name expression used to look up rows of the dimension ``table``."""
    name_col = NAME_COLUMN[table]
    return full_name().alias(name_col) if table is CUSTOMER else col(name_col)


def build_name_lookup(
    table: Table, dimension_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per name, with its highest id and the ``extra_cols`` of that row."""
    return dimension_df.groupBy(stored_name(table)).agg(
        F.max(table.key).alias(table.key),
        *(max_by(column, table.key).alias(column) for column in extra_cols),
    )


def with_ids(
    df: DataFrame, table: Table, dimension_df: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add the id that each row's name resolves to in ``dimension_df``, or null if unmatched."""
    return join_lookup(
        df, build_name_lookup(table, dimension_df), NAME_COLUMN[table], "left", probe
    )


def with_required_ids(
    df: DataFrame, table: Table, dimension_df: DataFrame
) -> DataFrame:
    """Add ids like :func:`with_ids`, but fail the job on an unmatched name."""
    error_message = format_string(f"no {table.name} is named '%s'", NAME_COLUMN[table])
    return with_ids(df, table, dimension_df).withColumn(
        table.key, coalesce(table.key, raise_error(error_message))
    )


def get_max_id(table: Table, df: DataFrame) -> int:
    """Return the highest primary key in ``df``, or 0 if it is empty."""
    return df.agg(coalesce(F.max(table.key), lit(0))).first()[0]
