"""Run ad hoc Spark SQL against the mart."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.mart import Mart
from martwright.schema import MART_TABLES

# Filter by region first. No aggregation reuses the customer or product join's partitioning, so
# adaptive query execution can split skewed customer or product keys across tasks.
REGION_SALES_BY_CATEGORY = """
WITH residents AS (
    SELECT customer_id
    FROM region JOIN country USING (region_id) JOIN customer USING (country_id)
    WHERE region = :region
),
buyers AS (
    SELECT product_category, customer_id, count(*) AS line_count,
           sum(quantity_ordered * product_unit_price) AS amount
    FROM order_detail
    LEFT SEMI JOIN residents USING (customer_id)
    JOIN product USING (product_id)
    JOIN product_category USING (product_category_id)
    GROUP BY product_category, customer_id
)
SELECT product_category, sum(line_count) AS line_count, count(*) AS customer_count,
       CAST(round(sum(amount), 2) AS DOUBLE) AS total
FROM buyers
GROUP BY product_category
"""


def register_views(mart: Mart, pascal_case: bool = False) -> None:
    """Register the six mart tables as temporary views in their Spark session.

    With ``pascal_case``, views and columns are named like ``OrderDetail.CustomerID`` instead of
    ``order_detail.customer_id``, to support statements that use that convention.
    """
    format_name = _to_pascal_case if pascal_case else str
    for table in MART_TABLES:
        columns = (col(column).alias(format_name(column)) for column in table.columns)
        mart[table].select(*columns).createOrReplaceTempView(format_name(table.name))


def run_sql(
    mart: Mart,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    pascal_case: bool = False,
) -> DataFrame:
    """Run a SQL statement, binding its ``:name`` parameter markers to ``parameters``.

    Values are never interpolated into the SQL. Spark errors for invalid SQL propagate unchanged.
    """
    register_views(mart, pascal_case)
    return mart.order_detail.sparkSession.sql(statement, args=dict(parameters or {}))


def _to_pascal_case(name: str) -> str:
    return "".join("ID" if word == "id" else word.title() for word in name.split("_"))
