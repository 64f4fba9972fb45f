"""Predicates for unvalidated order lines."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from martwright.schema import ORDER_DETAIL


def is_complete_line() -> Column:
    """Return whether all five order line columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in ORDER_DETAIL.columns))
