"""Column expressions for monetary amounts, which stay exact decimals until they are reported.

Floating-point sums depend on the order of addition, which is nondeterministic on a cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

CENTS_SCALE = 2
WHOLE_UNITS_SCALE = 0


def line_amount(price_col: str = "product_unit_price") -> Column:
    """Return quantity times unit price."""
    return col("quantity_ordered") * col(price_col)


def total_amount() -> Column:
    """Sum ``amount``, keeping the column name so that the result can be re-aggregated."""
    return F.sum("amount").alias("amount")


def round_amount(amount: Column | str, scale: int) -> Column:
    """Round ``amount`` half away from zero and cast it to double for reporting."""
    return F.round(amount, scale).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless ``denominator`` is positive.

    Divides as doubles, because Spark keeps only six decimal places of a high-precision quotient.
    """
    return when(
        denominator > 0,
        try_divide(numerator.cast("double"), denominator.cast("double")),
    )
