"""Read and write CSV folders in a format compatible with spreadsheets and other tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write part files with headers to a new folder. File name order preserves row order."""
    double_cols = (name for name, dtype in rows.dtypes if dtype == "double")
    formatted_df = rows.withColumns(
        {name: _format_without_exponent(col(name)) for name in double_cols}
    )
    formatted_df.write.options(**CSV_OPTIONS).save(folder, "csv")


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a CSV folder, restoring empty strings that Spark reads as null (CSV has no nulls)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(folder).fillna("")


def _format_without_exponent(number: Column) -> Column:
    """Format a double without scientific notation, which Spark uses from 10M up (``1.25E7``)."""
    fixed_point = call_function("format_number", number, lit("0.0" + "#" * 16))
    return when(
        F.abs(number).between(0.001, 9_999_999), number.cast("string")
    ).otherwise(fixed_point)
