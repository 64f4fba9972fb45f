"""Customer address history across successive export files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.operators.ordering import collapse_runs
from martwright.sources.export import LINE_KEY, Export

ADDRESS_COLUMNS = ("address", "city", "country")


def build_address_history(export: Export) -> DataFrame:
    """Build one version per run of a customer name's consecutive records at the same address.

    Returning to a previous address starts a new version.
    """
    records = export.records().select("name", *LINE_KEY, *ADDRESS_COLUMNS)
    return collapse_runs(records, ["name"], LINE_KEY, ADDRESS_COLUMNS).select(
        "name",
        col("run_no").alias("version_no"),
        *ADDRESS_COLUMNS,
        col("run_start.file_name").alias("first_file_name"),
        col("run_start.line_no").alias("first_line_no"),
        col("run_length").alias("record_count"),
        col("is_last_run").alias("is_current"),
    )
