"""Data quality checks that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.constraints import count_violations
from martwright.plans.audit import (
    dependencies,
    export_checks,
    mart_checks,
    report_checks,
)
from martwright.schema import ORDER_DETAIL
from martwright.sources.dataset import (
    MART_FILES,
    ORDER_FEED,
    read_export,
    read_mart,
    read_table,
)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mart's constraint violations if the order feed were appended without validation."""
    mart = read_mart(spark, data_dir)
    feed = read_table(spark, data_dir, ORDER_FEED).select(ORDER_DETAIL.columns)
    violations = count_violations(
        mart.replacing(order_detail=mart.order_detail.unionByName(feed))
    )
    dataset_names = {table.name: name for table, name in MART_FILES.items()}
    return violations.replace(dataset_names, subset=["table_name"])


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's blank, short, extra-field, ragged and duplicate lines."""
    return export_checks.audit_files(read_export(spark, data_dir))


def export_field_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies between export fields to validate the schema."""
    return dependencies.measure_field_dependencies(read_export(spark, data_dir))


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names in the export that have no id in the stored dimensions."""
    return export_checks.find_unresolved_names(
        read_export(spark, data_dir), read_mart(spark, data_dir)
    )


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exported names with conflicting attributes, which a load would silently merge."""
    return export_checks.find_natural_key_conflicts(read_export(spark, data_dir))


def price_override_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue overstatement caused by applying a single price to each product."""
    return export_checks.compute_price_override_impact(read_export(spark, data_dir))


def reconcile_export_with_mart(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """List the differences between a re-exported month and its stored order lines."""
    export = read_export(spark, data_dir)
    mart = read_mart(spark, data_dir)
    return export_checks.reconcile_month(export, mart, year, month)


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines and the excess revenue they add."""
    return mart_checks.find_duplicate_order_lines(read_mart(spark, data_dir))


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dimension rows that no order line references, and that reports therefore omit."""
    return mart_checks.find_unused_dimension_rows(read_mart(spark, data_dir))


def unusual_quantities(
    spark: SparkSession, data_dir: str, factor: int = 20
) -> DataFrame:
    """Flag likely data entry errors: quantities far above the customer and product medians."""
    return mart_checks.find_quantity_outliers(
        read_mart(spark, data_dir).order_detail, factor
    )


def dangling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan foreign key values so that the missing parent rows can be restored."""
    return mart_checks.find_orphan_keys(read_mart(spark, data_dir))


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down differences between report grand totals into omitted lines and rounding."""
    return report_checks.reconcile_totals(read_mart(spark, data_dir))
