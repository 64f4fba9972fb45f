"""Approximate queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.estimates import sketches
from martwright.sources.dataset import read_export, read_mart
from martwright.sources.store import TableStore

BUYER_SKETCHES = "monthly_buyer_sketches"


def approx_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each export field, to size the dimensions before a load."""
    return sketches.profile_export(read_export(spark, data_dir))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent product names in a raw export, with estimated counts."""
    return sketches.frequent_products(read_export(spark, data_dir), min_share)


def approx_active_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per category to ``output`` and estimate distinct buyers."""
    monthly_sketches = sketches.build_monthly_buyer_sketches(read_mart(spark, data_dir))
    stored_sketches = TableStore(spark, output).create(
        BUYER_SKETCHES, monthly_sketches, replace=True
    )
    return sketches.estimate_active_buyers(stored_sketches)


def approx_order_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the days between orders, per country."""
    return sketches.estimate_order_gap_quantiles(read_mart(spark, data_dir))
