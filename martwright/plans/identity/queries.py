"""Duplicate customer detection queries that run on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.identity.duplicates import (
    identity_groups,
    find_similar_name_pairs,
)
from martwright.plans.identity.linkage import link_customers
from martwright.sources.dataset import read_export, read_mart


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: customers in the same city with identical or similar names."""
    return find_similar_name_pairs(read_mart(spark, data_dir).customer)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer rows connected by a shared name or address, and total their sales."""
    return identity_groups(read_mart(spark, data_dir))


def customer_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve stored and exported customers to one id per person.

    Accounts for typos, address changes and different people with the same name.
    """
    return link_customers(read_export(spark, data_dir), read_mart(spark, data_dir))
