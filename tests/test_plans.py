"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from martwright.catalog import QUERIES
from martwright.operators.joins import join_lookup
from martwright.plans.reports import queries as reports
from martwright.sources.dataset import read_mart
from martwright.sources.scratch import materialize
from tests.support import MAX_CONCURRENT_QUERIES, settings

# Matches Python UDF evaluation, grouped pandas operations and cross joins.
UNSCALABLE_OPERATOR_PATTERN = "EvalPython|InPandas|CartesianProduct|NestedLoopJoin"
SINGLE_PARTITION_WINDOW_PATTERN = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
# Queries whose unpartitioned windows have bounded input: one row per month, calendar day or
# range partition.
BOUNDED_GLOBAL_WINDOWS = {
    "monthly_sales_rank",
    "publish_reports",
    "editable_report_sql",
    "customer_abc_classes",
    "customer_rfm_scores",
}


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, monkeypatch):
    """Return a function that runs queries and collects the plans of their results and writes."""
    write_plans = []

    def wrap_write(write_method):
        def record_and_write(writer, *args, **kwargs):
            write_plans.append(plan_of(writer._df))
            write_method(writer, *args, **kwargs)

        return record_and_write

    def collect_plans(names, data_dir):
        with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            results = list(pool.map(lambda name: QUERIES[name](spark, data_dir), names))
        return [*map(plan_of, results), *write_plans]

    for method in ("parquet", "save", "text"):
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
        )
    return collect_plans


@pytest.mark.parametrize(
    ("names", "forbidden"),
    [
        (BOUNDED_GLOBAL_WINDOWS, UNSCALABLE_OPERATOR_PATTERN),
        (
            QUERIES.keys() - BOUNDED_GLOBAL_WINDOWS,
            f"{UNSCALABLE_OPERATOR_PATTERN}|{SINGLE_PARTITION_WINDOW_PATTERN}",
        ),
    ],
    ids=["with bounded windows", "all others"],
)
def test_plans_contain_no_unscalable_operators(plans_of, data_root, names, forbidden):
    for plan in plans_of(names, str(data_root / "sf0.001")):
        assert not re.findall(forbidden, plan)


def test_tables_above_threshold_are_not_broadcast(plans_of, awkward, as_if_large):
    plans = plans_of(
        ["sales_by_region", "longest_order_gap", "renumber_mart_keys"], awkward
    )
    broadcast_scans = re.findall(
        r"BroadcastExchange.*\n(?:.*\n)*?.*FileScan (.*)", "\n".join(plans)
    )
    assert broadcast_scans
    assert all(
        "_pieces" in scan for scan in broadcast_scans
    ), "only the list of hot keys may be"


def test_small_batch_join_does_not_shuffle_large_dimension(spark, large_sample):
    batch_df = materialize(spark.range(10, numPartitions=1).toDF("customer_id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = plan_of(
            join_lookup(
                batch_df, read_mart(spark, large_sample).customer, "customer_id"
            )
        )
    assert "Exchange hashpartitioning" not in plan


def test_customer_order_lines_pushes_down_customer_filter(spark, sample):
    lines_df = reports.customer_order_lines(spark, sample)
    lines_df.collect()
    plan = spark._jvm.PythonSQLUtils.explainString(
        lines_df._jdf.queryExecution(), "formatted"
    )
    assert re.search(
        r"mart_order_detail.*\nPushedFilters: .*EqualTo\(customer_id,", plan
    )


def test_customer_total_pushes_down_id_range_of_matching_customers(spark, sample):
    total_df = reports.customer_total(spark, sample)
    plan = spark._jvm.PythonSQLUtils.explainString(
        total_df._jdf.queryExecution(), "formatted"
    )
    assert re.search(
        r"mart_order_detail.*\nPushedFilters: .*LessThanOrEqual\(customer_id,", plan
    )


def test_region_semi_join_runs_before_aggregation(spark, sample, as_if_large):
    plan = plan_of(reports.adhoc_sql(spark, sample))
    assert plan.rindex("Aggregate") < plan.index("LeftSemi")


def test_report_prunes_unused_columns(spark, sample):
    plan = plan_of(reports.longest_order_gap(spark, sample))
    assert "ReadSchema: struct<customer_id:bigint,order_date:date>" in plan


def test_top_customers_applies_window_group_limit_before_shuffle(spark, sample):
    plan = plan_of(reports.top_customers_per_quarter(spark, sample))
    assert re.search(
        r"hashpartitioning\(quarter_index.*\n.*WindowGroupLimit.*Partial", plan
    )
