"""Tests for the editable SQL versions of the reports."""

import pytest

from martwright import read_mart
from martwright.definitions import load_query_definition
from martwright.plans.reports.adhoc import run_sql
from martwright.plans.reports.publishing import MEASURES
from martwright.plans.reports.queries import DEFAULT_CUSTOMER, editable_report_sql
from martwright.plans.reports.statements import REPORT_NAMES, build_report_sql
from tests.support import (
    assert_matches_sql,
    settings,
    collect_sorted_rows,
    query_rows,
    write_dataset,
)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("name", REPORT_NAMES)
def test_report_sql_matches_query_definition(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    report_df = run_sql(
        read_mart(spark, data_dir), build_report_sql(name), {"name": DEFAULT_CUSTOMER}
    )
    assert_matches_sql(report_df, data_dir, load_query_definition(name))


def test_edited_sql_matches_report_on_filtered_mart(spark, sample):
    filter_cte = "WITH mart_order_detail AS (FROM main.mart_order_detail WHERE quantity_ordered > 0)"
    measure_expr = f"COLUMNS('^({'|'.join(MEASURES)})$')::DECIMAL(38, 2)"
    rows = editable_report_sql(spark, sample).collect()
    assert len({(row.report, row.edition) for row in rows}) == len(rows) == 22
    for report, edition, *totals in rows:
        statement = f"SELECT count(*), sum({measure_expr})::DOUBLE FROM ({load_query_definition(report)})"
        (expected,) = query_rows(sample, filter_cte * (edition == "edited") + statement)
        assert totals == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize("broadcast_threshold", ["10m", -1])
def test_report_statements_reuse_order_line_scans(spark, sample, broadcast_threshold):
    planner_conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, planner_conf):
        plan = (
            editable_report_sql(spark, sample)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert (
        sum("order_date#" in scan or "quantity_ordered#" in scan for scan in scans)
        == 2 * 4
    )


def test_null_and_duplicate_keys_follow_standard_join_semantics(spark, tmp_path):
    # Synthetic data: a duplicate customer, a customer with a null ID, and order lines with nulls.
    customers = [(1, "Al"), (1, "Al"), (0, "Bo"), (None, "Al")]
    dataset = write_dataset(
        tmp_path,
        mart_region=[(1, "North")],
        mart_country=[(1, "Sweden", 1)],
        mart_customer=[(*customer, "Berg", "", "", 1) for customer in customers],
        mart_product=[(1, "Saw", "0.3", 1)],
        mart_order_detail=[
            (1, 1, 1, "2023-02-01", 1),
            (2, 1, 1, None, 1),
            (3, None, 1, "2023-02-01", 100),
            (4, 0, 1, "2023-08-01", None),
            (5, 1, None, "2023-08-01", 7),
        ],
    )
    expected = {
        "customer_total": [("Al Berg", 1.2)],
        "sales_by_customer": [("Al Berg", 0.6), ("Al Berg", 0.6), ("Bo Berg", None)],
        "sales_by_region": [("North", 1.2)],
        "country_rank_in_region": [("North", "Sweden", 1, 1)],
        "customer_quarterly_sales": [
            ("Q1", 2023, 1, 0),
            ("Q1", 2023, None, 30),
            ("Q3", 2023, 0, None),
            (None, None, 1, 0),
        ],
    }
    mart = read_mart(spark, dataset)
    for name, rows in expected.items():
        assert (
            collect_sorted_rows(
                run_sql(mart, build_report_sql(name), {"name": "Al Berg"})
            )
            == rows
        )


def test_unknown_report_name_raises_value_error():
    with pytest.raises(ValueError, match="no report named"):
        build_report_sql("nothing")
