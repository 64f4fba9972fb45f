"""Tests for report results and publishing, using a small export with hand-calculated values."""

import csv
from decimal import Decimal
from glob import glob
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from martwright import read_mart
from martwright.definitions import load_query_definition
from martwright.plans.audit.queries import reconcile_report_totals
from martwright.plans.reports.adhoc import run_sql
from martwright.plans.reports.publishing import MEASURES, Publication, load_and_publish
from martwright.plans.reports.queries import publish_reports
from martwright.plans.reports.sales import Reports
from martwright.sources.files import Folder
from martwright.sources.store import StoreError
from tests.datasets import SMALL_EXPORT
from tests.support import (
    assert_matches_sql,
    collect_rows,
    collect_sorted_rows,
    query_arrow_table,
    write_dataset,
    write_text_files,
)

EXPECTED_ROWS = {
    "customer_order_lines": [
        ("Dee O'Hara", "Tea", "2020-12-31", 2.5, 3, 7.5),
        ("Dee O'Hara", "Jam", "2021-01-02", 10.2, 1, 10.2),
    ],
    "customer_total": [("Dee O'Hara", 17.7)],
    "sales_by_customer": [
        ("Ana de Sa", 40.8),
        ("Dee O'Hara", 17.7),
        ("Bo Lund", 15.2),
        ("Kit ", 14.9),
    ],
    "sales_by_region": [("South", 58.5), ("North", 30.1)],
    "sales_by_country": [
        ("Portugal", 41.0),
        ("Italy", 18.0),
        ("Norway", 15.0),
        ("Sweden", 15.0),
    ],
    # Norway and Sweden tie only after rounding.
    "country_rank_in_region": [
        ("North", "Norway", 15.0, 1),
        ("North", "Sweden", 15.0, 1),
        ("South", "Portugal", 41.0, 1),
        ("South", "Italy", 18.0, 2),
    ],
    "top_country_per_region": [
        ("North", "Norway", 15.0, 1),
        ("South", "Portugal", 41.0, 1),
    ],
    "customer_quarterly_sales": [
        ("Q1", 2020, 2, 15.0),
        ("Q1", 2020, 4, 15.0),
        ("Q2", 2020, 1, 41.0),
        ("Q4", 2020, 3, 8.0),
        ("Q1", 2021, 3, 10.0),
    ],
    "top_customers_per_quarter": [
        ("Q1", 2020, 2, 15.0, 1),
        ("Q1", 2020, 4, 15.0, 1),
        ("Q2", 2020, 1, 41.0, 1),
        ("Q4", 2020, 3, 8.0, 1),
        ("Q1", 2021, 3, 10.0, 1),
    ],
    # April's two order lines of 20.40 are each rounded down, so the total is 40 rather than 41.
    "monthly_sales_rank": [
        ("April", 40.0, 1),
        ("January", 26.0, 2),
        ("February", 15.0, 3),
        ("December", 8.0, 4),
    ],
    # Bo has two ten-day gaps, Ana has two order lines on the same day, and Kit has only one line.
    "longest_order_gap": [
        (2, "Bo", "Lund", "Norway", "2020-01-15", "2020-01-05", 10.0),
        (3, "Dee", "O'Hara", "Italy", "2021-01-02", "2020-12-31", 2.0),
        (1, "Ana", "de Sa", "Portugal", "2020-04-01", "2020-04-01", 0.0),
    ],
}


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    export_path = write_text_files(output_dir / "export", SMALL_EXPORT)
    load_and_publish(spark, export_path, str(output_dir), "Dee O'Hara")
    return output_dir


@pytest.fixture
def mart(spark, output):
    return read_mart(spark, str(output / "mart"))


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_published_csv_contains_expected_rows_in_order(spark, output, name):
    publication = Publication(spark, str(output / "reports"))
    published_rows = []
    for part_file in sorted(output.glob(f"reports/current/{name}/*.csv")):
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == publication.read(name).columns
        published_rows += rows
    assert published_rows == [list(map(str, row)) for row in EXPECTED_ROWS[name]]


@pytest.mark.parametrize("name", ["Nobody", "dee o'hara", "x' OR '1'='1"])
def test_unknown_customer_name_returns_no_rows(mart, name):
    assert Reports(mart).customer_order_lines(name).isEmpty()
    assert Reports(mart).customer_total(name).isEmpty()


def test_single_word_name_matches_without_trailing_space(mart):
    assert collect_rows(Reports(mart).customer_total("Kit")) == [("Kit ", 14.9)]


def test_tied_customers_share_rank_but_tied_months_do_not(spark, tmp_path):
    quantities = [9, 8, 7, 6, 5, 5, 4]
    lines = [(n, n, 1, "2024-02-01", quantity) for n, quantity in enumerate(quantities)]
    lines.append((99, 1, 1, "2023-07-01", sum(quantities)))
    dataset = write_dataset(
        tmp_path, mart_order_detail=lines, mart_product=[(1, "Saw", "1", 1)]
    )
    reports = Reports(read_mart(spark, dataset))
    assert [row[4] for row in collect_rows(reports.top_customers_per_quarter())] == [
        1,
        1,
        2,
        3,
        4,
        5,
        5,
    ]
    assert collect_rows(reports.monthly_sales_rank()) == [
        ("February", 44, 1),
        ("July", 44, 2),
    ]


@pytest.mark.parametrize("dataset", ["awkward", "sample", "empty"])
def test_publish_reports_is_idempotent(spark, request, tmp_path, dataset):
    data_dir = request.getfixturevalue(dataset)
    publish_reports(spark, data_dir, str(tmp_path))
    summary_df = publish_reports(spark, data_dir, str(tmp_path))
    publication = Publication(spark, str(tmp_path))
    expected = []
    part_files = glob(f"{tmp_path}/**/*.csv", recursive=True)
    assert {Path(path).parent for path in part_files} == {
        tmp_path / "current" / n for n in EXPECTED_ROWS
    }
    for name in EXPECTED_ROWS:
        assert_matches_sql(
            publication.read(name), data_dir, load_query_definition(name), ordered=False
        )
        report = query_arrow_table(data_dir, load_query_definition(name))
        (measure,) = set(MEASURES) & set(report.column_names)
        total = sum(Decimal(repr(value)) for value in report[measure].to_pylist())
        expected.append((name, report.num_rows, pytest.approx(float(total), rel=1e-14)))
    assert collect_sorted_rows(summary_df) == sorted(expected)


def test_failed_publish_preserves_previous_reports(spark, output, empty, monkeypatch):
    original_rename = Folder.rename
    files_before = set(output.glob("reports/current/*/*"))
    monkeypatch.setattr(
        Folder,
        "rename",
        lambda *args: "draft" not in args[1] and original_rename(*args),
    )
    with pytest.raises(StoreError, match="could not be made current"):
        publish_reports(spark, empty, str(output / "reports"))
    assert set(output.glob("reports/current/*/*")) == files_before


def test_bound_parameters_prevent_sql_injection(mart):
    statement = "SELECT city FROM customer WHERE last_name = :name"
    assert collect_rows(run_sql(mart, statement, {"name": "O'Hara"})) == [("Rome",)]
    assert run_sql(mart, statement, {"name": "x' OR '1'='1"}).isEmpty()


def test_run_sql_supports_pascal_case_identifiers(mart):
    statement = """
        SELECT FirstName || ' ' || LastName, SUM(QuantityOrdered) FROM OrderDetail od
        JOIN Customer c ON od.CustomerID = c.CustomerID
        WHERE CAST(SUBSTR(OrderDate, 1, 4) AS INTEGER) = 2021 GROUP BY 1
    """
    assert collect_rows(run_sql(mart, statement, pascal_case=True)) == [
        ("Dee O'Hara", 1)
    ]


@pytest.mark.parametrize(
    "statement", ["SELEC 1", "SELECT nothing FROM region", "SELECT :unbound"]
)
def test_invalid_sql_raises_analysis_exception(mart, statement):
    with pytest.raises(AnalysisException):
        run_sql(mart, statement)


def test_reconciliation_accounts_for_grand_total_differences(spark, tmp_path):
    dataset = write_dataset(
        tmp_path,
        mart_region=[(1, "North")],
        mart_country=[(1, "Ard", 1), (2, "Without region", 9)],
        mart_customer=[
            (n, "Al", "", "", "", country_id)
            for n, country_id in [(1, 1), (2, 2), (3, 9)]
        ],
        mart_product=[(1, "Saw", "10.204", 1)],
        mart_order_detail=[(n, 1 + n // 2, 1, "2024-01-01", 1) for n in range(8)],
    )
    assert collect_sorted_rows(reconcile_report_totals(spark, dataset)) == [
        ("customer_quarterly_sales", 81.632, 0, -1.632, 80),
        ("monthly_sales_rank", 81.632, 0, -1.632, 80),
        ("sales_by_country", 81.632, 40.816, -0.816, 40),
        ("sales_by_customer", 81.632, 20.408, 0.006, 61.23),
        ("sales_by_region", 81.632, 61.224, 0.002, 20.41),
    ]
