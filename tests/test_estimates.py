"""Check that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from martwright.definitions import with_common_terms
from martwright.plans.estimates import queries
from tests.support import (
    make_export_rows,
    collect_rows,
    collect_sorted_rows,
    query_rows,
    write_dataset,
)


def make_high_cardinality_export(repeats):
    """Generate export rows with a few heavy hitters and more products than the sketches hold."""
    products = [f"P{n % 7 if n % 20 == 0 else n}" for n in range(120_000)]
    lines = [
        f"A|b|c|d|e|{';'.join(products[n::300])}|g|h|1|1|20240101" for n in range(300)
    ]
    return make_export_rows({"f.tsv": lines + lines[::-1] * repeats})


@pytest.fixture(scope="module")
def varied(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("varied"), export_lines=make_high_cardinality_export(0)
    )


@pytest.fixture(params=["large_sample", "awkward", "varied", "empty"])
def dataset(request):
    return request.getfixturevalue(request.param)


def get_field_values(data_dir):
    counts_by_field = [Counter() for _ in range(11)]
    for (fields,) in query_rows(
        data_dir, with_common_terms("SELECT fields FROM records")
    ):
        for index, counts in enumerate(counts_by_field):
            counts.update(fields[index].split(";") if index >= 5 else [fields[index]])
    return counts_by_field


def test_export_profile(spark, dataset):
    assert collect_sorted_rows(queries.approx_export_profile(spark, dataset)) == [
        (field_no, counts.total(), counts[""], pytest.approx(len(counts), rel=0.03))
        for field_no, counts in enumerate(get_field_values(dataset), start=1)
    ]


def test_duplicate_records_do_not_change_distinct_estimates(spark, varied, tmp_path):
    duplicated_dir = write_dataset(
        tmp_path, export_lines=make_high_cardinality_export(2)
    )
    baseline_df, duplicated_df = (
        queries.approx_export_profile(spark, path) for path in (varied, duplicated_dir)
    )
    columns = ["field_no", "distinct_estimate"]
    assert collect_sorted_rows(baseline_df.select(columns)) == collect_sorted_rows(
        duplicated_df.select(columns)
    )


def test_frequent_products(spark, dataset):
    counts = get_field_values(dataset)[5]
    total = counts.total()
    estimates = collect_rows(queries.approx_frequent_products(spark, dataset))
    assert {name for name in counts if counts[name] >= 0.005 * total} <= {
        r[0] for r in estimates
    }
    for name, estimate, reported_total in estimates:
        assert reported_total == total
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_active_buyers(spark, dataset):
    exact_sql = """
        SELECT product_category, period, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *, unnest([strftime(order_date, '%Y-%m'), year::VARCHAR, 'all']) AS period
            FROM category_lines
        )
        GROUP BY ALL
    """
    assert collect_sorted_rows(queries.approx_active_buyers(spark, dataset)) == [
        (*row, pytest.approx(buyer_count, rel=0.05, abs=2))
        for *row, buyer_count in sorted(
            query_rows(dataset, with_common_terms(exact_sql))
        )
    ]


def test_order_gap_quantiles(spark, dataset):
    exact_sql = """
        SELECT country, list(gap ORDER BY gap)
        FROM (
            SELECT *, order_date - lag(order_date)
                OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
            FROM mart_order_detail
        )
        JOIN mart_customer USING (customer_id) JOIN mart_country USING (country_id)
        WHERE gap > 0
        GROUP BY country
    """
    gaps_by_country = dict(query_rows(dataset, exact_sql))
    estimates = collect_rows(queries.approx_order_gap_quantiles(spark, dataset))
    assert sorted(row[0] for row in estimates) == sorted(gaps_by_country)
    for country, count, *quantiles in estimates:
        gaps = gaps_by_country[country]
        assert count == len(gaps)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in gaps
            assert bisect_left(gaps, quantile) <= (probability + 0.005) * count + 1
            assert bisect_right(gaps, quantile) >= (probability - 0.005) * count - 1
