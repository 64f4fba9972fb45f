"""Tests for model accuracy on held-out data and model behaviour on edge-case input."""

from collections import Counter, defaultdict
from itertools import islice
from math import isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when, year

from martwright.definitions import load_query_definition, with_common_terms
from martwright.plans.models import queries
from martwright.plans.models.categorization import predict_categories
from martwright.plans.models.demand import forecast_year
from martwright.plans.models.lapse import predict_lapses
from martwright.plans.models.queries import DEFAULT_CUTOFF
from martwright.plans.models.recommendations import PRIOR_PRODUCTS
from martwright.sources.dataset import read_mart
from tests.support import (
    assert_matches_sql,
    collect_rows,
    collect_sorted_rows,
    query_rows,
    write_dataset,
)


@pytest.fixture(scope="module")
def single_line(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("single"),
        mart_category=[(1, "Tools", "")],
        mart_customer=[(1, "Al", "", "", "", 1)],
        mart_product=[(1, "", "0", 1), (2, "Saw", "5", 9)],
        mart_order_detail=[(1, 1, 1, "2023-08-01", 1)],
    )


@pytest.fixture(params=["awkward", "single_line", "empty"])
def odd_dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample", "large_sample"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_segments_have_low_within_cluster_variance(spark, dataset):
    result_pdf = queries.customer_segments(spark, dataset).toPandas()
    features = np.log1p(
        result_pdf[["recency_days", "order_days", "total"]].clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = result_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_every_customer_with_orders_is_assigned_a_segment(spark, odd_dataset):
    result_df = queries.customer_segments(spark, odd_dataset).where(
        "segment BETWEEN 0 AND 4"
    )
    columns = "customer_id, recency_days, order_days, total"
    expected_sql = (
        f"SELECT {columns} FROM ({load_query_definition('customer_rfm_scores')})"
    )
    assert_matches_sql(result_df.drop("segment"), odd_dataset, expected_sql)


def test_lapse_predictions_meet_auc_threshold_and_beat_constant_baseline(
    spark, dataset
):
    result_pdf = queries.customer_lapse_prediction(spark, dataset).toPandas()
    num_lapsed = result_pdf.lapsed.sum()
    num_retained = (~result_pdf.lapsed).sum()
    rank_sum = result_pdf.lapse_probability.rank()[result_pdf.lapsed].sum()
    assert (rank_sum - num_lapsed * (num_lapsed + 1) / 2) / (
        num_lapsed * num_retained
    ) >= 0.72
    assert (
        (result_pdf.lapse_probability - result_pdf.lapsed) ** 2
    ).mean() < result_pdf.lapsed.var(ddof=0)


def test_every_active_customer_gets_a_lapse_probability(spark, odd_dataset):
    expected_sql = """
        SELECT customer_id, NOT bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31') AS lapsed
        FROM mart_order_detail JOIN mart_customer USING (customer_id)
        GROUP BY customer_id
        HAVING bool_or(order_date BETWEEN '2023-07-01' AND '2024-06-30')
    """
    result_df = queries.customer_lapse_prediction(spark, odd_dataset)
    valid_df = result_df.where("lapse_probability BETWEEN 0 AND 1").drop(
        "lapse_probability"
    )
    assert_matches_sql(valid_df, odd_dataset, expected_sql)


def test_lapse_predictions_do_not_leak_future_data(spark, sample):
    mart = read_mart(spark, sample)
    with_future_data, without_future_data = (
        dict(collect_rows(predict_lapses(source, DEFAULT_CUTOFF).drop("lapsed")))
        for source in (mart, mart.where(col("order_date") <= DEFAULT_CUTOFF))
    )
    assert with_future_data == pytest.approx(without_future_data, abs=1e-9)


@pytest.mark.parametrize(
    ("size", "share_of_error"), [("sample", 1.0), ("large_sample", 0.6)]
)
def test_forecast_beats_prior_year_average_baseline(
    spark, request, size, share_of_error
):
    dataset = request.getfixturevalue(size)
    baseline_sql = """
        SELECT product_category, sum(amount)::DOUBLE / 12 FROM category_lines
        WHERE year = 2023 GROUP BY ALL
    """
    baseline = dict(query_rows(dataset, with_common_terms(baseline_sql)))
    rows = collect_rows(queries.category_sales_forecast(spark, dataset))
    absolute_error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    assert absolute_error < share_of_error * sum(
        abs(baseline[row[0]] - row[3]) for row in rows
    )


def test_every_category_with_history_gets_twelve_finite_forecasts(spark, odd_dataset):
    expected_sql = """
        SELECT product_category, make_date(2024, month, 1) AS month_start,
               coalesce(sum(amount) FILTER (year = 2024 AND month(order_date) = month), 0)::DOUBLE
                   AS actual_total
        FROM (SELECT *, unnest(range(1, 13)) AS month FROM category_lines)
        GROUP BY product_category, month
        HAVING min(year) < 2024
    """
    result_df = queries.category_sales_forecast(spark, odd_dataset)
    assert all(isfinite(row.forecast_total) for row in result_df.collect())
    assert_matches_sql(
        result_df.drop("forecast_total"), odd_dataset, with_common_terms(expected_sql)
    )


def test_forecast_has_no_lookback_limit(spark, tmp_path):
    dataset = write_dataset(
        tmp_path,
        mart_category=[(1, "Tools", "")],
        mart_product=[(1, "Saw", "5", 1)],
        mart_order_detail=[
            (month, 1, 1, f"2020-{month:02d}-01", 9) for month in range(1, 13)
        ],
    )
    forecasts = [
        row[2] for row in collect_rows(queries.category_sales_forecast(spark, dataset))
    ]
    assert forecasts == pytest.approx([45 / 15] * 12)


def test_forecast_does_not_leak_future_data(spark, sample):
    mart = read_mart(spark, sample)
    with_future_data, without_future_data = (
        [row[2] for row in collect_sorted_rows(forecast_year(source, 2024))]
        for source in (mart, mart.where(year("order_date") < 2024))
    )
    assert with_future_data == pytest.approx(without_future_data, rel=1e-12)


def purchases(dataset, comparison_op):
    """Return each customer's purchased product ids, filtered by comparing dates to the cutoff."""
    sql = f"""
        SELECT customer_id, list(product_id) FROM customer_lines
        WHERE quantity_ordered > 0 AND order_date {comparison_op} '{DEFAULT_CUTOFF}' GROUP BY ALL
    """
    return {
        customer: set(products)
        for customer, products in query_rows(dataset, with_common_terms(sql))
    }


def recommendations(spark, dataset):
    recommended = defaultdict(list)
    for customer, rank, product in collect_sorted_rows(
        queries.product_recommendations(spark, dataset)
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    return recommended


def test_recommendation_hit_rate_beats_bestseller_baseline(spark, dataset):
    history = purchases(dataset, "<=")
    holdout = purchases(dataset, ">")
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = recommendations(spark, dataset)
    hits = 0
    baseline_hits = 0
    for customer in history.keys() & holdout.keys():
        baseline = islice((p for p in bestsellers if p not in history[customer]), 10)
        hits += not holdout[customer].isdisjoint(recommended[customer])
        baseline_hits += not holdout[customer].isdisjoint(baseline)
    assert hits > baseline_hits


def test_recommendations_match_brute_force_scoring(spark, odd_dataset, as_if_large):
    history = purchases(odd_dataset, "<=")
    recommended = recommendations(spark, odd_dataset)
    category_by_product = {
        row[0]: row[3] for row in query_rows(odd_dataset, "FROM mart_product")
    }
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_totals = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )
    assert recommended.keys() <= history.keys()
    for customer, purchased in history.items():
        customer_category_counts = Counter(
            category_by_product[product] for product in purchased
        )
        affinity = {
            category: customer_category_counts[category] / count
            + PRIOR_PRODUCTS / buyer_counts.total()
            for category, count in category_totals.items()
        }
        scores = {
            candidate: buyer_counts[candidate]
            * affinity[category_by_product[candidate]]
            for candidate in buyer_counts.keys() - purchased
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [
            scores.pop(product) for product in recommended[customer]
        ] == pytest.approx(top_scores)


def test_product_rankings_are_paginated_and_page_size_does_not_affect_results(
    spark, awkward, as_if_large, shuffled_columns, monkeypatch
):
    expected = collect_sorted_rows(queries.product_recommendations(spark, awkward))
    monkeypatch.setattr("martwright.plans.models.recommendations.PAGE", 3)
    recommendations_df = queries.product_recommendations(spark, awkward)
    customer_shuffles = [
        columns
        for columns in shuffled_columns(recommendations_df)
        if "customer_id" in columns
    ]
    assert customer_shuffles
    assert not any(columns & {"spot", "entries"} for columns in customer_shuffles)
    assert collect_sorted_rows(recommendations_df) == expected


def test_category_prediction_meets_accuracy_threshold(spark, dataset):
    rows = collect_rows(queries.product_category_prediction(spark, dataset).dropna())
    assert sum(actual == predicted for _, actual, predicted in rows) >= 0.7 * len(rows)


def test_every_product_gets_a_category_predicted_from_other_products(
    spark, odd_dataset
):
    rows = collect_sorted_rows(queries.product_category_prediction(spark, odd_dataset))
    labels_sql = """
        SELECT product_id, product_category
        FROM mart_product LEFT JOIN mart_category USING (product_category_id)
    """
    assert [row[:2] for row in rows] == sorted(query_rows(odd_dataset, labels_sql))
    for product, _, predicted in rows:
        other_labels = {row[1] for row in rows if row[0] != product} - {None}
        assert predicted in (other_labels or {None})


def test_category_prediction_does_not_leak_own_label(spark, awkward):
    mart = read_mart(spark, awkward)
    predictions = set()
    for category in (1, 3, 6, 99):
        category_col = when(col("product_id") == 3, category).otherwise(
            col("product_category_id")
        )
        relabelled_mart = mart.replacing(
            product=mart.product.withColumn("product_category_id", category_col)
        )
        predictions.add(
            predict_categories(relabelled_mart).where("product_id = 3").first()[2]
        )
    assert len(predictions) == 1


def test_unlabelled_products_do_not_affect_other_predictions(spark, sample):
    mart = read_mart(spark, sample)
    unlabelled_df = spark.range(-600, 0).select("id", lit("saw"), lit(9), lit(-1))
    extended_mart = mart.replacing(product=mart.product.union(unlabelled_df))
    assert collect_sorted_rows(predict_categories(extended_mart))[
        600:
    ] == collect_sorted_rows(predict_categories(mart))
