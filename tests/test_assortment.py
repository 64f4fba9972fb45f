import pytest

from martwright.definitions import with_common_terms
from martwright.plans.analytics.queries import widest_reach_assortment
from tests.support import collect_sorted_rows, query_rows

PRODUCT_BUYERS_SQL = """
    SELECT product_id, product_name, list(customer_id) FROM customer_lines
    WHERE quantity_ordered > 0 GROUP BY ALL
"""


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_assortment_matches_greedy_max_coverage(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    products = sorted(query_rows(data_dir, with_common_terms(PRODUCT_BUYERS_SQL)))
    covered_buyers, expected = set(), []
    while len(expected) < 10 and any(
        set(buyers) - covered_buyers for *_, buyers in products
    ):
        product_id, name, buyers = max(
            products, key=lambda row: len(set(row[2]) - covered_buyers)
        )
        marginal_gain = len(set(buyers) - covered_buyers)
        covered_buyers.update(buyers)
        expected.append(
            (len(expected) + 1, product_id, name, marginal_gain, len(covered_buyers))
        )
    assert collect_sorted_rows(widest_reach_assortment(spark, data_dir)) == expected
