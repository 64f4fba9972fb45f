"""Check each query that has a SQL definition against that definition's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.catalog import QUERIES
from martwright.definitions import list_query_definitions, load_query_definition
from tests.support import LARGE_DATA_CONF, MAX_CONCURRENT_QUERIES, assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, empty):
    """Submit all selected comparisons up front, each in its own session, and yield the futures."""
    dataset_configs = {
        "sample": (sample, {}),
        "awkward": (awkward, LARGE_DATA_CONF),
        "empty": (empty, {}),
    }

    def compare(name, dataset):
        session, (data_dir, conf) = spark.newSession(), dataset_configs[dataset]
        for key, value in conf.items():
            session.conf.set(key, value)
        assert_matches_sql(
            QUERIES[name](session, data_dir), data_dir, load_query_definition(name)
        )

    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if test.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            (params["name"], params["dataset"]): pool.submit(compare, **params)
            for params in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", list_query_definitions())
def test_query_matches_sql_definition(comparisons, name, dataset):
    comparisons[name, dataset].result()
