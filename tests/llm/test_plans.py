"""Tests for physical plan properties that determine how the corpus jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from martwright.llm import queries


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def smallest(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("query", [queries.license_labels, queries.secret_spans])
def test_scans_use_no_python_udfs_or_cross_joins(spark, smallest, monkeypatch, query):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(get_executed_plan(query(spark, smallest)))
    assert not re.findall(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "query",
    [queries.piece_encodings, queries.benchmark_overlap, queries.predicted_languages],
)
def test_queries_use_one_arrow_udf_pass_and_no_shuffle(spark, smallest, query):
    plan = get_executed_plan(query(spark, smallest))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
