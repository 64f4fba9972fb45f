import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from martwright import build_session
from tests.datasets import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, settings, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def shuffled_columns(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[DataFrame], list[set[str]]]:
    """Return a function listing each shuffle's columns, for a result and all prior Parquet writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def get_formatted_plan(df: DataFrame) -> str:
        return spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, path)

    def get_shuffled_columns(result: DataFrame) -> list[set[str]]:
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", "\n".join([*plans, get_formatted_plan(result)])
        )
        return [
            set(re.findall(r"(\w+)#", column_list)) for column_list in exchange_inputs
        ]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return get_shuffled_columns


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
