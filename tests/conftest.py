import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support import awkward_tables
from tests.support.plans import get_plan
from touchline.operators.blocks import BLOCK_ROWS_SETTING
from touchline.session import build_session

# Default datasets for each fixture. Forest models need more rows to show predictive power.
DEFAULT_DATASETS = {"data_dir": "sf0.001,awkward", "model_dir": "sf0.01"}
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Compilation dominates the runtime of thousands of tiny jobs, so use the fast JIT tier and cache compiled code.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="the sets of tables to check on: folders of TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    for fixture, default in DEFAULT_DATASETS.items():
        if fixture in metafunc.fixturenames:
            datasets = metafunc.config.getoption("tables", None) or default
            metafunc.parametrize(fixture, datasets.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write during the test."""
    plans = []

    def record_and_write(writer, path, original_write=DataFrameWriter.parquet):
        plans.append(get_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture
def data_dir(request) -> str:
    return _resolve_data_dir(request)


@pytest.fixture
def model_dir(request) -> str:
    return _resolve_data_dir(request)


def _resolve_data_dir(request) -> str:
    """Return the requested dataset's directory. For "awkward", also set a small block size to split its skewed team."""
    if request.param == "awkward":
        request.getfixturevalue("configure")({BLOCK_ROWS_SETTING: 60})
        return request.getfixturevalue("awkward_dir")
    if request.param == "empty":
        return awkward_tables.write_tables(
            request.getfixturevalue("tmp_path_factory").mktemp("empty"), {}
        )
    return str(request.getfixturevalue("data_root") / request.param)
