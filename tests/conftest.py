"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from shelfcast.session import build_session
from tests.awkward_data import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # With tiny tables, query planning and code generation dominate the runtime.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    session = build_session("shelfcast tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, list[str]]:
    """Capture the physical plan of each Parquet write, keyed by table and in write order."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def record_and_write(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        plans.setdefault(path.split("/")[-2], []).append(plan)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the smallest sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Directory of a sample dataset with enough long series to measure forecast accuracy."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables with many nulls, ties, gaps, duplicates and negatives."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory with stores, holidays, segments and requests, but empty sales tables."""
    tables = generate_edge_case_tables() | {
        "daily_sales": [],
        "sales_text": [],
        "sales_feed": [],
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
