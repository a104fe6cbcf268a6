"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast import Warehouse, build_session
from tests import made_up, odd_data


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to a realistic dataset with about 120 series."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return odd_data.generate_tables()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, odd_tables) -> str:
    """Path to small multi-file tables that cover every kind of data quality issue."""
    return made_up.write_folder(tmp_path_factory.mktemp("odd"), files=3, **odd_tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Path to a dataset in which only the calendar has rows."""
    return made_up.write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
