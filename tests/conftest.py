"""Shared fixtures for the Spark session and sample data directories."""

import os
import uuid

import pytest

from leadloom.session import get_session
from tests.support import LARGE_DATA_PLANS, settings

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # The tests run thousands of tiny queries, for which the JVM's optimizing compiler costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_data_plans(spark):
    """Force small test inputs to use the query plans intended for large datasets."""
    with settings(spark, LARGE_DATA_PLANS):
        yield


@pytest.fixture
def namespace(spark, tmp_path):
    """Create a unique namespace in the session catalog, with its tables stored under `tmp_path/catalog`."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/catalog'")
    return name


@pytest.fixture(scope="session")
def small_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
