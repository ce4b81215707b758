"""Shared fixtures: the Spark session and the test input and output directories."""

import os

import pytest

from ordercast.operators.grouping import MAX_GROUP_ROWS
from ordercast.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, small_data):
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(path, like=small_data)
    return str(path)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data):
    path = tmp_path_factory.mktemp("empty")
    write_empty_tables(path, like=small_data)
    return str(path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def hot_groups(spark):
    """Force the skew-handling plans by treating every multi-row group as too large for one task."""
    spark.conf.set(MAX_GROUP_ROWS, "1")
    yield
    spark.conf.unset(MAX_GROUP_ROWS)


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request):
    if request.param == "split groups":
        request.getfixturevalue("hot_groups")
