"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
