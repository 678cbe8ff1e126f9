"""Shared fixtures: a Spark session, input tables, and thresholds low enough to trigger skew handling on small data."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from modelyard.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from tests.tables import EdgeCaseTableFactory


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving time; results must not depend on the zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("modelyard tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return EdgeCaseTableFactory().write(tmp_path_factory.mktemp("odd"))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    """Set Spark config values for the duration of a ``with`` block, then unset them."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture(params=["whole", "split"])
def group_limit(request, spark) -> Iterator[str]:
    """Run a test twice: with default settings, and with groups of more than 30 rows treated as skewed."""
    with session_settings(
        spark, {MAX_GROUP_ROWS: 30} if request.param == "split" else {}
    ):
        yield request.param


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Treat groups of more than 30 rows as skewed and set the broadcast threshold to zero."""
    with session_settings(spark, {MAX_GROUP_ROWS: 30, MAX_BROADCAST_BYTES: 0}):
        yield
