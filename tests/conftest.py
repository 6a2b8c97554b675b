"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelspark.session import build_session
from panelspark.sources.target import Target
from tests import awkward
from tests.feeds import ALL_FEEDS, write_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Use a time zone far from UTC, with daylight saving, to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("panelspark tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the folder that holds the sample data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_feeds(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for feed in ALL_FEEDS:
        write_feed(folder, feed, [])
    return str(folder)


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Target:
    return Target(spark, str(tmp_path / f"out_{tmp_path.name}"))


@pytest.fixture
def setting(spark: SparkSession):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values: dict[str, str] = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)
