"""Shared test fixtures."""

import os
import shutil
from pathlib import Path

import pytest

from meterhouse.model.dimensions import Dimensions, write_dimensions
from meterhouse.session import build_session
from tests.support.awkward import write_edge_case_archive
from tests.support.trips import small_dimensions

# The tests run thousands of tiny jobs that do not benefit from the optimizing JIT compiler.
QUICK_START_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m"


@pytest.fixture(scope="session")
def spark():
    """A Spark session in a time zone with DST. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def session_with(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)
        return spark

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to an archive of about 37,000 realistic trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small archive of edge cases."""
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def dimensions(spark) -> Dimensions:
    return small_dimensions(spark)
