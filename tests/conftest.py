"""Fixtures for the shared SparkSession and the dataset directories used by end-to-end query tests."""

import os

import pytest

from tests import cities
from tests.support import write_dataset
from tollwake.session import build_session

_TEST_SETTINGS = {
    # Use a time zone with DST transitions in the study period to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Tests run many tiny jobs, which finish before the JVM's optimising JIT compiler would pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    # Retry a failed task once, since a cluster would also retry it.
    session = build_session("tollwake-tests", "local[*,2]", _TEST_SETTINGS)
    session.sparkContext.setLogLevel("FATAL")
    return session


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_city() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def city() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_city(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **cities.awkward_tables())


@pytest.fixture(scope="session")
def empty_city(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["city", "awkward_city"])
def any_city(request) -> str:
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)
