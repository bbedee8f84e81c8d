import os

import pytest

from tallyhouse.session import build_session
from tests.feeds import write_feeds
from tests.odd_feeds import write_edge_case_feeds

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides a Spark session config until the end of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def test_data():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_feeds(test_data):
    return os.path.join(test_data, "sf0.001")


@pytest.fixture(scope="session")
def large_feeds(test_data):
    return os.path.join(test_data, "sf0.1")


@pytest.fixture(scope="session")
def odd_feeds(tmp_path_factory):
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))
