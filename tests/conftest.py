import os

import pytest

from feedgauge.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import add_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a daylight saving time zone, since results must not depend on the session time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def each_sample_dir(request):
    return get_sample_dir(request.param)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def each_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return add_files(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return add_files(tmp_path_factory.mktemp("empty"))
