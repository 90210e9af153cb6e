import os

import pytest

from oddsmith.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.brute_force import LocalStudy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session(os.environ.get("TEST_MASTER", "local[*]"), settings)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory containing the tables at the smallest scale factor, plus synthetic edge-case rows."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def local(awkward_dir):
    """Return the reference study for the edge-case tables as NumPy arrays, computed without Spark."""
    return LocalStudy(awkward_dir)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def default_listing(spark):
    """Reset file listing parallelism to Spark's default for the duration of the test."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(key)
    spark.conf.unset(key)
    yield
    spark.conf.set(key, original_value)
