"""Shared fixtures for the Spark session and test data directories."""

import os

import hypothesis
import pytest

from keyloom.session import build_session
from tests import datasets
from tests.support import CLUSTER_LIKE_CONF, settings

# Every example runs Spark jobs, so limit the number of examples and disable the deadline.
hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    """Configure Spark so that small tables exercise the code paths used for large ones."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("messy"), **datasets.generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir_of(tmp_path_factory):
    """Return a factory that builds a data directory from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: datasets.write_tables(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
