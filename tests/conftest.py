"""Fixtures shared by all tests."""

import os

import pytest

from tests import market
from tickloom import scratch
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with a half-hour UTC offset and DST to catch time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return market.write_tables(
        tmp_path_factory.mktemp("awkward"), market.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return market.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that even small inputs are split into multiple blocks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch.scope():
        yield
