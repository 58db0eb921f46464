import os
from pathlib import Path

import pytest

from facetwise.models.stored import StoredModel
from facetwise.session import get_session
from facetwise.sources.storage import materialize
from tests import awkward, rows
from tests.settings import spark_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Halves the overhead per Python task; boosting runs thousands of them.
        "spark.python.unix.domain.socket.enabled": "true",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def model(spark, small_dir) -> StoredModel:
    return StoredModel.load(spark, small_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory) -> str:
    """Return a directory containing the smallest tables, each extended with edge cases and a hot key."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, generate_edge_cases in awkward.EDGE_CASE_GENERATORS.items():
        rows.write(data_dir, name, rows.read(small_dir, name) + generate_edge_cases())
    return str(data_dir)


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to simulate a cluster where lookup tables are too large to broadcast."""
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
