import os
from pathlib import Path

import pytest

from fleetpulse.session import build_session
from fleetpulse.sources.store import Store
from tests.awkward_fleet import EdgeCaseFleet
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with an unusual UTC offset to catch results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseFleet(seed=1).tables()
    )


@pytest.fixture(params=["sf0.01", "awkward"])
def fleet_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
