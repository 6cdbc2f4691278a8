import os
from pathlib import Path

import pytest

from tests import shops
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to check that results do not depend on the session time zone.
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillhouse tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("small"), **shops.SMALL_SHOP)


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("awkward"), **shops.EDGE_CASE_SHOP)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
