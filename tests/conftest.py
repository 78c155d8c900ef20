import os

import pytest

from halfstar.session import build_session
from tests import odd_site
from tests.helpers import write_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a shared local session with cross joins off and a deliberately non-UTC time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("odd"), **odd_site.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
