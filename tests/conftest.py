import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from stationwx.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session("local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(work), "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR
