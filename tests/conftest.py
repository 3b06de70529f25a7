import os

import pytest

from downline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="downline-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
