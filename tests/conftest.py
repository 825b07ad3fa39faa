import os
import tempfile

import pytest

from cumulus.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables under the test data folder")
    return path


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="cumulus-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]", "cumulus-tests", shuffle_partitions=8,
        extra={"spark.ui.enabled": "false",
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
