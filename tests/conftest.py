import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tallyworks.session import build_local_session
    folder = tempfile.mkdtemp(prefix="tallyworks-tests-")
    session = build_local_session("local[4, 2]", shuffle_partitions=4, app_name="tallyworks-tests", settings={
        "spark.checkpoint.dir": os.path.join(folder, "shared"), "spark.sql.warehouse.dir": os.path.join(folder, "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
