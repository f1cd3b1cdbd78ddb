import os
import tempfile

import pytest

from dimsmith.session import build_session


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="dimsmith-tests", shuffle_partitions=4,
                            warehouse_dir=tempfile.mkdtemp(prefix="dimsmith-warehouse-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="dimsmith-scratch-")
