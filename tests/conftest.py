import os

import pytest

from churnlens.session import make_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets and the odd set."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = make_session("churnlens-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def root_tiny():
    return os.path.join(data_root(), "sf0.001")
