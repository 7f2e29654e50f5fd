import os

import pytest

from scoreloom.session import build_session, scratch_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "scoreloom-tests", 4)
    session.sparkContext.setLogLevel("ERROR")
    scratch_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
