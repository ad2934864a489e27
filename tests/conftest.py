import os
import tempfile

import pytest

from salesward.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, 4, app="salesward-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesward-tests-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="salesward-test-")
