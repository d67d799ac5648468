import os
import tempfile

import pytest

from linkfunnel.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, app="linkfunnel-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="linkfunnel-tests-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
