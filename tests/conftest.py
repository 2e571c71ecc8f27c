import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ceres.session import build_session
    session = build_session("local[*]", shuffle_partitions=8, app="ceres-tests",
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="ceres-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="ceres-test-")
