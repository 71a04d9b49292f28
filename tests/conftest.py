import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir(name: str) -> str:
    """A folder of input tables under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


@pytest.fixture(scope="session")
def spark():
    from bursa.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        app_name="bursa-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": f"{scratch}/shared"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
