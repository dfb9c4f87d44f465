import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from barsmith.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="barsmith-test-")
    session = build_session(
        "barsmith-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={
            "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="barsmith-case-")
