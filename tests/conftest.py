import os
import tempfile

import pytest

from salestream.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salestream-tests-")
    session = build_session(
        "local[*]",
        app_name="salestream-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(DATA_ROOT, "odd")
