import tempfile

import pytest

from starloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="starloom-test-ckpt-")
    session = build_session(
        "local[*]",
        "starloom-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="starloom-test-wh-"),
        },
    )
    yield session
    session.stop()
