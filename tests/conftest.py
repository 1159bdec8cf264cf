from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from cellarhouse.session import build_session

    session = build_session("local[*]", app_name="cellarhouse-tests",
                            extra={"spark.sql.shuffle.partitions": "8",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests set their own shared folder only where the session has none.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cellarhouse-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="cellarhouse-test-")
