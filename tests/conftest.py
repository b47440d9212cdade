"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def store():
    with tempfile.TemporaryDirectory(prefix="courtside-test-") as folder:
        yield folder


@pytest.fixture(scope="session")
def spark(store):
    from courtside.session import build_session

    session = build_session(
        master="local[4]", shuffle_partitions=8,
        **{"spark.courtside.store.dir": os.path.join(store, "store"),
           "spark.sql.warehouse.dir": os.path.join(store, "warehouse"),
           "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(store, "checkpoints"))
    yield session
    session.stop()
