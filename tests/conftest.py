"""Shared fixtures for the Spark session, data directories and threshold overrides."""

import os

import pytest
from zonewright.functions import nearest
from zonewright.operators import (
    blocks,
    components,
    dbscan,
    neighbours,
    skew,
)
from zonewright.session import start_session

NO_BROADCAST_LIMITS = ((skew, "BROADCAST_BYTES", 0), (skew, "JOIN_SLICE_ROWS", 25))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.zonewright.output.dir": str(tmp_path_factory.mktemp("outputs")),
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = start_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def no_broadcast(monkeypatch):
    for module, name, limit in NO_BROADCAST_LIMITS:
        monkeypatch.setattr(module, name, limit)


@pytest.fixture
def large_graphs(monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 20)
