"""Shared fixtures: a local session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from orderlake.session import build_session

# Spark's Python workers import the library from here.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    s = build_session("orderlake-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "4",
                            "spark.default.parallelism": "4"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
