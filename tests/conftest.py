"""Shared fixtures: one local Spark session and the snapshot folders.

``TEST_DATA_DIR`` must name the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from hoopflow.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("hoopflow-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        # Tests run without a cluster, so they supply their own shared folder
        # when the environment names none.
        scratch = tempfile.mkdtemp(prefix="hoopflow-tests-")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    return path


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="hoopflow-case-")
