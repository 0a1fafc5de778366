"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stratolake.session import build_local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the sf* test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=4, app_name="stratolake-tests")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stratolake-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "lake")
