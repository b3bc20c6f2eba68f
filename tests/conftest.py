"""Shared fixtures: one local Spark session and the delivered test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` (and ``odd``) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from nimbus.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="nimbus-tests-")
    session = build_session(
        app_name="nimbus-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def warehouse_dir(spark):
    """A fresh warehouse root for one test."""
    folder = tempfile.mkdtemp(prefix="nimbus-wh-")
    spark.conf.set("spark.nimbus.warehouse.dir", folder)
    yield folder
    spark.conf.unset("spark.nimbus.warehouse.dir")
