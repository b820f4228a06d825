"""Shared Spark session for the tests.

The session runs locally with eight shuffle partitions, the web UI off, UTC
time and a fresh checkpoint folder (the shared folder jobs write into).
Test tables are read from ``$TEST_DATA_DIR/sf0.001`` and ``sf0.01``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(_data_root(), "odd")
