"""Shared fixtures: one local Spark session and a fresh scratch folder per test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from circdesk.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(master="local[4]", shuffle_partitions=4, app="circdesk-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
