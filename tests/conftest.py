"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession


# Collected timestamps are rendered in the process's local zone; pin it to UTC like the session.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR (required)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds the sf0.001, sf0.01 and sf0.1 tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("fleetlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables():
    """Map of short names to table folders: odd rows and three scales."""
    root = data_root()
    return {"odd": f"{root}/odd", "sf0.001": f"{root}/sf0.001", "sf0.01": f"{root}/sf0.01",
            "sf0.1": f"{root}/sf0.1"}


@pytest.fixture()
def scratch():
    """A new folder for one test."""
    return tempfile.mkdtemp(prefix="fleetlake-case-")
