"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopmetrics.session import create_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_session(
        "local[8]",
        "shopmetrics-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopmetrics-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: Path) -> str:
    path = data_root / "odd"
    if not path.is_dir():
        pytest.skip("no odd-rows folder beside the scale folders")
    return str(path)
