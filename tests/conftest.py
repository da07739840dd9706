"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from reelhouse.session import apply_recommended_conf


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelhouse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    apply_recommended_conf(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root) -> str:
    """Each SQL-checked report runs on the regular and the odd tables."""
    return os.path.join(data_root, request.param)


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="reelhouse-run-")
