"""Shared fixtures: the Spark session and the sample, edge-case and empty datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from recordloom.operators.skew import BROADCAST_BYTES, ROWS_PER_TASK
from recordloom.session import build_session
from tests.brute_force import Tables
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset and DST exposes any dependence on the session time zone.
    session = build_session(
        "recordloom-tests",
        {
            # Four threads, with one retry per failed task.
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.driver.memory": "4g",
            # No test runs long enough to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_tasks(spark):
    """Lower the thresholds so keys with more than a few rows are hot and no lookup is broadcast."""
    spark.conf.set(ROWS_PER_TASK, "8")
    spark.conf.set(BROADCAST_BYTES, "0")
    yield
    spark.conf.unset(ROWS_PER_TASK)
    spark.conf.unset(BROADCAST_BYTES)


@pytest.fixture(scope="session")
def sample_tables() -> Tables:
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample tables"
    )
    return Tables(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Tables:
    return Tables(
        write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Tables:
    return Tables(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request) -> Tables:
    """Parametrize over all datasets. The edge-case dataset also forces every skew-handling path."""
    if request.param == "odd":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_tables")
