"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from roadtally.lake import Lake
from roadtally.runtime import get_session
from tests.builders import write_edge_case_copy


@pytest.fixture(scope="session")
def spark():
    """Create a local session with task retries and a DST time zone, which must not affect any timestamp."""
    session = get_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # The tests run many short jobs, so the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test data spans multiple partitions, as on a cluster."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory):
    """Create a copy of ``data_dir`` with additional nulls, empty values and duplicate rows."""
    return write_edge_case_copy(data_dir, tmp_path_factory.mktemp("odd"))
