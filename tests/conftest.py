"""Shared fixtures for Spark sessions and input tables."""

from __future__ import annotations

import os

import pytest

from pitchframe import build_session
from pitchframe.runtime import (
    CHECKPOINT_DIR,
    MAX_GROUP_ROWS,
    MAX_LOOKUP_BYTES,
    MIN_BYTES_PER_CORE,
)
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to verify that results are time zone independent."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("scratch")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Create a session with low size thresholds so small inputs exercise large-data code paths."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "12")
    session.conf.set(MAX_LOOKUP_BYTES, "24")
    session.conf.set(MIN_BYTES_PER_CORE, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "12")
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_session(request):
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


def _sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
