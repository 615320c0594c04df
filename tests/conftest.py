"""Spark session and data directory fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from deedlens.runtime import CHECKPOINT_DIR_KEY
from deedlens.session import build_session
from deedlens.settings import (
    MAX_BROADCAST_BYTES_KEY,
    MAX_GROUP_ROWS_KEY,
    session_settings,
)
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST and a large UTC offset to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths: split groups, no partition coalescing, no broadcast."""
    overrides = {
        MAX_GROUP_ROWS_KEY: "7",
        MAX_BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def at_both_sizes(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
