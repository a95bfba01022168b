"""Shared fixtures for Spark sessions and input tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from eurotally import build_session
from eurotally.operators.lookup import MAX_BROADCAST_BYTES_SETTING
from eurotally.operators.ordered import MAX_GROUP_ROWS_SETTING
from tests.support.awkward import EdgeCaseGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces the large-table code paths by disabling broadcasts and splitting small groups."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "3")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return EdgeCaseGenerator(seed=1).write(tmp_path_factory.mktemp("awkward"))
