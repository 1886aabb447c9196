"""Shared test fixtures: the Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from shelfcast.operators.lookups import BROADCAST_SETTING
from shelfcast.operators.skew import HOT_ROWS_SETTING
from shelfcast.session import start_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, sample_dir) -> str:
    """Return the directory of tables with extra nulls and duplicates, falling back to the standard sample."""
    return str(data_root / "odd") if (data_root / "odd").is_dir() else sample_dir


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: no broadcast joins, a low skew threshold, and no partition coalescing."""
    overrides = {
        BROADCAST_SETTING: "0",
        HOT_ROWS_SETTING: "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
