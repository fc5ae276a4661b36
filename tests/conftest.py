"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from hearthline.session import build_session
from tests.data_folders import write_edge_case_tables, write_empty_tables
from tests.support import configured

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(given_data) -> str:
    return str(given_data / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(given_data) -> str:
    return str(given_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(tiny_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(Path(tiny_dir), folder)
    return str(folder)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
