"""Shared pytest fixtures for the Spark session and source data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfledger.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.records import write_sources

_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # A zone with DST and a half-hour offset exposes unintended session time zone conversions.
    "spark.sql.session.timeZone": "America/St_Johns",
    # On such small datasets, whole-stage codegen takes longer than running the query.
    "spark.sql.codegen.wholeStage": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    dir_settings = {
        key: str(tmp_path_factory.mktemp(key))
        for key in ("spark.checkpoint.dir", "spark.sql.warehouse.dir")
    }
    session = build_session("local[*]", _TEST_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables for a retail chain with 200 variants."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with many nulls, ties, duplicates and malformed strings."""
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
