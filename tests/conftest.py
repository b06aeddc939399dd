"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, add_input_file, settings
from tillworks.session import build_session
from tillworks.sources.schemas import INPUT_SCHEMAS
from tillworks.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tillworks-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with a small edge-case dataset, written as two files per input table."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for table, records in generate_edge_case_tables().items():
        add_input_file(input_dir, table, records[0::2])
        add_input_file(input_dir, table, records[1::2])
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table exists but is empty."""
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_SCHEMAS:
        add_input_file(input_dir, table, [])
    return str(input_dir)


@pytest.fixture
def data_dir(spark: SparkSession, tmp_path: Path) -> str:
    """Return a per-test directory path for input tables."""
    return str(tmp_path / "data")


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield
