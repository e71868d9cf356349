"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from barflow.session import (
    BROADCAST_BYTES,
    BURST_ROWS,
    SERIES_ROWS,
    TILE_ENTRIES,
    create_session_builder,
)
from barflow.sources.store import Store
from tests.helpers import settings, create_duckdb_connection


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC, so that every test also verifies time zone independence."""
    return (
        create_session_builder("barflow-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "FATAL")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    return create_duckdb_connection(data_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so that small tables exercise the skew-handling code paths, and disable broadcasts."""
    thresholds = {
        SERIES_ROWS.key: 700,
        BURST_ROWS.key: 2500,
        TILE_ENTRIES.key: 8,
        BROADCAST_BYTES.key: 0,
    }
    with settings(spark, {**thresholds, "spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
