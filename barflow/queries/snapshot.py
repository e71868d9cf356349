"""Fixed reference time and temporary store factories for queries over a snapshot of the input tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from barflow.operators.indicators import technical_indicators
from barflow.operators.watchlists import fill_null_lists
from barflow.session import new_temp_path
from barflow.sources.inputs import read_input
from barflow.sources.store import Store

# Pin the default time so that query results are reproducible.
NOW = datetime(2025, 7, 1, 18, tzinfo=UTC)
TODAY = NOW.date()
RUN_ID = "run-1"


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared directory."""
    return Store(spark, new_temp_path(spark, "store"))


def create_store_with_prices(spark: SparkSession, data_dir: str) -> Store:
    """Create a store populated with the prices from ``data_dir``."""
    store = create_empty_store(spark)
    store.prices.append(read_input(spark, data_dir, "raw_prices"))
    return store


def create_refreshed_store(
    spark: SparkSession, data_dir: str, refreshed_at: datetime
) -> Store:
    """Create a store populated with the prices from ``data_dir`` and their indicators."""
    store = create_store_with_prices(spark, data_dir)
    store.indicators.append(
        technical_indicators(store.prices.read_by_shard(), refreshed_at)
    )
    return store


def create_store_with_watchlists(spark: SparkSession, data_dir: str) -> Store:
    """Create a store populated with the watchlists from ``data_dir``."""
    store = create_empty_store(spark)
    store.watchlists.append(fill_null_lists(read_input(spark, data_dir, "watchlists")))
    return store
