"""Queries for ingesting raw feeds and staged records as price bars."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import feeds, restatements, universe
from barflow.plans.backfill import validate_and_quarantine
from barflow.queries.snapshot import NOW, RUN_ID, TODAY, create_empty_store
from barflow.sources.inputs import read_input
from barflow.sources.store import overwrite_run_rows


def _load_and_parse_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stock_history, crypto_payloads = (
        read_input(spark, data_dir, name)
        for name in ("stock_history", "crypto_payloads")
    )
    return feeds.parse_and_split_feeds(stock_history, crypto_payloads, NOW)


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized set of configured symbols."""
    return universe.symbol_universe(read_input(spark, data_dir, "symbol_lists"))


def ingest_lookback(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the number of days to fetch for each configured symbol."""
    return universe.compute_ingest_lookback(
        symbol_universe(spark, data_dir),
        read_input(spark, data_dir, "raw_prices"),
        today,
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare configured, stored and watchlisted symbols to help decide which to add or drop."""
    prices, watchlists = (
        read_input(spark, data_dir, name) for name in ("raw_prices", "watchlists")
    )
    return universe.compute_universe_coverage(
        symbol_universe(spark, data_dir), prices, watchlists
    )


def stock_bars(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Extract price bars from the stock feed."""
    return feeds.extract_stock_bars(read_input(spark, data_dir, "stock_history"), now)


def crypto_bars(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Extract price bars from the crypto feed's JSON chart payloads."""
    return feeds.extract_crypto_bars(
        read_input(spark, data_dir, "crypto_payloads"), now
    )


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds and return each fetch with an invalid row or data point, along with the rejection reason."""
    store = create_empty_store(spark)
    _, failed = _load_and_parse_feeds(spark, data_dir)
    overwrite_run_rows(store.failed_fetches, failed, RUN_ID)
    return store.failed_fetches.read().drop("run_id")


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both feeds and deduplicate by symbol and day, keeping the last bar to arrive."""
    bars, _ = _load_and_parse_feeds(spark, data_dir)
    return feeds.deduplicate_bars_by_arrival(bars).drop("ingested_at", "version")


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming bars as new, restated or unchanged relative to the stored prices."""
    return feeds.classify_bar_changes(
        dedupe_keep_last(spark, data_dir), read_input(spark, data_dir, "raw_prices")
    )


def restated_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that need a full reload because the feed rescaled their history, e.g. after a split."""
    bars, _ = _load_and_parse_feeds(spark, data_dir)
    return restatements.restated_histories(
        restatements.deduplicate_series_bars(bars),
        read_input(spark, data_dir, "raw_prices"),
    )


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and cast the staged records, quarantining the invalid ones."""
    return validate_and_quarantine(
        create_empty_store(spark), read_input(spark, data_dir, "bar_records")
    ).drop("record")
