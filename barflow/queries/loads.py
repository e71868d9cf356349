"""Queries that run a job against a store and return the resulting data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.dates import as_utc, timestamp_lit
from barflow.operators import quality
from barflow.operators.serving import LATEST_VIEW
from barflow.plans import backfill, load
from barflow.plans.dashboard import Dashboard
from barflow.plans.load import Feeds
from barflow.plans.refresh import QUALITY, Run, refresh, run_stage
from barflow.queries.snapshot import (
    NOW,
    RUN_ID,
    create_empty_store,
    create_refreshed_store,
    create_store_with_prices,
)
from barflow.session import materialize
from barflow.sources.inputs import read_input


def write_price_store(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Append prices to a new store in two batches (ingested before this month, then since) and read them back."""
    store = create_empty_store(spark)
    prices = read_input(spark, data_dir, "raw_prices")
    month_start = as_utc(now).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    is_recent = F.col("ingested_at") >= timestamp_lit(month_start)
    store.prices.append(prices.filter(F.col("ingested_at").isNull() | ~is_recent))
    store.prices.append(prices.filter(is_recent))
    return store.prices.read()


def daily_load(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the scheduled load and refresh, and return the price table."""
    store = create_store_with_prices(spark, data_dir)
    load.daily_load(store, Feeds.from_folder(spark, data_dir), now)
    return store.prices.read()


def daily_load_to_latest(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the daily load and refresh end to end, and return each symbol's latest indicators and trend."""
    store = create_store_with_prices(spark, data_dir)
    load.daily_load(store, Feeds.from_folder(spark, data_dir), now)
    return Dashboard(store).latest()


def live_latest_view(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Register the latest view once and snapshot it before a load, after the load, and after a sequential refresh."""
    store = create_refreshed_store(spark, data_dir, now - timedelta(days=1))
    Dashboard(store).register_views()

    def snapshot_view(label: str) -> DataFrame:
        return materialize(
            spark.table(LATEST_VIEW).select(F.lit(label).alias("moment"), "*")
        )

    before_load = snapshot_view("before")
    load.load_feeds(store, Feeds.from_folder(spark, data_dir), now, RUN_ID)
    after_load = snapshot_view("loaded")
    refresh(store, now, RUN_ID, single_pass=False)
    return before_load.union(after_load).union(snapshot_view("refreshed"))


def first_load(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Initialize a store, load a year of history per symbol, refresh again and return the indicator table."""
    store = create_empty_store(spark)
    store.set_up()
    load.daily_load(store, Feeds.from_folder(spark, data_dir), now)
    refresh(store, now)
    return store.indicators.read()


def findings_diff(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the quality findings that the daily load introduces, resolves or leaves open."""
    store = create_store_with_prices(spark, data_dir)
    before_run_id = "before-load"
    after_run_id = "after-load"
    run_stage(Run(store, store.prices.read(), before_run_id, now), QUALITY)
    load.load_feeds(store, Feeds.from_folder(spark, data_dir), now, after_run_id)
    run_stage(Run(store, store.prices.read(), after_run_id, now), QUALITY)
    return quality.diff_findings(store.findings.read(), before_run_id, after_run_id)


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid staged records and return the price table."""
    store = create_store_with_prices(spark, data_dir)
    backfill.upsert_records(store, read_input(spark, data_dir, "bar_records"))
    return store.prices.read()


def upsert_whole_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each staged batch atomically and report its inserts and updates, or its rejection."""
    return backfill.upsert_atomic_batches(
        create_store_with_prices(spark, data_dir),
        read_input(spark, data_dir, "bar_records"),
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Apply today's corrections to yesterday's store, recompute only the affected symbols and return the indicators."""
    store = create_refreshed_store(spark, data_dir, now - timedelta(days=1))
    backfill.apply_corrections(store, read_input(spark, data_dir, "bar_records"), now)
    return store.indicators.read()


def reload_restated(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Reload the series that the feeds have rescaled, recompute their indicators and return the price table."""
    store = create_store_with_prices(spark, data_dir)
    feeds = Feeds.from_folder(spark, data_dir)
    backfill.reload_restated(store, feeds.stock_history, feeds.crypto_payloads, now)
    return store.prices.read()


def compact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the prices to one stored bar per symbol and day, and return those bars with their version counts."""
    return backfill.compact(
        create_empty_store(spark), read_input(spark, data_dir, "raw_prices")
    )
