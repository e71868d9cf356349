"""Queries that replay a table as a stream, restarting between micro-batches, and return the output."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.queries.snapshot import (
    NOW,
    TODAY,
    create_empty_store,
    create_store_with_prices,
    create_store_with_watchlists,
)
from barflow.sources.inputs import read_input
from barflow.streaming import prices, quality, requests, watchlists
from barflow.streaming.replay import split_into_batches, replay


def _split_staged_records(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(
        read_input(spark, data_dir, "bar_records"), F.col("record_id")
    )


def ingest_stream(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Stream the staged records, refreshing after each micro-batch, and return the price table."""
    store = create_store_with_prices(spark, data_dir)
    replay(
        partial(prices.ingest_stream, store, now=now),
        _split_staged_records(spark, data_dir),
    )
    return store.prices.read()


def latest_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged records and return the latest indicators and trend for each symbol."""
    store = create_store_with_prices(spark, data_dir)
    replay(
        partial(prices.latest_trend_stream, store),
        _split_staged_records(spark, data_dir),
    )
    return store.table(prices.CURRENT_STATE).read()


def feed_stream(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Stream the stock and crypto feeds into an empty store and return the price table."""
    store = create_empty_store(spark)
    replay(
        partial(prices.feed_stream, store, now=now),
        split_into_batches(
            read_input(spark, data_dir, "stock_history"), F.col("fetch_id")
        ),
        split_into_batches(
            read_input(spark, data_dir, "crypto_payloads"), F.col("payload_id")
        ),
    )
    return store.prices.read().drop("ingested_at")


def quality_stream(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream the bars in ingestion order and return the data quality findings that remain open."""
    store = create_empty_store(spark)
    bar_batches = split_into_batches(
        read_input(spark, data_dir, "raw_prices"), F.unix_micros("ingested_at")
    )
    replay(partial(quality.quality_stream, store, as_of=today), bar_batches)
    return quality.open_findings(store)


def watchlist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edits in event-time order and return the stored watchlists."""
    store = create_store_with_watchlists(spark, data_dir)
    edit_batches = split_into_batches(
        read_input(spark, data_dir, "watchlist_edits"), F.unix_micros("edited_at")
    )
    replay(partial(watchlists.watchlist_stream, store), edit_batches)
    return store.watchlists.read()


def throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests in event-time order and return the rate limit decisions."""
    store = create_empty_store(spark)
    request_batches = split_into_batches(
        read_input(spark, data_dir, "api_requests"), F.unix_micros("ts")
    )
    replay(partial(requests.throttle_stream, store), request_batches)
    return (
        store.table(requests.DECISIONS)
        .read()
        .select("request_id", "client_key", "ts", "admitted")
    )


def traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests, some arriving late, and return request and distinct client counts per minute and route."""
    store = create_empty_store(spark)
    request_batches = split_into_batches(
        read_input(spark, data_dir, "api_requests"), F.col("request_id")
    )
    replay(partial(requests.traffic_stream, store), request_batches)
    return store.table(requests.TRAFFIC).read()
