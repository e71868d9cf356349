"""Queries that read, edit and analyse watchlists."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import backtests, cowatch, watchlists
from barflow.operators.quality import run_critical_checks
from barflow.operators.requests import is_route
from barflow.operators.returns import daily_returns
from barflow.operators.watchlists import ADD, REMOVE
from barflow.plans.watchlists import apply_requests, edit_watchlists
from barflow.queries.snapshot import TODAY, create_store_with_watchlists
from barflow.sources.inputs import read_input


def _build_edited_watchlists(
    spark: SparkSession, data_dir: str, *edit_types: str
) -> DataFrame:
    store = create_store_with_watchlists(spark, data_dir)
    edit_watchlists(
        store,
        read_input(spark, data_dir, "watchlist_edits").filter(
            F.col("edit_type").isin(*edit_types)
        ),
    )
    return store.watchlists.read()


def watchlist_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist of each user who requested it."""
    read_requests_df = read_input(spark, data_dir, "api_requests").filter(
        is_route("list_read")
    )
    return watchlists.get_watchlists(
        read_input(spark, data_dir, "watchlists"), read_requests_df
    )


def watchlist_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored watchlists after applying the logged additions."""
    return _build_edited_watchlists(spark, data_dir, ADD)


def watchlist_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored watchlists after applying the logged removals."""
    return _build_edited_watchlists(spark, data_dir, REMOVE)


def watchlist_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored watchlists after applying all logged additions and removals in order."""
    return _build_edited_watchlists(spark, data_dir, ADD, REMOVE)


def watchlist_from_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlists after applying logged write requests that passed authentication and both rate limits."""
    store = create_store_with_watchlists(spark, data_dir)
    apply_requests(store, read_input(spark, data_dir, "api_requests"))
    return store.watchlists.read()


def watchlist_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's watched symbols with their latest close, RSI and trend."""
    watchlists_df, prices_df = (
        read_input(spark, data_dir, name) for name in ("watchlists", "raw_prices")
    )
    return watchlists.build_watchlist_dashboard(watchlists_df, prices_df)


def watchlist_quality_alerts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return alerts for critical data quality findings that affect each user's watched symbols."""
    findings_df = run_critical_checks(read_input(spark, data_dir, "raw_prices"), today)
    return watchlists.build_watchlist_quality_alerts(
        read_input(spark, data_dir, "watchlists"), findings_df
    )


def return_since_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price as of each watchlist addition and the return since then."""
    edits_df, prices_df = (
        read_input(spark, data_dir, name) for name in ("watchlist_edits", "raw_prices")
    )
    return watchlists.compute_return_since_added(edits_df, prices_df)


def watchlist_performance(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the return and risk of each watchlist as an equal-weighted portfolio over the past year."""
    watchlists_df, prices_df = (
        read_input(spark, data_dir, name) for name in ("watchlists", "raw_prices")
    )
    return backtests.watchlist_performance(
        watchlists_df, daily_returns(prices_df), since=today - timedelta(days=365)
    )


def cowatched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of symbols that co-occur in watchlists."""
    return cowatch.cowatched_pairs(read_input(spark, data_dir, "watchlists"))


def cowatch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of symbols whose sets of watchers overlap strongly."""
    return cowatch.find_cowatch_groups(read_input(spark, data_dir, "watchlists"))
