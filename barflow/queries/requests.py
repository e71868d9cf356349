"""Queries over the request log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.dates import to_utc_date
from barflow.operators import admission, point_in_time, requests, traffic
from barflow.operators.admission import REQUEST_LIMIT, WRITE_LIMIT
from barflow.operators.throttle import RateLimit
from barflow.plans import service
from barflow.plans.dashboard import Dashboard
from barflow.plans.watchlists import import_watchlists
from barflow.queries.snapshot import NOW, create_refreshed_store
from barflow.sources.inputs import read_input


def client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the client key used for rate limiting from each request."""
    return requests.extract_client_keys(read_input(spark, data_dir, "api_requests"))


def request_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into its route and validated arguments."""
    return requests.parse_request_routes(read_input(spark, data_dir, "api_requests"))


def throttle(
    spark: SparkSession, data_dir: str, rate: RateLimit = REQUEST_LIMIT
) -> DataFrame:
    """Flag whether each request passes the rate limit (by default, 240 per minute per client)."""
    return admission.throttle_requests(
        read_input(spark, data_dir, "api_requests"), rate
    )


def write_throttle(
    spark: SparkSession,
    data_dir: str,
    rate: RateLimit = REQUEST_LIMIT,
    write_rate: RateLimit = WRITE_LIMIT,
) -> DataFrame:
    """Flag whether each watchlist write that reaches the write rate limit (by default, 20 per minute) passes it."""
    writes = admission.throttle_writes(
        read_input(spark, data_dir, "api_requests"), rate, write_rate
    )
    return writes.select("request_id", "client_key", "uid", "ts", "admitted")


def request_outcomes(
    spark: SparkSession,
    data_dir: str,
    rate: RateLimit = REQUEST_LIMIT,
    write_rate: RateLimit = WRITE_LIMIT,
) -> DataFrame:
    """Return each request's outcome after rate limiting, authentication and validation."""
    request_log, prices = (
        read_input(spark, data_dir, name) for name in ("api_requests", "raw_prices")
    )
    return admission.request_outcomes(request_log, prices, rate, write_rate)


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    rate: RateLimit = REQUEST_LIMIT,
    write_rate: RateLimit = WRITE_LIMIT,
) -> DataFrame:
    """Return the response to each admitted read, applying the admitted writes to the store's watchlists."""
    store = create_refreshed_store(spark, data_dir, now)
    import_watchlists(store, read_input(spark, data_dir, "watchlists"))
    dashboard = Dashboard(
        store, to_utc_date(now), read_input(spark, data_dir, "symbol_lists")
    )
    return service.serve_requests(
        dashboard, read_input(spark, data_dir, "api_requests"), rate, write_rate
    )


def throttled_clients(
    spark: SparkSession, data_dir: str, rate: RateLimit = REQUEST_LIMIT
) -> DataFrame:
    """Return the rate-limited clients per day with their request volume."""
    return admission.throttled_clients(
        read_input(spark, data_dir, "api_requests"), rate
    )


def history_as_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much history was available as of each price request, to detect empty or stale responses."""
    request_log, prices = (
        read_input(spark, data_dir, name) for name in ("api_requests", "raw_prices")
    )
    return point_in_time.get_history_as_of_requests(request_log, prices)


def linked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client addresses linked by shared accounts, which could let a user bypass a per-client rate limit."""
    return traffic.find_linked_clients(read_input(spark, data_dir, "api_requests"))


def symbol_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients requesting each symbol, per day and per week."""
    return traffic.estimate_symbol_audience(read_input(spark, data_dir, "api_requests"))


def heavy_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients that send more than 0.1% of a day's requests."""
    return traffic.find_heavy_hitter_clients(
        read_input(spark, data_dir, "api_requests")
    )
