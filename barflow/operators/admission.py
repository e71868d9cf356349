"""Replay the service's admission checks on its request log: rate limiting, authentication and validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.dates import MICROS_PER_SECOND, floor_div, utc_day
from barflow.operators.requests import (
    HEALTH_PATH,
    UNMATCHED_ROUTE,
    AUTHENTICATED_ROUTES,
    WRITE_ROUTES,
    deduplicate_requests,
    is_route,
    with_client_key,
    with_route,
)
from barflow.operators.skew import broadcast_if_small, lookup_join
from barflow.operators.throttle import (
    RateLimit,
    find_rejected_ids,
    throttle,
    with_admission_flag,
)
from barflow.operators.watchlists import ADD, REMOVE
from barflow.session import materialize

# Per-client limits per minute: a general limit on all requests, and an additional limit on watchlist writes.
REQUEST_LIMIT = RateLimit(240)
WRITE_LIMIT = RateLimit(20)

OK = "ok"

_RATE_LIMIT_COLUMNS = ("client_key", "ts", "request_id")


def uses_quota() -> Column:
    """Return whether a request counts towards the rate limit. Health checks are exempt and always admitted."""
    return F.col("path") != HEALTH_PATH


def throttle_requests(log: DataFrame, rate: RateLimit = REQUEST_LIMIT) -> DataFrame:
    """Return each distinct request with an ``admitted`` flag for the general rate limit."""
    decisions = throttle(
        with_client_key(log), rate, *_RATE_LIMIT_COLUMNS, applies=uses_quota()
    )
    return decisions.select("request_id", "client_key", "ts", "admitted")


def _get_general_rejections(log: DataFrame, rate: RateLimit) -> DataFrame:
    return find_rejected_ids(
        with_client_key(log).filter(uses_quota()), rate, *_RATE_LIMIT_COLUMNS
    )


def _filter_eligible_writes(log: DataFrame, rejected_ids: DataFrame) -> DataFrame:
    """Return the distinct authenticated writes that passed the general limit and are subject to the write limit."""
    writes = log.filter(
        (is_route("list_add") | is_route("list_remove")) & F.col("uid").isNotNull()
    )
    writes = with_route(with_client_key(writes)).select(
        *_RATE_LIMIT_COLUMNS, "uid", "route", "symbol"
    )
    return materialize(
        deduplicate_requests(writes).join(rejected_ids, "request_id", "left_anti")
    )


def throttle_writes(
    log: DataFrame, rate: RateLimit = REQUEST_LIMIT, write_rate: RateLimit = WRITE_LIMIT
) -> DataFrame:
    """Return each write subject to the write limit, with its route, symbol and an ``admitted`` flag for that limit."""
    writes = _filter_eligible_writes(log, _get_general_rejections(log, rate))
    return with_admission_flag(
        writes, find_rejected_ids(writes, write_rate, *_RATE_LIMIT_COLUMNS)
    )


def writes_to_edits(writes: DataFrame) -> DataFrame:
    """Convert valid write requests to watchlist edits, sequenced by timestamp and request ID."""
    edit_type = F.when(F.col("route") == "list_add", ADD).otherwise(REMOVE)
    return writes.select(
        "uid",
        F.struct("ts", "request_id").alias("seq"),
        edit_type.alias("edit_type"),
        "symbol",
    )


def get_admitted_edits(
    log: DataFrame, rate: RateLimit = REQUEST_LIMIT, write_rate: RateLimit = WRITE_LIMIT
) -> DataFrame:
    """Return the watchlist edits made by the valid, admitted write requests in the log."""
    return writes_to_edits(
        throttle_writes(log, rate, write_rate).filter(
            F.col("admitted") & F.col("symbol").isNotNull()
        )
    )


def classify_requests(
    log: DataFrame,
    prices: DataFrame,
    rate: RateLimit = REQUEST_LIMIT,
    write_rate: RateLimit = WRITE_LIMIT,
) -> DataFrame:
    """Return each distinct request with its arguments and an ``outcome``: the first check it failed, or ``ok``.

    The log is parsed once. The few requests that fail a rate limit or symbol lookup are then added back in one join.
    """
    route = F.col("route")
    is_authenticated = F.col("uid").isNotNull()
    access_error = F.when(route == UNMATCHED_ROUTE, "no_route").when(
        route.isin(*AUTHENTICATED_ROUTES) & ~is_authenticated, "unauthorized"
    )
    parsed = with_route(with_client_key(log)).withColumns(
        {"problem": F.coalesce(access_error, "problem"), "uses_quota": uses_quota()}
    )
    output_columns = [*_RATE_LIMIT_COLUMNS, "uid", "route", "symbol", "days"]
    requests = materialize(
        parsed.select(*output_columns, "problem", "uses_quota").distinct()
    )

    rejected_ids = materialize(
        find_rejected_ids(requests.filter("uses_quota"), rate, *_RATE_LIMIT_COLUMNS)
    )
    writes = requests.filter(route.isin(*WRITE_ROUTES) & is_authenticated).join(
        rejected_ids, "request_id", "left_anti"
    )
    rejected_write_ids = find_rejected_ids(
        materialize(writes), write_rate, *_RATE_LIMIT_COLUMNS
    )
    not_found = lookup_join(
        requests.filter(route == "latest"),
        prices.select("symbol").distinct(),
        ["symbol"],
        "left_anti",
    )
    failures_by_reason = {
        "throttled": rejected_ids,
        "write_throttled": rejected_write_ids,
        "not_found": not_found,
    }
    failure_dfs = [
        ids.select(
            "request_id", F.lit(step).alias("step"), F.lit(reason).alias("verdict")
        )
        for step, (reason, ids) in enumerate(failures_by_reason.items())
    ]
    first_failures = (
        reduce(DataFrame.union, failure_dfs)
        .groupBy("request_id")
        .agg(F.min_by("verdict", "step").alias("verdict"))
    )
    outcome = F.coalesce("verdict", "problem", F.lit(OK)).alias("outcome")
    return requests.join(first_failures, "request_id", "left").select(
        *output_columns, outcome
    )


def request_outcomes(
    log: DataFrame,
    prices: DataFrame,
    rate: RateLimit = REQUEST_LIMIT,
    write_rate: RateLimit = WRITE_LIMIT,
) -> DataFrame:
    """Return the client, route and ``outcome`` of each distinct request; see :func:`classify_requests`."""
    return classify_requests(log, prices, rate, write_rate).select(
        "request_id", "client_key", "route", "outcome"
    )


def _compute_peak_loads(
    requests: DataFrame, client_days: DataFrame, window_seconds: int
) -> DataFrame:
    """For each of ``client_days``, compute the peak request count over sliding windows ending at that day's requests.

    Each request emits +1 on arrival and -1 just after its window expires. Running sums are taken within each second
    and then across the seconds of the day, so both window partitions are bounded in size regardless of traffic.
    """
    day_key = ["client_key", "request_date"]
    window_micros = window_seconds * MICROS_PER_SECOND
    micros = F.unix_micros("ts")
    delta = F.col("step")
    is_arrival = F.col("arrives")
    days_spanned = F.sequence(
        utc_day("ts"), utc_day(F.timestamp_micros(micros + window_micros))
    )
    load_events = F.array(
        F.struct(
            micros.alias("at"),
            F.lit(1).alias("step"),
            (utc_day("ts") == F.col("request_date")).alias("arrives"),
        ),
        F.struct(
            (micros + window_micros + 1).alias("at"),
            F.lit(-1).alias("step"),
            F.lit(False).alias("arrives"),
        ),
    )
    per_timestamp = (
        lookup_join(
            requests.withColumn("request_date", F.explode(days_spanned)),
            client_days,
            day_key,
            "left_semi",
        )
        .select(*day_key, F.inline(load_events))
        .groupBy(*day_key, "at")
        .agg(F.sum(delta).alias("step"), F.bool_or(is_arrival).alias("arrives"))
        .withColumn("second", floor_div(F.col("at"), MICROS_PER_SECOND))
    )
    per_second = (
        per_timestamp.withColumn(
            "rise",
            F.sum(delta).over(Window.partitionBy(*day_key, "second").orderBy("at")),
        )
        .groupBy(*day_key, "second")
        .agg(
            F.sum(delta).alias("step"),
            F.max(F.when(is_arrival, F.col("rise"))).alias("rise"),
        )
    )
    load_before = (
        F.sum(delta).over(Window.partitionBy(*day_key).orderBy("second")) - delta
    )
    return (
        per_second.withColumn("load", load_before + F.col("rise"))
        .groupBy(*day_key)
        .agg(F.max("load").alias("peak_load"))
    )


def throttled_clients(log: DataFrame, rate: RateLimit = REQUEST_LIMIT) -> DataFrame:
    """Return the throttled clients for each UTC day, with their request counts, rejections and peak load."""
    day_key = ["client_key", "request_date"]
    decisions = materialize(throttle_requests(log.filter(uses_quota()), rate))
    rejected_at = F.when(~F.col("admitted"), F.col("ts"))
    client_days = broadcast_if_small(
        decisions.groupBy("client_key", utc_day("ts").alias("request_date"))
        .agg(
            F.count("*").alias("requests"),
            F.count(rejected_at).alias("rejected"),
            F.min(rejected_at).alias("first_rejected_at"),
            F.max(rejected_at).alias("last_rejected_at"),
        )
        .filter("rejected > 0")
    )
    return client_days.join(
        _compute_peak_loads(
            decisions, client_days.select(*day_key), rate.window_seconds
        ),
        day_key,
    )
