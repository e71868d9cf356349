"""Request log analytics: traffic, audience size, heavy hitters and linked clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.dates import truncate_to_minute, utc_day
from barflow.operators.components import connected_components
from barflow.operators.requests import (
    SYMBOL_READ_ROUTES,
    UNKNOWN_CLIENT,
    with_client_key,
    with_route,
)
from barflow.operators.skew import lookup_join
from barflow.session import materialize

# 2**13 registers give a standard error of about 1.1%, and small audiences are counted almost exactly.
_HLL_LG_CONFIG_K = 13
# Users and clients are nodes in the same graph; these prefixes prevent id collisions between them.
_CLIENT, _USER = "c", "u"


def extract_route_visits(request_log: DataFrame) -> DataFrame:
    """Return the minute, route, client key and ``request_id`` of each log row."""
    requests = with_route(with_client_key(request_log))
    return requests.select(
        truncate_to_minute("ts").alias("minute_start"),
        "route",
        "client_key",
        "request_id",
    )


def traffic_by_minute(visits: DataFrame) -> DataFrame:
    """Return exact counts of distinct requests and clients per minute and route."""
    group_cols = ["minute_start", "route", "client_key"]
    client_counts = (
        visits.select(*group_cols, "request_id").distinct().groupBy(*group_cols).count()
    )
    return client_counts.groupBy("minute_start", "route").agg(
        F.sum("count").alias("requests"), F.count("*").alias("client_count")
    )


def estimate_symbol_audience(request_log: DataFrame) -> DataFrame:
    """Count requests and approximate distinct clients per symbol, by day and week. Weeks merge daily HLL sketches."""
    reads = with_route(with_client_key(request_log)).filter(
        F.col("route").isin(*SYMBOL_READ_ROUTES)
    )
    # Hash the client key because the sketch ignores empty strings, which are valid client keys.
    reads = reads.select(
        "request_id",
        "symbol",
        utc_day("ts").alias("day"),
        F.xxhash64("client_key").alias("client"),
    )
    daily_sketches = (
        reads.distinct()
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("client", _HLL_LG_CONFIG_K).alias("clients"),
        )
    )
    periods = F.create_map(F.lit("day"), "day", F.lit("week"), F.trunc("day", "week"))
    return (
        daily_sketches.select("*", F.explode(periods).alias("period", "period_start"))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        )
    )


def find_heavy_hitter_clients(request_log: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find clients that sent more than ``1 / one_in`` of a day's requests, using a frequent-items sketch.

    The sketch never undercounts, and overcounts by less than half of that threshold. It therefore misses
    no heavy hitter and reports no client below half the threshold.
    """
    requests = (
        with_client_key(request_log)
        .select("request_id", "client_key", utc_day("ts").alias("request_date"))
        .distinct()
    )
    top_clients = F.call_function(
        "approx_top_k", F.col("client_key"), F.lit(2 * one_in), F.lit(10 * one_in)
    )
    return (
        requests.groupBy("request_date")
        .agg(top_clients.alias("leaders"), F.count("*").alias("day_requests"))
        .select(
            "request_date",
            F.inline("leaders").alias("client_key", "approx_requests"),
            "day_requests",
        )
        .filter(F.col("approx_requests") * one_in > F.col("day_requests"))
    )


def find_linked_clients(request_log: DataFrame) -> DataFrame:
    """Group client addresses connected through shared accounts, keying each group by its minimum address."""
    authenticated = with_client_key(request_log).filter(
        F.col("uid").isNotNull() & ~F.col("client_key").isin(UNKNOWN_CLIENT, "")
    )
    edges = authenticated.select(
        F.concat(F.lit(_CLIENT), "client_key"), F.concat(F.lit(_USER), "uid")
    )
    node = F.col("node")
    client_key = F.when(
        node.startswith(_CLIENT), F.substr(node, F.lit(len(_CLIENT) + 1))
    )
    members = materialize(
        connected_components(edges).select("component", client_key.alias("client_key"))
    )
    groups = members.groupBy("component").agg(
        F.min("client_key").alias("group_key"),
        F.count("client_key").alias("group_clients"),
        F.count_if(F.col("client_key").isNull()).alias("group_users"),
    )
    return lookup_join(members.dropna(subset="client_key"), groups, ["component"]).drop(
        "component"
    )
