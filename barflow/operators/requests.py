"""Request log parsing: client identification, route matching and argument validation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.json_values import as_string, parse_object
from barflow.functions.text import strip
from barflow.operators.serving import DEFAULT_DAYS, MAX_DAYS, MIN_DAYS

UNKNOWN_CLIENT = "unknown"
HEALTH_PATH = "/health"

# Route name -> (HTTP method, path template). {symbol} matches one non-empty path segment.
ROUTES = {
    "health": ("GET", HEALTH_PATH),
    "symbols": ("GET", "/api/symbols"),
    "prices": ("GET", "/api/prices/{symbol}"),
    "indicators": ("GET", "/api/indicators/{symbol}"),
    "latest": ("GET", "/api/indicators/{symbol}/latest"),
    "list_read": ("GET", "/api/watchlist"),
    "list_add": ("POST", "/api/watchlist"),
    "list_remove": ("DELETE", "/api/watchlist/{symbol}"),
}
UNMATCHED_ROUTE = "other"
HISTORY_ROUTES = ("prices", "indicators")
SYMBOL_READ_ROUTES = (*HISTORY_ROUTES, "latest")
WRITE_ROUTES = ("list_add", "list_remove")
AUTHENTICATED_ROUTES = ("list_read", *WRITE_ROUTES)

# 1-based index of the symbol's path segment, counting the empty segment before the leading slash.
_SYMBOL_SEGMENT_INDEX = 4


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Rows that share one are assumed to be identical."""
    return log.dropDuplicates(["request_id"])


def with_client_key(log: DataFrame) -> DataFrame:
    """Add the ``client_key`` for rate limiting: the first forwarded address, else the client host, else unknown."""
    forwarded = F.col("forwarded_for")
    host = F.col("client_host")
    first_forwarded = F.when(
        forwarded != "", strip(F.substring_index(forwarded, ",", 1))
    )
    return log.withColumn(
        "client_key",
        F.coalesce(first_forwarded, F.when(host != "", host), F.lit(UNKNOWN_CLIENT)),
    )


def is_route(name: str) -> Column:
    """Check whether a request's method and full path match a route. The non-regex predicates can be pushed down."""
    method, template = ROUTES[name]
    prefix, placeholder, suffix = template.partition("{symbol}")
    path = F.col("path")
    if not placeholder:
        return (F.col("method") == method) & (path == template)
    pattern = rf"\A{re.escape(prefix)}[^/]+{re.escape(suffix)}\z"
    return (F.col("method") == method) & path.startswith(prefix) & path.rlike(pattern)


def with_route(log: DataFrame) -> DataFrame:
    """Add each request's ``route``, its ``symbol`` and ``days`` arguments, and any validation error as ``problem``.

    The symbol is upper-cased but not trimmed. ``problem`` is ``malformed``, ``out_of_range`` or null.
    """
    route = F.col("route")
    days_param = F.col("days_param")
    path_symbol = F.substring_index(
        F.substring_index("path", "/", _SYMBOL_SEGMENT_INDEX), "/", -1
    )
    symbol = F.when(
        route.isin(*SYMBOL_READ_ROUTES, "list_remove"), path_symbol
    ).otherwise(as_string(F.col("_sent.symbol")))

    accepts_days = route.isin(*HISTORY_ROUTES)
    is_integer = days_param.rlike(r"\A[+-]?[0-9]+\z")
    days_int = days_param.try_cast("int")
    days = F.when(days_param.isNull(), DEFAULT_DAYS).when(
        is_integer & days_int.between(MIN_DAYS, MAX_DAYS), days_int
    )
    days_error = F.when(is_integer, "out_of_range").otherwise("malformed")
    validation_error = F.when(accepts_days & F.col("days").isNull(), days_error).when(
        (route == "list_add") & F.col("symbol").isNull(), "malformed"
    )
    return (
        log.withColumn(
            "route",
            F.coalesce(
                *[F.when(is_route(name), name) for name in ROUTES],
                F.lit(UNMATCHED_ROUTE),
            ),
        )
        .withColumn(
            "_sent",
            parse_object(F.when(route == "list_add", F.col("body")), ["symbol"]),
        )
        .withColumns({"symbol": F.upper(symbol), "days": F.when(accepts_days, days)})
        .withColumn("problem", validation_error)
        .drop("_sent")
    )


def extract_client_keys(log: DataFrame) -> DataFrame:
    """Return the client key of each distinct request."""
    return deduplicate_requests(with_client_key(log).select("request_id", "client_key"))


def parse_request_routes(log: DataFrame) -> DataFrame:
    """Return the route and validated arguments of each distinct request."""
    return deduplicate_requests(
        with_route(log).select("request_id", "route", "symbol", "days", "problem")
    )
