"""Batch job that replays a request log against a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.admission import (
    OK,
    REQUEST_LIMIT,
    WRITE_LIMIT,
    writes_to_edits,
    classify_requests,
)
from barflow.operators.answers import build_watchlist_responses, build_market_responses
from barflow.operators.requests import SYMBOL_READ_ROUTES, WRITE_ROUTES
from barflow.operators.serving import (
    get_latest_per_symbol,
    filter_latest_bar_candidates,
)
from barflow.operators.throttle import RateLimit
from barflow.plans.dashboard import Dashboard
from barflow.plans.watchlists import upsert_edits
from barflow.session import materialize, materialize_result, shuffles_sized_for


def serve_requests(
    dashboard: Dashboard,
    log: DataFrame,
    rate: RateLimit = REQUEST_LIMIT,
    write_rate: RateLimit = WRITE_LIMIT,
) -> DataFrame:
    """Serve the reads and apply the writes that pass rate limiting, authentication and validation.

    Each watchlist read reflects the writes that preceded it. Returns a summary of each response.
    """
    store, route = dashboard.store, F.col("route")
    prices = store.prices.read()
    indicators = store.indicators.read()

    def process_requests() -> DataFrame:
        accepted = materialize(
            classify_requests(log, prices, rate, write_rate).filter(
                F.col("outcome") == OK
            )
        )
        edits = writes_to_edits(accepted.filter(route.isin(*WRITE_ROUTES)))
        market_responses = build_market_responses(
            accepted.filter(route.isin("symbols", *SYMBOL_READ_ROUTES)),
            dashboard.symbols(),
            prices,
            indicators,
            get_latest_per_symbol(
                indicators, filter_latest_bar_candidates(prices, indicators)
            ),
            dashboard.as_of,
        )
        # Materialize before the upsert, since these responses are built from the pre-edit watchlists.
        watchlist_responses = materialize(
            build_watchlist_responses(
                accepted.filter(route == "list_read"), store.watchlists.read(), edits
            )
        )
        upsert_edits(store, edits)
        return market_responses.unionByName(
            watchlist_responses, allowMissingColumns=True
        )

    with shuffles_sized_for(log, prices):
        return materialize_result(store.spark, process_requests)
