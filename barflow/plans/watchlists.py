"""Jobs that update the watchlist table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barflow.operators.admission import REQUEST_LIMIT, WRITE_LIMIT, get_admitted_edits
from barflow.operators.throttle import RateLimit
from barflow.operators.watchlists import (
    clean_edits,
    compute_updated_lists,
    fill_null_lists,
)
from barflow.sources.store import Store


def import_watchlists(store: Store, watchlists: DataFrame) -> None:
    """Upsert complete watchlists, replacing any existing list for the same user."""
    store.watchlists.upsert(fill_null_lists(watchlists))


def upsert_edits(store: Store, edits: DataFrame) -> None:
    """Apply edits (uid, seq, edit_type, symbol) to the stored watchlists without normalizing their symbols."""
    store.watchlists.upsert(compute_updated_lists(store.watchlists.read(), edits))


def edit_watchlists(store: Store, raw_edits: DataFrame) -> None:
    """Normalize a log of add and remove edits and apply it to the stored watchlists."""
    upsert_edits(store, clean_edits(raw_edits))


def apply_requests(
    store: Store,
    request_log: DataFrame,
    rate: RateLimit = REQUEST_LIMIT,
    write_rate: RateLimit = WRITE_LIMIT,
) -> None:
    """Apply the writes in a request log that pass authentication and both rate limits."""
    upsert_edits(store, get_admitted_edits(request_log, rate, write_rate))
