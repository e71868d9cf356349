"""The scheduled load: ingest landed feeds and refresh the indicators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.dates import to_utc_date, utc_now
from barflow.operators.feeds import deduplicate_bars_by_arrival, parse_and_split_feeds
from barflow.operators.merge import upsert_prices
from barflow.operators.universe import (
    compute_ingest_lookback,
    filter_bars_in_lookback,
    symbol_universe,
)
from barflow.plans.refresh import ALL_STAGES, Stage, new_run_id, refresh
from barflow.session import shuffles_sized_for, staging
from barflow.sources.inputs import read_input
from barflow.sources.store import Store, overwrite_run_rows


@dataclass(frozen=True)
class Feeds:
    """The input DataFrames for a load."""

    symbol_lists: DataFrame
    stock_history: DataFrame
    crypto_payloads: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Feeds:
        input_names = ("symbol_lists", "stock_history", "crypto_payloads")
        return cls(
            *[read_input(spark, folder, name, file_format) for name in input_names]
        )


def load_feeds(store: Store, feeds: Feeds, now: datetime, run_id: str) -> None:
    """Upsert the missing bars for the configured symbols. A failed fetch is quarantined in full."""
    today = to_utc_date(now)
    prices = store.prices.read()
    lookbacks = compute_ingest_lookback(
        symbol_universe(feeds.symbol_lists), prices, today
    )
    with staging(store.spark), shuffles_sized_for(
        prices, feeds.stock_history, feeds.crypto_payloads
    ):
        bars, failed_fetches = parse_and_split_feeds(
            feeds.stock_history, feeds.crypto_payloads, now
        )
        overwrite_run_rows(store.failed_fetches, failed_fetches, run_id)
        store.prices.merge(
            deduplicate_bars_by_arrival(
                filter_bars_in_lookback(bars, lookbacks, today)
            ),
            upsert_prices,
        )


def daily_load(
    store: Store,
    feeds: Feeds,
    now: datetime | None = None,
    run_id: str | None = None,
    stages: Sequence[Stage] = ALL_STAGES,
    single_pass: bool = True,
) -> str:
    """Load the feeds and refresh the store, even if there is no new data; return the run id.

    To resume an interrupted load, call this again with the same ``run_id``. If ``single_pass``
    is false, each indicator stage is run and timed separately.
    """
    now = now or utc_now()
    run_id = run_id or new_run_id()
    load_feeds(store, feeds, now, run_id)
    return refresh(store, now, run_id, stages=stages, single_pass=single_pass)
