"""Streams that keep the price table and its derived tables up to date."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from barflow.functions.dates import utc_now
from barflow.operators.feeds import (
    FETCH_KEY,
    deduplicate_bars_by_arrival,
    parse_and_split_feeds,
)
from barflow.operators.indicators import technical_indicators
from barflow.operators.merge import replace_groups, upsert_prices
from barflow.operators.records import get_latest_valid_records
from barflow.operators.serving import latest_indicators, prune_older_days
from barflow.operators.skew import broadcast_if_small
from barflow.plans.backfill import validate_and_quarantine
from barflow.plans.refresh import (
    INDICATOR_STAGES,
    StageFailedError,
    has_succeeded,
    refresh,
)
from barflow.session import materialize
from barflow.sources.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    INDICATOR_COLUMNS,
    LONG,
    STRING,
    schema,
)
from barflow.sources.store import Store, overwrite_run_rows
from barflow.sources.tables import TableSpec, partition_by_quarter
from barflow.streaming.micro_batches import MicroBatch, start

CURRENT_STATE = TableSpec(
    "current_state",
    schema(
        symbol=STRING,
        date=DATE,
        asset_type=STRING,
        **dict.fromkeys(["latest_close", "latest_volume", *INDICATOR_COLUMNS], DOUBLE),
        trend_signal=STRING,
    ),
    partitions=[],
    cluster_by=["symbol"],
    bucketed=True,
)


def _make_applied_versions_spec(stream_name: str) -> TableSpec:
    versions_schema = schema(symbol=STRING, date=DATE, version=ArrayType(LONG))
    return TableSpec(
        f"{stream_name}_versions",
        versions_schema,
        [partition_by_quarter("date")],
        BAR_KEY,
        bucketed=True,
    )


def _upsert_unless_superseded(
    store: Store, batch: MicroBatch, bars_df: DataFrame
) -> None:
    """Upsert bars, skipping those for which the stream has already applied a higher ``version``."""
    versions_table = store.table(_make_applied_versions_spec(batch.stream))
    applied_df = versions_table.read_around(bars_df).withColumnRenamed(
        "version", "applied"
    )
    updates_df = materialize(
        bars_df.join(applied_df, BAR_KEY, "left").filter(
            "applied IS NULL OR version >= applied"
        )
    )
    store.prices.merge(updates_df, upsert_prices)
    versions_table.upsert(updates_df)


def _apply_records(store: Store, batch: MicroBatch) -> DataFrame | None:
    """Upsert a batch of staged records and return the symbols to recompute, or None (all) for the first batch."""
    conformed_df = validate_and_quarantine(store, batch.rows, batch.run_id)
    _upsert_unless_superseded(store, batch, get_latest_valid_records(conformed_df))
    return (
        conformed_df.filter("valid").select("symbol").distinct()
        if batch.number
        else None
    )


def ingest_stream(
    store: Store,
    records: DataFrame,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate and upsert staged records as they arrive, running an audited refresh after every batch.

    The highest ``record_id`` per bar wins, regardless of arrival order. Every batch checks all symbols. The first
    batch also recomputes all indicators, while later batches recompute only their own symbols and would not repair
    an earlier failure. Failed indicators are therefore retried in a separate run; if that fails too, the stream stops.
    """

    def process_batch(batch: MicroBatch) -> None:
        run_refresh = partial(
            refresh,
            store,
            now,
            symbols=_apply_records(store, batch),
            is_stopping=batch.is_stopping,
        )
        if not has_succeeded(store, run_refresh(batch.run_id)) and not has_succeeded(
            store, run_refresh(stages=INDICATOR_STAGES)
        ):
            raise StageFailedError(
                f"the indicators of {batch.run_id} could not be stored"
            )

    return start(store, "ingest", records, process_batch, interval)


def latest_trend_stream(
    store: Store, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert staged records as they arrive and maintain a table of each symbol's latest indicators and trend.

    A correction changes every later average, so each affected symbol is recomputed from its full history.
    """

    def process_batch(batch: MicroBatch) -> None:
        affected_symbols_df = _apply_records(store, batch)
        if affected_symbols_df is None:
            prices_df = store.prices.read_by_shard()
        else:
            prices_df = store.prices.read_matching(
                broadcast_if_small(affected_symbols_df), by_shard=True
            )
        latest_df = latest_indicators(
            *prune_older_days(technical_indicators(prices_df, utc_now()), prices_df)
        )
        store.table(CURRENT_STATE).merge(
            latest_df,
            lambda existing, updates: replace_groups(existing, updates, "symbol"),
        )

    return start(store, "latest_trend", records, process_batch, interval)


def feed_stream(
    store: Store,
    history: DataFrame,
    payloads: DataFrame,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert bars from the stock and coin feeds. All rows of a stock fetch must arrive in the same batch.

    Both feeds run in one query so that the price table has a single writer.
    """

    def process_batch(batch: MicroBatch) -> None:
        stocks_df, coins_df = (
            batch.rows.dropna(subset=feed).select(f"{feed}.*")
            for feed in ("stock", "coin")
        )
        bars_df, failed_df = parse_and_split_feeds(
            stocks_df, coins_df, now or utc_now()
        )
        is_other_batch = F.col("run_id").startswith(f"{batch.stream}-") & (
            F.col("run_id") != batch.run_id
        )
        new_failures_df = failed_df.join(
            store.failed_fetches.read(is_other_batch), FETCH_KEY, "left_anti"
        )
        overwrite_run_rows(store.failed_fetches, new_failures_df, batch.run_id)
        _upsert_unless_superseded(store, batch, deduplicate_bars_by_arrival(bars_df))

    feeds_df = history.select(F.struct("*").alias("stock")).unionByName(
        payloads.select(F.struct("*").alias("coin")), allowMissingColumns=True
    )
    return start(store, "feed", feeds_df, process_batch, interval)
