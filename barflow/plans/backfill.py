"""Jobs that repair the stored prices: staged corrections, reloads of restated series, and compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.dates import utc_now
from barflow.operators import restatements
from barflow.operators.bars import compact_prices
from barflow.operators.feeds import parse_and_split_feeds
from barflow.operators.merge import upsert_prices
from barflow.operators.records import (
    build_batch_report,
    validate_records,
    get_latest_valid_records,
    collapse_batches,
    split_rejected_batches,
)
from barflow.operators.skew import broadcast_if_small
from barflow.plans.refresh import INDICATOR_STAGES, new_run_id, refresh
from barflow.session import materialize, staging
from barflow.sources.store import ALL_TABLES, Store, overwrite_run_rows


def validate_and_quarantine(
    store: Store, records: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Validate staged records and quarantine the invalid ones with their raw text; return all records."""
    validated = materialize(validate_records(records))
    overwrite_run_rows(
        store.rejected_records,
        validated.filter(~F.col("valid")),
        run_id or new_run_id(),
    )
    return validated


def _upsert_valid_records(
    store: Store, records: DataFrame, run_id: str | None
) -> DataFrame:
    validated = validate_and_quarantine(store, records, run_id)
    store.prices.merge(get_latest_valid_records(validated), upsert_prices)
    return validated.filter("valid")


def upsert_records(store: Store, records: DataFrame, run_id: str | None = None) -> None:
    """Upsert every valid record into the price table, regardless of batch, and quarantine the rest."""
    with staging(store.spark):
        _upsert_valid_records(store, records, run_id)


def apply_corrections(
    store: Store,
    records: DataFrame,
    now: datetime | None = None,
    run_id: str | None = None,
) -> str:
    """Upsert staged records and recompute indicators for the affected symbols only; return the run id."""
    run_id = run_id or new_run_id()
    with staging(store.spark):
        return refresh(
            store,
            now,
            run_id,
            symbols=_upsert_valid_records(store, records, run_id),
            stages=INDICATOR_STAGES,
        )


def upsert_atomic_batches(
    store: Store, records: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Upsert each batch atomically, in batch id order; return the stored per-batch report.

    The batches are collapsed into a single merge, so the table is rewritten only once.
    """
    run_id = run_id or new_run_id()
    is_current_run = F.col("run_id") == run_id
    with staging(store.spark):
        validated = materialize(validate_records(records))
        # A retry keeps the original report, which was computed against the prices before the merge.
        if store.batch_reports.read(is_current_run).isEmpty():
            overwrite_run_rows(
                store.batch_reports,
                build_batch_report(validated, store.prices.read()),
                run_id,
            )
        accepted, rejected = split_rejected_batches(validated)
        overwrite_run_rows(store.rejected_records, rejected, run_id)
        store.prices.merge(collapse_batches(accepted), upsert_prices)
    return store.batch_reports.read(is_current_run).drop("run_id")


def reload_restated(
    store: Store,
    history: DataFrame,
    payloads: DataFrame,
    now: datetime | None = None,
    run_id: str | None = None,
) -> str:
    """Repair the series that the feeds have rescaled and recompute their indicators; return the run id.

    Restatements are no longer detectable once repaired, so they are logged first. A run interrupted after the
    repair reads them from that log when retried with the same ``run_id``.
    """
    now = now or utc_now()
    run_id = run_id or new_run_id()
    with staging(store.spark):
        feed_bars = materialize(
            restatements.deduplicate_series_bars(
                parse_and_split_feeds(history, payloads, now)[0]
            )
        )
        restated = broadcast_if_small(
            restatements.restated_histories(
                feed_bars, store.prices.read_around(feed_bars)
            )
        )
        if not restated.isEmpty():
            overwrite_run_rows(store.restatements, restated, run_id)
            store.prices.replace_partitions(
                restatements.apply_restatements(
                    store.prices.read_around(restated), feed_bars, restated
                )
            )
        return refresh(
            store,
            now,
            run_id,
            store.restatements.read(F.col("run_id") == run_id),
            INDICATOR_STAGES,
        )


def copy_store(source: Store, target: Store) -> None:
    """Copy all tables to a new store, with buckets sized for the current data. Streams restart from scratch there."""
    if target.exists():
        raise FileExistsError(f"there already is a store at {target.root}")
    for spec in ALL_TABLES:
        if not (rows := source.table(spec).read()).isEmpty():
            target.table(spec).append(rows)


def compact(store: Store, prices: DataFrame | None = None) -> DataFrame:
    """Write one bar per symbol and day of ``prices`` (default: the stored prices); return the bars with ``copies``."""
    compacted = materialize(
        compact_prices(store.prices.read() if prices is None else prices)
    )
    store.prices.replace_partitions(compacted)
    return compacted
