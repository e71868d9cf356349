"""A stream that keeps the open data quality findings up to date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barflow.functions.dates import to_utc_date, utc_now
from barflow.operators import quality
from barflow.operators.merge import replace_groups
from barflow.operators.skew import broadcast_if_small
from barflow.session import materialize
from barflow.sources.schemas import BAR_KEY, DATE, FINDINGS, PRICES
from barflow.sources.store import Store
from barflow.sources.tables import Table, TableSpec, partition_by_quarter
from barflow.streaming.micro_batches import (
    MICRO_BATCH_COLUMN,
    MicroBatch,
    add_batch_id_field,
    start,
)

RECEIVED_BARS = TableSpec(
    "received_bars",
    add_batch_id_field(PRICES),
    [partition_by_quarter("date")],
    BAR_KEY,
    bucketed=True,
)

# Besides its findings, each symbol has a marker row (null check name) with its latest date and the date of its last
# staleness check. This lets a symbol be flagged as stale without a new bar and ensures no partition is left empty.
_OPEN_FINDINGS_SCHEMA = StructType(
    [FINDINGS[name] for name in quality.FINDING_COLUMNS]
).add("aged_on", DATE)
OPEN_FINDINGS = TableSpec(
    "open_findings", _OPEN_FINDINGS_SCHEMA, [], ["symbol"], bucketed=True
)


def _append_last_date_markers(
    findings_df: DataFrame, newest: DataFrame, today: date
) -> DataFrame:
    markers_df = newest.select(
        "symbol",
        F.col("last_date").alias("affected_date"),
        F.lit(today).alias("aged_on"),
    )
    return findings_df.unionByName(markers_df, allowMissingColumns=True)


def _refresh_staleness(table: Table, today: date) -> None:
    """Re-evaluate staleness once a day for symbols with no new data, without reading any bars."""
    if not table.read(F.col("aged_on") != today).isEmpty():
        last_dates_df = table.read(F.isnull("check_name")).select(
            "symbol", F.col("affected_date").alias("last_date")
        )
        other_findings_df = table.read(F.col("check_name") != quality.STALE)
        findings_df = quality.union_findings(
            other_findings_df, quality.find_stale_symbols(last_dates_df, today)
        )
        table.replace_partitions(
            _append_last_date_markers(findings_df, last_dates_df, today)
        )


def quality_stream(
    store: Store,
    bars: DataFrame,
    as_of: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the quality checks on the full history of each symbol with new bars, replacing its previous findings.

    Bars and findings are bucketed by symbol, so a batch reads only its own buckets, however many batches preceded it.
    """

    def process_batch(batch: MicroBatch) -> None:
        bars_table = store.table(RECEIVED_BARS)
        findings_table = store.table(OPEN_FINDINGS)
        today = as_of or to_utc_date(utc_now())
        incoming_df = materialize(batch.stamp(batch.rows))
        bars_table.merge(
            incoming_df,
            lambda existing, updates: existing.filter(
                F.col(MICRO_BATCH_COLUMN) != batch.number
            ).union(updates),
        )

        history_df = bars_table.read_matching(
            broadcast_if_small(incoming_df.select("symbol").distinct())
        )
        profiles_df = materialize(quality.series_profiles(history_df))
        findings_df = _append_last_date_markers(
            quality.run_all_checks(history_df, today, profiles_df), profiles_df, today
        )
        findings_table.merge(
            findings_df,
            lambda existing, updates: replace_groups(existing, updates, "symbol"),
        )
        _refresh_staleness(findings_table, today)

    return start(store, "quality", bars, process_batch, interval)


def open_findings(store: Store) -> DataFrame:
    """Return the open findings for all bars received so far."""
    return (
        store.table(OPEN_FINDINGS)
        .read(F.isnotnull("check_name"))
        .select(*quality.FINDING_COLUMNS)
    )
