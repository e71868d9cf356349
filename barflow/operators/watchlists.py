"""Bulk watchlist operations: reads, edits and joins with price data.

Stored lists keep their case, duplicates and nulls, except for entries affected by an edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.dates import utc_day
from barflow.functions.text import normalize_symbol
from barflow.operators.bars import latest_version_close, deduplicate_closes
from barflow.operators.indicators import compute_daily_smas, with_rsi
from barflow.operators.quality import STALE
from barflow.operators.serving import get_latest_daily_rows
from barflow.operators.signals import trend_signal
from barflow.operators.skew import lookup_join

ADD, REMOVE = "add", "remove"


def _coalesce_to_empty_array(symbols: str) -> Column:
    return F.coalesce(symbols, F.array().cast("array<string>"))


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return one row per ``uid`` and distinct ``symbol`` on that user's list."""
    return watchlists.select(
        "uid", F.explode(F.array_distinct("symbols")).alias("symbol")
    ).dropna(subset="symbol")


def count_watchers(watchlists: DataFrame) -> DataFrame:
    """Count the ``watchers`` of each symbol."""
    return (
        explode_watchlists(watchlists)
        .groupBy("symbol")
        .agg(F.count("*").alias("watchers"))
    )


def fill_null_lists(watchlists: DataFrame) -> DataFrame:
    """Replace null symbol lists with empty arrays."""
    return watchlists.select(
        "uid", _coalesce_to_empty_array("symbols").alias("symbols")
    )


def get_watchlists(watchlists: DataFrame, users: DataFrame) -> DataFrame:
    """Return the watchlist of each distinct ``uid`` in ``users``, defaulting to an empty list."""
    return fill_null_lists(
        users.select("uid").dropna().distinct().join(watchlists, "uid", "left")
    )


def clean_edits(raw_edits: DataFrame) -> DataFrame:
    """Filter an edit log to adds and removes and normalize their symbols. Edits with a blank symbol are dropped."""
    edits = raw_edits.filter(F.col("edit_type").isin(ADD, REMOVE)).withColumn(
        "symbol", normalize_symbol("symbol")
    )
    return edits.dropna(subset="symbol")


def _compute_net_changes(edits: DataFrame) -> DataFrame:
    """Return, per user, the symbols that were ever ``removed`` and, in order, those ``added`` and not removed again.

    Only a symbol's last remove and the first add after it matter, so the log is never replayed. A
    user's edits are reduced to at most two entries per symbol before being collected into one row.
    """
    entry_key = ["uid", "symbol"]
    seq = F.col("seq")
    removed_at = F.col("removed_at")
    last_removes = (
        edits.filter(F.col("edit_type") == REMOVE)
        .groupBy(*entry_key)
        .agg(F.max(seq).alias("removed_at"))
    )
    is_effective_add = (F.col("edit_type") == ADD) & (
        removed_at.isNull() | (seq > removed_at)
    )
    symbol_changes = (
        lookup_join(edits, last_removes, entry_key, "left")
        .groupBy(*entry_key)
        .agg(
            F.bool_or(removed_at.isNotNull()).alias("was_removed"),
            F.min(F.when(is_effective_add, seq)).alias("added_at"),
        )
    )
    additions = F.collect_list(
        F.when(F.col("added_at").isNotNull(), F.struct("added_at", "symbol"))
    )
    return symbol_changes.groupBy("uid").agg(
        F.collect_list(F.when(F.col("was_removed"), F.col("symbol"))).alias("removed"),
        F.sort_array(additions)["symbol"].alias("added"),
    )


def _apply_net_changes(lists_with_changes: DataFrame) -> DataFrame:
    stored = _coalesce_to_empty_array("symbols")
    removed = _coalesce_to_empty_array("removed")
    # array_except uses hashing rather than a linear search, but it also deduplicates, so lists with duplicates use filter.
    retained = F.when(
        F.array_distinct(stored) == stored, F.array_except(stored, removed)
    ).otherwise(
        F.filter(
            stored, lambda symbol: symbol.isNull() | ~F.array_contains(removed, symbol)
        )
    )
    return lists_with_changes.withColumn("kept", retained).select(
        "uid",
        F.concat(
            "kept", F.array_except(_coalesce_to_empty_array("added"), "kept")
        ).alias("symbols"),
    )


def compute_updated_lists(watchlists: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``edits`` (uid, seq, edit_type, symbol) in ``seq`` order and return only the edited users' lists.

    An add appends a symbol if it is absent, and a remove deletes every matching entry. Symbols are
    not normalized here; see :func:`clean_edits`. Duplicate edits have no further effect.
    """
    return _apply_net_changes(
        _compute_net_changes(edits).join(watchlists, "uid", "left")
    )


def apply_edits(watchlists: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits like :func:`compute_updated_lists`, but also return the lists of all other users."""
    return _apply_net_changes(
        _compute_net_changes(edits).join(watchlists, "uid", "full")
    )


def add_to_watchlists(watchlists: DataFrame, adds: DataFrame) -> DataFrame:
    """Normalize and append the symbols in ``adds`` (uid, symbol, seq), creating lists as needed; return all lists."""
    return apply_edits(
        watchlists, clean_edits(adds.withColumn("edit_type", F.lit(ADD)))
    )


def remove_from_watchlists(watchlists: DataFrame, removes: DataFrame) -> DataFrame:
    """Normalize and remove the symbols in ``removes`` (uid, symbol); return all lists."""
    return apply_edits(
        watchlists,
        clean_edits(removes.withColumns({"edit_type": F.lit(REMOVE), "seq": F.lit(0)})),
    )


def build_watchlist_dashboard(watchlists: DataFrame, prices: DataFrame) -> DataFrame:
    """Return every watched symbol with its list position and, if it has bars, its latest close, RSI and trend."""
    entries = (
        watchlists.select("uid", F.posexplode("symbols").alias("index", "symbol"))
        .dropna(subset="symbol")
        .groupBy("uid", "symbol")
        .agg((F.min("index") + 1).alias("list_position"))
    )
    daily_indicators = with_rsi(
        compute_daily_smas(prices, latest_version_close())
    ).select(
        "symbol",
        "date",
        F.col("close").alias("latest_close"),
        "rsi_14",
        trend_signal().alias("trend_signal"),
    )
    latest = get_latest_daily_rows(daily_indicators)
    return lookup_join(entries, latest, ["symbol"], "left").select(
        *entries.columns, *latest.columns[1:]
    )


def build_watchlist_quality_alerts(
    watchlists: DataFrame, findings: DataFrame
) -> DataFrame:
    """Count the affected symbols and critical findings for each user who watches a symbol with such findings."""
    critical_by_symbol = (
        findings.filter(F.col("severity") == "critical")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("findings"),
            F.bool_or(F.col("check_name") == STALE).alias("is_stale"),
            F.max("affected_date").alias("newest"),
        )
    )
    return (
        lookup_join(explode_watchlists(watchlists), critical_by_symbol, ["symbol"])
        .groupBy("uid")
        .agg(
            F.count("*").alias("affected_symbols"),
            F.count_if("is_stale").alias("stale_count"),
            F.sum("findings").alias("findings"),
            F.max("newest").alias("newest_affected_date"),
        )
    )


def compute_return_since_added(raw_edits: DataFrame, prices: DataFrame) -> DataFrame:
    """For each add, find the latest positive close as of its UTC day and the return from that to the last close.

    The as-of lookup runs on the distinct days on which a symbol was added, so its size is bounded by the
    calendar. The result is then joined back to the adds.
    """
    adds = (
        clean_edits(raw_edits)
        .filter(F.col("edit_type") == ADD)
        .select(
            "seq",
            "uid",
            "symbol",
            F.struct(utc_day("edited_at").alias("date")).alias("added"),
        )
    )
    # The struct makes the join null-safe: an add without a timestamp still matches, and sorts before all bars.
    lookup_keys = (
        adds.select("symbol", "added")
        .distinct()
        .withColumn("date", F.col("added.date"))
    )
    bars = deduplicate_closes(prices).filter("close > 0")

    as_of_window = Window.partitionBy("symbol").orderBy(
        "date", F.col("close").asc_nulls_last()
    )
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_prices = (
        bars.unionByName(lookup_keys, allowMissingColumns=True)
        .select(
            "symbol",
            "added",
            F.max(F.when(F.col("close").isNotNull(), F.col("date")))
            .over(as_of_window)
            .alias("entry_date"),
            F.last("close", ignorenulls=True).over(as_of_window).alias("entry_close"),
            F.last("close", ignorenulls=True).over(full_window).alias("last_close"),
        )
        .filter(F.col("added").isNotNull())
    )
    total_return = (F.col("last_close") / F.col("entry_close") - 1).alias(
        "total_return"
    )
    return lookup_join(adds.distinct(), as_of_prices, ["symbol", "added"]).select(
        "seq", "uid", "symbol", "entry_date", "entry_close", "last_close", total_return
    )
