"""Dashboard queries: symbols, history, charts and latest indicators.

Each query covers all symbols unless a ``symbol`` is given, which is upper-cased before the lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.rounding import nan_to_null
from barflow.operators.merge import dedupe_keep_last
from barflow.operators.signals import trend_signal
from barflow.operators.skew import (
    broadcast_if_small,
    lookup_join,
    sort_by_range,
    estimate_task_count,
)
from barflow.sources.schemas import BAR_KEY, INDICATOR_COLUMNS, OHLCV

# Lookback period of a history query, in days: the default, the bounds and the chart presets.
DEFAULT_DAYS = 90
MIN_DAYS, MAX_DAYS = 1, 1825
CHART_RANGES = (30, 90, 180, 365)

LATEST_VIEW = "vw_latest_indicators"

# Number of hash buckets for symbols when prefiltering for their latest bars.
_SYMBOL_HASH_BUCKETS = 1024


def get_range_start(as_of: date, days: int) -> date:
    """Return the inclusive start date of a history query. The range has no upper bound."""
    if not MIN_DAYS <= days <= MAX_DAYS:
        raise ValueError(f"days must be between {MIN_DAYS} and {MAX_DAYS}, not {days}")
    return as_of - timedelta(days=days)


def filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Filter to one symbol, or return all rows if ``symbol`` is None."""
    return df if symbol is None else df.filter(F.col("symbol") == symbol.upper())


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter to the symbols listed in the ``symbol`` column of ``symbols``."""
    requested_symbols = broadcast_if_small(
        symbols.select(F.upper("symbol").alias("symbol")).distinct()
    )
    return lookup_join(df, requested_symbols, ["symbol"], "left_semi")


def _select_recent_rows(
    df: DataFrame, as_of: date, symbol: str | None, days: int, columns: Sequence[str]
) -> DataFrame:
    return (
        filter_by_symbol(df, symbol)
        .filter(F.col("date") >= get_range_start(as_of, days))
        .select(*BAR_KEY, *columns)
    )


def list_symbols(prices: DataFrame) -> DataFrame:
    """Return the distinct stored symbols, sorted by asset type and symbol."""
    return (
        prices.select("symbol", "asset_type").distinct().orderBy("asset_type", "symbol")
    )


def list_selectable_symbols(universe: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the symbols a user can select: the configured universe, or the stored symbols if it is empty."""
    return list_symbols(prices) if universe.isEmpty() else universe


def get_price_history(
    prices: DataFrame, as_of: date, symbol: str | None = None, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Return the stored bars of the last ``days`` days, sorted by symbol and date."""
    return sort_by_range(
        _select_recent_rows(prices, as_of, symbol, days, OHLCV), BAR_KEY
    )


def indicator_history(
    indicators: DataFrame,
    as_of: date,
    symbol: str | None = None,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Return the indicator rows of the last ``days`` days, sorted by date within each symbol."""
    recent = _select_recent_rows(indicators, as_of, symbol, days, INDICATOR_COLUMNS)
    num_partitions = estimate_task_count(recent) if symbol is None else None
    partitioned = (
        recent.repartition(num_partitions, "symbol")
        if num_partitions
        else recent.repartition("symbol")
    )
    return partitioned.sortWithinPartitions(*BAR_KEY)


def chart_series(
    prices: DataFrame,
    indicators: DataFrame,
    as_of: date,
    symbol: str | None = None,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Left join the bars of the last ``days`` days to their indicators, which are null for dates not yet refreshed."""
    bars = _select_recent_rows(prices, as_of, symbol, days, OHLCV)
    recent_indicators = _select_recent_rows(
        indicators, as_of, symbol, days, INDICATOR_COLUMNS
    )
    chart = lookup_join(bars, recent_indicators, BAR_KEY, "left")
    return sort_by_range(
        chart, BAR_KEY, estimate_task_count(chart) if symbol is None else None
    )


def get_chart_summary(
    prices: DataFrame, as_of: date, ranges: Sequence[int] = CHART_RANGES
) -> DataFrame:
    """Return the chart header for each symbol and range: point count, last close and whether an RSI is available.

    Every date with a close has an RSI except the first, so ``has_rsi`` needs only the first and last such dates.
    """
    bar_date = F.col("date")
    close = nan_to_null("close")
    close_date = F.when(close.isNotNull(), bar_date)
    start_dates = {days: get_range_start(as_of, days) for days in ranges}
    range_summaries = [
        F.struct(
            F.lit(days).alias("days"),
            F.count_if(bar_date >= start).alias("points"),
            (
                (F.max(close_date) >= start) & (F.max(close_date) > F.min(close_date))
            ).alias("has_rsi"),
        )
        for days, start in start_dates.items()
    ]
    return (
        prices.groupBy("symbol")
        .agg(
            F.array(*range_summaries).alias("ranges"),
            F.max(
                F.struct(bar_date.alias("last_date"), close.alias("last_close"))
            ).alias("newest"),
        )
        .select("symbol", "newest.*", F.inline("ranges"))
        .filter("points > 0")
        .select("symbol", "days", "points", "last_date", "last_close", "has_rsi")
        .fillna({"has_rsi": False})
    )


def get_latest_daily_rows(daily_df: DataFrame) -> DataFrame:
    """Return each symbol's latest row from a DataFrame with one row per symbol and date."""
    return dedupe_keep_last(daily_df, ["symbol"], ["date"]).drop("copies")


def filter_latest_bar_candidates(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Prefilter ``prices``, without shuffling it, to the bars on each symbol's latest indicator date.

    Hash collisions may leave a few false positives. Only (date, symbol hash bucket) pairs are broadcast, so
    the broadcast size is bounded by the date range rather than the number of symbols.
    """
    join_key = F.unix_date("date").cast("long") * _SYMBOL_HASH_BUCKETS + F.pmod(
        F.hash("symbol"), F.lit(_SYMBOL_HASH_BUCKETS)
    )
    latest_keys = (
        indicators.groupBy("symbol")
        .agg(F.max("date").alias("date"))
        .select(join_key.alias("_cell"))
        .distinct()
    )
    return (
        prices.withColumn("_cell", join_key)
        .join(F.broadcast(latest_keys), "_cell", "left_semi")
        .drop("_cell")
    )


def prune_older_days(
    indicators: DataFrame, prices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prune both inputs to roughly each symbol's latest rows, so :func:`latest_indicators` sorts and joins less data.

    ``indicators`` must have been computed from the same ``prices``, so that both end on the same dates.
    """
    return filter_latest_bar_candidates(
        indicators, prices
    ), filter_latest_bar_candidates(prices, prices)


def latest_indicators(indicators: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each symbol's latest indicators to that date's bars and add the trend signal.

    The latest date comes from the indicator table, so newer bars do not appear until the next refresh.
    """
    bars = prices.select(
        *BAR_KEY,
        "asset_type",
        F.col("close").alias("latest_close"),
        F.col("volume").alias("latest_volume"),
    )
    return lookup_join(bars, get_latest_daily_rows(indicators), BAR_KEY).select(
        *bars.columns,
        *INDICATOR_COLUMNS,
        trend_signal("latest_close").alias("trend_signal"),
        "calculated_at",
    )


def register_latest_view(
    indicators: DataFrame, prices: DataFrame, name: str = LATEST_VIEW
) -> DataFrame:
    """Register :func:`latest_indicators` as the temporary view ``name`` and return that view."""
    latest_indicators(indicators, prices).createOrReplaceTempView(name)
    return prices.sparkSession.table(name)


def get_latest_per_symbol(indicators: DataFrame, prices: DataFrame) -> DataFrame:
    """Deduplicate :func:`latest_indicators` to one row per symbol, keeping the bar with the highest close."""
    latest = latest_indicators(indicators, prices)
    sort_key = F.struct(
        nan_to_null("latest_close"), nan_to_null("latest_volume"), "asset_type"
    )
    return dedupe_keep_last(
        latest.withColumn("_rank", sort_key), ["symbol"], ["_rank"]
    ).select(*latest.columns)


def latest_for_symbol(
    indicators: DataFrame, prices: DataFrame, symbol: str
) -> DataFrame:
    """Return the latest row for one symbol, or an empty DataFrame if the symbol is unknown."""
    return get_latest_per_symbol(
        filter_by_symbol(indicators, symbol), filter_by_symbol(prices, symbol)
    )
