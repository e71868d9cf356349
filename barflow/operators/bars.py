"""Deduplication, forward filling and resampling of stored bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.dates import is_weekday
from barflow.functions.rounding import VOLUME_PLACES, from_units, nan_to_null, to_units
from barflow.operators.indicators import symbol_date_window
from barflow.sources.schemas import BAR_KEY, OHLCV, PRICES

# Sort order for deduplicating bars: the greatest version is kept, and nulls sort lowest.
_VERSION_ORDER = ["ingested_at", "close", "volume", "high", "low", "open", "asset_type"]


def latest_version() -> Column:
    """Return an aggregate that selects the most recently ingested version of a bar as a struct, with NaN as null."""
    return F.max(
        F.struct(
            *[
                nan_to_null(name).alias(name) if name in OHLCV else name
                for name in _VERSION_ORDER
            ]
        )
    )


def compact_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate to the most recently ingested bar per symbol and day; ``copies`` counts all versions."""
    deduplicated = prices.groupBy(*BAR_KEY).agg(
        latest_version().alias("bar"), F.count("*").alias("copies")
    )
    return deduplicated.select(*BAR_KEY, "bar.*", "copies").select(
        *PRICES.names, "copies"
    )


def latest_version_close() -> Column:
    """Return an aggregate for only the close of :func:`latest_version`, which reads and shuffles far less data."""
    return F.max(F.struct("ingested_at", nan_to_null("close").alias("close")))[
        "close"
    ].alias("close")


def deduplicate_closes(prices: DataFrame) -> DataFrame:
    """Return the close of each bar that :func:`compact_prices` keeps."""
    return prices.groupBy(*BAR_KEY).agg(latest_version_close())


def forward_fill_closes(prices: DataFrame) -> DataFrame:
    """Return a close for every weekday and bar date in a symbol's history, forward-filling missing values."""
    window = symbol_date_window()
    bar_date = F.col("date")
    non_null_close = F.when(
        F.col("close").isNotNull(), F.struct("close", bar_date.alias("source_date"))
    )
    date_ranges = deduplicate_closes(prices).select(
        "symbol",
        bar_date.alias("bar_date"),
        F.coalesce(F.date_sub(F.lead(bar_date).over(window), 1), bar_date).alias(
            "until"
        ),
        F.last(non_null_close, ignorenulls=True).over(window).alias("known"),
    )
    return (
        date_ranges.withColumn("date", F.explode(F.sequence("bar_date", "until")))
        .filter((F.col("date") == F.col("bar_date")) | is_weekday(F.col("date")))
        .select(*BAR_KEY, "known.*")
        .withColumn(
            "carried", F.coalesce(F.col("source_date") < F.col("date"), F.lit(False))
        )
    )


def resample_bars(
    prices: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to ``periods`` (week, month, quarter or year). Weeks start on Monday."""

    def date_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("date"))

    period_starts = [
        F.struct(
            F.lit(name).alias("period"), F.trunc("date", name).alias("period_start")
        )
        for name in periods
    ]
    return (
        compact_prices(prices)
        .select(*BAR_KEY, *OHLCV, F.inline(F.array(*period_starts)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            from_units(
                F.sum(to_units(F.col("volume"), VOLUME_PLACES)), VOLUME_PLACES
            ).alias("volume"),
            F.count("*").alias("bars"),
        )
    )


def get_last_dates(prices: DataFrame) -> DataFrame:
    """Return the date of each symbol's latest bar as ``last_date``."""
    return prices.groupBy("symbol").agg(F.max("date").alias("last_date"))
