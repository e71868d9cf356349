"""Trend signals, RSI zones, market breadth, trend streaks and indicator crossovers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.rounding import nan_to_null
from barflow.operators.bars import latest_version_close, latest_version
from barflow.operators.indicators import (
    symbol_date_window,
    compute_daily_smas,
    with_indicators,
    with_rsi,
)
from barflow.sources.schemas import BAR_KEY

BULLISH = "bullish"
BEARISH = "bearish"
NEUTRAL = "neutral"
OVERBOUGHT, OVERSOLD = "overbought", "oversold"
RSI_HIGH, RSI_LOW = 70, 30

# Pairs of chart lines checked for crossovers. A number is a fixed threshold.
CROSSOVER_PAIRS = (
    ("sma_20", "sma_50"),
    ("sma_50", "sma_200"),
    ("macd", "macd_signal"),
    ("close", "bb_upper"),
    ("close", "bb_lower"),
    ("rsi_14", RSI_HIGH),
    ("rsi_14", RSI_LOW),
)


def trend_signal(close: str = "close") -> Column:
    """Return ``bullish`` if close > sma_20 > sma_50, ``bearish`` if the reverse, else ``neutral`` (also for nulls)."""
    price = nan_to_null(close)
    short_sma = nan_to_null("sma_20")
    long_sma = nan_to_null("sma_50")
    return (
        F.when((price > short_sma) & (short_sma > long_sma), BULLISH)
        .when((price < short_sma) & (short_sma < long_sma), BEARISH)
        .otherwise(NEUTRAL)
    )


def rsi_zone(high: float = RSI_HIGH, low: float = RSI_LOW) -> Column:
    """Return ``overbought`` above ``high``, ``oversold`` below ``low``, else ``neutral``; null if the RSI is null."""
    rsi = F.col("rsi_14")
    return (
        F.when(rsi > high, OVERBOUGHT)
        .when(rsi < low, OVERSOLD)
        .when(rsi.isNotNull(), NEUTRAL)
    )


def classify_rsi_zones(
    indicators: DataFrame, high: float = RSI_HIGH, low: float = RSI_LOW
) -> DataFrame:
    """Return the RSI and its zone for each symbol and date."""
    return indicators.select(*BAR_KEY, "rsi_14", rsi_zone(high, low).alias("rsi_zone"))


def compute_daily_trends(prices: DataFrame) -> DataFrame:
    """Return one row per symbol and date with the latest version of its bar, its SMAs and its ``trend_signal``.

    Bars are deduplicated in the same pass that averages the closes, so no join is needed, and downstream
    windows by symbol reuse the partitioning.
    """
    daily_bars = (
        compute_daily_smas(prices, latest_version().alias("bar"))
        .select("*", "bar.*")
        .drop("bar")
    )
    return daily_bars.withColumn("trend_signal", trend_signal())


def compute_market_breadth(prices: DataFrame) -> DataFrame:
    """Count bullish, bearish, overbought, oversold and above-``sma_200`` symbols per date and asset type."""
    trend = F.col("trend_signal")
    return (
        with_rsi(compute_daily_trends(prices))
        .groupBy("date", "asset_type")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(trend == BULLISH).alias("bullish"),
            F.count_if(trend == BEARISH).alias("bearish"),
            F.count_if(F.col("close") > F.col("sma_200")).alias("above_sma_200"),
            F.count_if(rsi_zone() == OVERBOUGHT).alias("overbought"),
            F.count_if(rsi_zone() == OVERSOLD).alias("oversold"),
        )
    )


def find_trend_streaks(prices: DataFrame) -> DataFrame:
    """Group consecutive bars with the same trend signal into streaks; ``is_current`` flags each symbol's latest."""
    window = symbol_date_window()
    trend = F.col("trend_signal")
    return (
        compute_daily_trends(prices)
        .withColumns(
            {
                "turns": ~trend.eqNullSafe(F.lag(trend).over(window)),
                "is_newest": F.lead("date").over(window).isNull(),
            }
        )
        .withColumn(
            "start_date", F.max(F.when(F.col("turns"), F.col("date"))).over(window)
        )
        .groupBy("symbol", "start_date", trend)
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            F.min_by("close", "date").alias("start_close"),
            F.max_by("close", "date").alias("end_close"),
            F.bool_or("is_newest").alias("is_current"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            trend,
            "bars",
            "start_close",
            "end_close",
            "is_current",
        )
    )


def find_indicator_crossovers(prices: DataFrame) -> DataFrame:
    """Return the dates on which the first line of a pair crosses the second. Dates where they are equal are skipped."""
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)

    def is_above(first: str, second: str | int) -> Column:
        line = F.col(first)
        reference = F.col(second) if isinstance(second, str) else F.lit(second)
        return F.when(line != reference, line > reference)

    def detect_crossover(pair: str) -> Column:
        above = F.col(pair)
        details = F.struct(
            F.lit(pair).alias("line_pair"),
            F.when(above, "up").otherwise("down").alias("direction"),
            F.max(F.when(above.isNotNull(), F.col("date")))
            .over(preceding_window)
            .alias("previous_date"),
        )
        return F.when(
            above != F.last(above, ignorenulls=True).over(preceding_window), details
        )

    above_flags = {
        f"{first}/{second}": is_above(first, second)
        for first, second in CROSSOVER_PAIRS
    }
    return (
        with_indicators(
            compute_daily_smas(
                prices.select(*BAR_KEY, "close", "ingested_at"), latest_version_close()
            )
        )
        .withColumns(above_flags)
        .select(
            *BAR_KEY, F.array(*map(detect_crossover, above_flags)).alias("crossings")
        )
        .select(*BAR_KEY, F.inline("crossings"))
        .dropna(subset="line_pair")
    )
