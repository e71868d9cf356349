"""Queries for trends, signals, returns and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import backtests, bars, returns, signals
from barflow.operators.indicators import aggregate_daily_closes, with_rsi
from barflow.sources.inputs import read_input
from barflow.sources.schemas import BAR_KEY


def trend_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each symbol and day as bullish, bearish or neutral."""
    daily_trends = signals.compute_daily_trends(
        read_input(spark, data_dir, "raw_prices")
    )
    return daily_trends.select(
        *BAR_KEY, "asset_type", "close", "sma_20", "sma_50", "trend_signal"
    )


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's RSI against the overbought (70) and oversold (30) thresholds."""
    return signals.classify_rsi_zones(
        with_rsi(aggregate_daily_closes(read_input(spark, data_dir, "raw_prices")))
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols per day that are trending, overbought, oversold or above their long-term moving average."""
    return signals.compute_market_breadth(read_input(spark, data_dir, "raw_prices"))


def trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each trend streak."""
    return signals.find_trend_streaks(read_input(spark, data_dir, "raw_prices"))


def indicator_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which indicator crossovers occur."""
    return signals.find_indicator_crossovers(read_input(spark, data_dir, "raw_prices"))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to weekly and monthly bars for long chart ranges."""
    return bars.resample_bars(read_input(spark, data_dir, "raw_prices"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar-to-bar returns from the prices that pass the quality check."""
    return returns.daily_returns(read_input(spark, data_dir, "raw_prices"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per day and asset type."""
    return returns.rank_top_movers(read_input(spark, data_dir, "raw_prices"))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's annual return, volatility and maximum drawdown."""
    return returns.summarize_risk(daily_returns(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns for each trend label and RSI zone."""
    return returns.compute_signal_forward_returns(
        read_input(spark, data_dir, "raw_prices")
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend, RSI and MACD strategies against buy-and-hold for each symbol."""
    return backtests.signal_backtest(read_input(spark, data_dir, "raw_prices"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to its market."""
    return returns.compute_market_beta(daily_returns(spark, data_dir))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return quantiles per month, including the tails."""
    return returns.estimate_return_quantiles(daily_returns(spark, data_dir))
