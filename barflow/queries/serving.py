"""Dashboard read queries, computed directly from the input prices."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import serving
from barflow.operators.indicators import technical_indicators
from barflow.operators.requests import is_route, with_route
from barflow.operators.serving import DEFAULT_DAYS, filter_by_symbol
from barflow.operators.universe import symbol_universe
from barflow.queries.snapshot import NOW, TODAY
from barflow.sources.inputs import read_input


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored symbols with their asset types."""
    return serving.list_symbols(read_input(spark, data_dir, "raw_prices"))


def offered_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable symbols: the configured ones, or the stored ones if none are configured."""
    universe = symbol_universe(read_input(spark, data_dir, "symbol_lists"))
    return serving.list_selectable_symbols(
        universe, read_input(spark, data_dir, "raw_prices")
    )


def price_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    days: int = DEFAULT_DAYS,
    today: date = TODAY,
) -> DataFrame:
    """Return recent bars for one symbol or all symbols."""
    return serving.get_price_history(
        read_input(spark, data_dir, "raw_prices"), today, symbol, days
    )


def indicator_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    days: int = DEFAULT_DAYS,
    today: date = TODAY,
) -> DataFrame:
    """Return recent indicator rows for one symbol or all symbols, computed over the full price history."""
    prices = filter_by_symbol(read_input(spark, data_dir, "raw_prices"), symbol)
    return serving.indicator_history(
        technical_indicators(prices, NOW), today, symbol, days
    )


def chart_series(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    days: int = DEFAULT_DAYS,
    today: date = TODAY,
) -> DataFrame:
    """Return the chart data before today's refresh: recent bars, with indicators through yesterday."""
    prices = filter_by_symbol(read_input(spark, data_dir, "raw_prices"), symbol)
    prior_indicators = technical_indicators(prices, NOW).filter(F.col("date") < today)
    return serving.chart_series(prices, prior_indicators, today, symbol, days)


def chart_summary(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the chart header statistics for each symbol and date range."""
    return serving.get_chart_summary(read_input(spark, data_dir, "raw_prices"), today)


def latest_indicators(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """The named view of each symbol's newest indicators with that day's close, volume and trend."""
    prices = read_input(spark, data_dir, "raw_prices")
    return serving.register_latest_view(
        *serving.prune_older_days(technical_indicators(prices, now), prices)
    )


def latest_for_symbol(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the latest indicators for each distinct symbol requested through the ``latest`` route."""
    latest_requests = with_route(
        read_input(spark, data_dir, "api_requests").filter(is_route("latest"))
    )
    prices = serving.filter_by_symbols(
        read_input(spark, data_dir, "raw_prices"), latest_requests
    )
    return serving.get_latest_per_symbol(
        *serving.prune_older_days(technical_indicators(prices, now), prices)
    )
