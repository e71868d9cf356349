"""The configured symbol universe and its ingestion lookback windows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.text import normalize_symbol
from barflow.operators.bars import get_last_dates
from barflow.operators.skew import lookup_join
from barflow.operators.watchlists import count_watchers
from barflow.sources.schemas import CRYPTO, STOCK

INITIAL_LOOKBACK_DAYS = 365


def symbol_universe(symbol_lists: DataFrame) -> DataFrame:
    """Parse the comma-separated lists into distinct normalized symbols, sorted stocks first and then by symbol."""
    entries = symbol_lists.filter(F.col("asset_type").isin(STOCK, CRYPTO)).select(
        F.explode(F.split("symbols_csv", ",")).alias("entry"), "asset_type"
    )
    symbols = (
        entries.select(normalize_symbol("entry").alias("symbol"), "asset_type")
        .dropna()
        .distinct()
    )
    return symbols.orderBy(F.col("asset_type") != STOCK, "symbol")


def compute_ingest_lookback(
    universe: DataFrame,
    prices: DataFrame,
    as_of: date,
    default_days: int = INITIAL_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute the days to fetch per symbol: those since its latest stored bar, or ``default_days`` if it is new."""
    lookback = F.coalesce(F.datediff(F.lit(as_of), "last_date"), F.lit(default_days))
    return universe.join(get_last_dates(prices), "symbol", "left").withColumns(
        {"lookback_days": lookback, "needs_load": lookback > 0}
    )


def filter_bars_in_lookback(
    bars: DataFrame, lookbacks: DataFrame, as_of: date
) -> DataFrame:
    """Return the bars within the lookback window of each symbol that needs loading."""
    start_dates = lookbacks.filter("needs_load").select(
        "symbol",
        "asset_type",
        F.date_sub(F.lit(as_of), "lookback_days").alias("_first_day"),
    )
    return (
        lookup_join(bars, start_dates, ["symbol", "asset_type"])
        .filter("date >= _first_day")
        .select(*bars.columns)
    )


def compute_universe_coverage(
    universe: DataFrame, prices: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Return every configured, stored or watched symbol with its coverage ``status``."""
    is_configured = F.col("configured")
    is_stored = F.col("last_date").isNotNull()
    status = (
        F.when(is_configured & is_stored, "tracked")
        .when(is_configured, "never_loaded")
        .when(is_stored, "dropped")
        .otherwise("watched_only")
    )
    return (
        universe.select("symbol")
        .distinct()
        .withColumn("configured", F.lit(True))
        .join(get_last_dates(prices), "symbol", "full")
        .join(count_watchers(watchlists), "symbol", "full")
        .fillna({"configured": False, "watchers": 0})
        .withColumn("status", status)
    )
