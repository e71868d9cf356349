"""Queries that fit a model and apply it."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barflow.models import anomalies, clusters, forecasts, neighbours, suggestions
from barflow.operators.returns import daily_returns
from barflow.queries.snapshot import TODAY
from barflow.session import materialize
from barflow.sources.inputs import read_input

logger = logging.getLogger(__name__)

# Forecast models train on data available before this date and predict from this date onward.
TRAINING_CUTOFF = date(2025, 4, 1)


def next_move_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each symbol closes higher on its next bar."""
    return forecasts.next_move_probabilities(
        read_input(spark, data_dir, "raw_prices"), cutoff
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each symbol's volatility over its next 20 bars."""
    return forecasts.volatility_forecast(
        read_input(spark, data_dir, "raw_prices"), cutoff
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by volatility, share of up days and trading volume."""
    return clusters.symbol_clusters(read_input(spark, data_dir, "raw_prices"))


def similar_symbols_approx(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by daily returns over the past year."""
    returns = daily_returns(read_input(spark, data_dir, "raw_prices"))
    return neighbours.similar_symbols(returns, since=today - timedelta(days=365))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each bar is for its symbol, catching decimal-shift errors that rule-based checks miss."""
    return anomalies.bar_anomaly_scores(read_input(spark, data_dir, "raw_prices"))


def _suggest_and_evaluate(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    watchlists, edits = (
        read_input(spark, data_dir, name) for name in ("watchlists", "watchlist_edits")
    )
    suggested_symbols = materialize(suggestions.watchlist_suggestions(watchlists))
    return suggested_symbols, suggestions.hit_rates(
        suggested_symbols, watchlists, edits
    )


def watchlist_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five symbols per user and log the model's hit rate against a popularity baseline."""
    suggested_symbols, hit_rates = _suggest_and_evaluate(spark, data_dir)
    report = "; ".join(
        f"{row.method} {row.hit_rate:.1%} of {row.rated_users} users"
        for row in hit_rates.collect()
    )
    logger.info(
        "hit rates of watchlist suggestions: %s", report or "no user has added a symbol"
    )
    return suggested_symbols


def suggestion_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often users later added a suggested symbol, for both the model and a popularity baseline."""
    _, hit_rates = _suggest_and_evaluate(spark, data_dir)
    return hit_rates
