"""Backtests for signal strategies and watchlist portfolios."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.smoothing import rebatch_by_series
from barflow.functions.vectors import to_matrix, collect_by_date, align_to_calendar
from barflow.operators.indicators import symbol_date_window, with_indicators
from barflow.operators.returns import is_valid_bar
from barflow.operators.signals import (
    BEARISH,
    BULLISH,
    RSI_HIGH,
    RSI_LOW,
    compute_daily_trends,
)
from barflow.operators.skew import lookup_join
from barflow.operators.watchlists import explode_watchlists
from barflow.session import materialize

# Strategy name -> (buy condition, sell condition), as SQL expressions over the daily indicators.
STRATEGIES = {
    "trend": (f"trend_signal = '{BULLISH}'", f"trend_signal = '{BEARISH}'"),
    "rsi": (f"rsi_14 < {RSI_LOW}", f"rsi_14 > {RSI_HIGH}"),
    "macd": ("macd > macd_signal", "macd < macd_signal"),
}

# Approximate number of holdings (a few kilobytes each) that a task evaluates per batch.
_HOLDINGS_BATCH_SIZE = 5000
_PERFORMANCE_SCHEMA = "uid string, holdings bigint, days bigint, total_return double, volatility double, max_drawdown double"


def signal_backtest(
    prices: DataFrame, strategies: Mapping[str, tuple[str, str]] = STRATEGIES
) -> DataFrame:
    """Compute trade count, total return, buy-and-hold return and max drawdown per symbol and strategy.

    Only valid bars are used, and each strategy starts in cash. An order fills in full at the next valid close with
    no transaction costs, and is ignored if it would not change the position. The position after a bar therefore
    depends only on the last preceding order, so no loop is needed.
    """
    window = symbol_date_window()
    close = F.col("close")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)

    def is_invested(buy_condition: str, sell_condition: str) -> Column:
        order = F.when(F.expr(buy_condition), True).when(F.expr(sell_condition), False)
        return F.coalesce(
            F.last(order, ignorenulls=True).over(preceding_rows), F.lit(False)
        )

    position_cols = [F.col(f"_{name}").alias(name) for name in strategies]
    daily_positions = (
        with_indicators(compute_daily_trends(prices))
        .filter(is_valid_bar())
        .withColumn("growth", F.log(close / F.lag(close).over(window)))
        .withColumns(
            {
                f"_{name}": is_invested(*conditions)
                for name, conditions in strategies.items()
            }
        )
        .unpivot(
            ["symbol", "date", "close", "growth"], position_cols, "strategy", "invested"
        )
    )
    strategy_window = Window.partitionBy("symbol", "strategy").orderBy("date")
    return (
        daily_positions.withColumn(
            "was_invested", F.lag("invested", 1, False).over(strategy_window)
        )
        .withColumn(
            "log_equity",
            F.sum(F.when(F.col("was_invested"), F.col("growth")).otherwise(0.0)).over(
                strategy_window
            ),
        )
        .withColumn(
            "drawdown",
            1 - F.exp(F.col("log_equity") - F.max("log_equity").over(strategy_window)),
        )
        .groupBy("symbol", "strategy")
        .agg(
            F.count_if(F.col("invested") & ~F.col("was_invested")).alias("trades"),
            F.expm1(F.max_by("log_equity", "date")).alias("total_return"),
            (F.max_by(close, "date") / F.min_by(close, "date") - 1).alias(
                "hold_return"
            ),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def _evaluate_portfolios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each user's portfolio metrics from the daily ``values`` of their holdings, forward-filling gaps."""
    for holdings, starts in rebatch_by_series(
        batches, "is_first", _HOLDINGS_BATCH_SIZE
    ):
        values = np.pad(
            to_matrix(holdings["values"]), ((0, 0), (1, 0)), constant_values=1
        )
        has_value = ~np.isnan(values)
        filled = np.take_along_axis(
            values,
            np.maximum.accumulate(has_value * np.arange(values.shape[1]), axis=1),
            1,
        )
        holding_counts = np.diff(starts, append=len(values))
        equity = np.add.reduceat(filled, starts) / holding_counts[:, None]
        is_trading_day = np.logical_or.reduceat(has_value, starts)[:, 1:]
        metrics = {
            "uid": holdings["uid"].take(starts),
            "holdings": holding_counts,
            "days": is_trading_day.sum(axis=1),
            "total_return": equity[:, -1] - 1,
            "volatility": np.std(
                equity[:, 1:] / equity[:, :-1] - 1, axis=1, where=is_trading_day
            ),
            "max_drawdown": (1 - equity / np.maximum.accumulate(equity, axis=1)).max(
                axis=1
            ),
        }
        yield from pa.table(metrics).to_batches()


def watchlist_performance(
    watchlists: DataFrame, returns: DataFrame, since: date
) -> DataFrame:
    """Compute return and risk metrics for each watchlist as an equal-weight buy-and-hold portfolio.

    Each holding is bought at the close preceding its first return on or after ``since``. Its value is forward-filled
    over days without a bar, and the portfolio is valued on every day on which any holding has one. Each symbol's
    series is packed into one array, so the join produces one row per holding rather than per holding and day.
    """
    series = materialize(
        returns.filter(F.col("date") >= since)
        .groupBy("symbol")
        .agg(
            collect_by_date("close").alias("closes"),
            F.min_by("previous_close", "date").alias("cost"),
        )
    )
    normalized_closes = F.transform(
        align_to_calendar(series, "closes"), lambda close: close / F.col("cost")
    )
    return (
        lookup_join(
            explode_watchlists(watchlists),
            series.select("symbol", normalized_closes.alias("values")),
            ["symbol"],
        )
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("uid").orderBy("symbol")) == 1,
        )
        .sortWithinPartitions("uid", "symbol")
        .mapInArrow(_evaluate_portfolios, _PERFORMANCE_SCHEMA)
    )
