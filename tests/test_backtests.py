"""Tests that backtests match a day-by-day simulation of trades and portfolio values."""

from collections import defaultdict
from itertools import accumulate, groupby, pairwise
from statistics import fmean

import numpy as np
import pytest

from barflow.operators import backtests
from barflow.queries import market, watchlists
from barflow.queries.sql import inline_dependencies, load_statement
from tests.helpers import rows, make_price_series

TRADING_DAYS_SQL = """
-- uses: sound_bars, technical_indicators, trend_signal
SELECT symbol, b.close, (trend_signal = 'bullish')::INT - (trend_signal = 'bearish')::INT AS trend,
       (rsi_14 < 30)::INT - (rsi_14 > 70)::INT AS rsi, sign(macd - macd_signal) AS macd, date
FROM sound_bars b JOIN technical_indicators USING (symbol, date) JOIN trend_signal USING (symbol, date)
"""


def compute_max_drawdown(equity_curve):
    return max(
        1 - value / peak
        for value, peak in zip(equity_curve, accumulate(equity_curve, max))
    )


def assert_close(actual_df, expected):
    def approx_if_numeric(value):
        return (
            value
            if isinstance(value, str)
            else pytest.approx(value, rel=1e-9, abs=1e-10)
        )

    assert rows(actual_df) == [
        tuple(map(approx_if_numeric, row)) for row in sorted(expected)
    ]


def test_orders_fill_at_next_valid_close_and_redundant_orders_are_ignored(spark):
    prices_df = make_price_series(spark, A=[1, None, 2, 1, 4, 8, 1], SINGLE=[1])
    result_df = backtests.signal_backtest(
        prices_df, {"dips": ("close = 1", "close = 4")}
    )
    assert_close(
        result_df, [("A", "dips", 1, 3, 0, 0.5), ("SINGLE", "dips", 0, 0, 0, 0)]
    )


def test_signal_backtest_matches_daily_trading_simulation(spark, data_dir, database):
    expected = []
    trading_days = (
        database.sql(inline_dependencies(TRADING_DAYS_SQL))
        .order("symbol, date")
        .fetchall()
    )
    for symbol, days in groupby(trading_days, lambda row: row[0]):
        _, closes, *signals, _ = zip(*days)
        for strategy, orders in zip(backtests.STRATEGIES, signals, strict=True):
            cash = 1.0
            shares = 0.0
            trades = 0
            equity_curve = [1.0]
            for order, close in zip(orders, closes[1:]):
                if order == 1 and cash:
                    cash, shares, trades = 0, cash / close, trades + 1
                elif order == -1 and shares:
                    cash, shares = shares * close, 0
                equity_curve.append(cash + shares * close)
            expected.append(
                (
                    symbol,
                    strategy,
                    trades,
                    equity_curve[-1] - 1,
                    closes[-1] / closes[0] - 1,
                    compute_max_drawdown(equity_curve),
                )
            )
    assert_close(market.signal_backtest(spark, data_dir), expected)


def test_watchlist_performance_matches_daily_valuation(spark, data_dir, database):
    position_values = defaultdict(dict)
    entry_prices = {}
    expected = []
    daily_returns = (
        database.sql(load_statement("daily_returns"))
        .filter("date >= '2024-07-01'")
        .order("date")
    )
    for symbol, date, close, previous_close in daily_returns.select(
        "symbol, date, close, previous_close"
    ).fetchall():
        position_values[symbol][date] = close / entry_prices.setdefault(
            symbol, previous_close
        )
    for uid, symbols in database.table("watchlists").fetchall():
        if holdings := dict.fromkeys(set(symbols or []) & set(entry_prices), 1.0):
            equity_curve = [1.0]
            for date in sorted(
                {date for symbol in holdings for date in position_values[symbol]}
            ):
                holdings = {
                    symbol: position_values[symbol].get(date, value)
                    for symbol, value in holdings.items()
                }
                equity_curve.append(fmean(holdings.values()))
            volatility = np.std(
                [after / before - 1 for before, after in pairwise(equity_curve)]
            )
            expected.append(
                (
                    uid,
                    len(holdings),
                    len(equity_curve) - 1,
                    equity_curve[-1] - 1,
                    volatility,
                    compute_max_drawdown(equity_curve),
                )
            )
    assert_close(watchlists.watchlist_performance(spark, data_dir), expected)
