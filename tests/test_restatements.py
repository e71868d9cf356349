"""Tests for detecting and repairing price histories that a feed has restated, such as after a split."""

import json

import pytest

from barflow.operators import feeds, restatements
from barflow.plans import backfill
from barflow.sources.schemas import CRYPTO_PAYLOADS, PRICES, STOCK_HISTORY
from tests.helpers import (
    NOW,
    START,
    make_bar,
    day,
    rows,
    make_price_series,
    table,
    values,
)


@pytest.fixture
def landed(spark):
    """Return feeds from day 2: a split, a reverse split, a symbol shared by a stock and a coin, and corrected closes."""
    closes = {
        "SPLIT": [5] * 6,
        "REVERSE": [100] * 5,
        "TWIN": [10] * 5,
        "FIXED": [5, 5, 5, 5, 10],
    }
    stocks = [
        (symbol, day(n), close)
        for symbol in closes
        for n, close in enumerate(closes[symbol], 2)
    ]
    history = [
        (n, 1, symbol, str(date), None, None, None, close)
        for n, (symbol, date, close) in enumerate(stocks)
    ]
    price_points = [[(START.timestamp() + n * 86_400) * 1000, 370] for n in range(2, 7)]
    crypto_payload = 1, "twin", 200, json.dumps({"prices": price_points})
    return table(spark, STOCK_HISTORY, history), table(
        spark, CRYPTO_PAYLOADS, [crypto_payload]
    )


@pytest.fixture
def stocked(spark, store):
    store.prices.append(
        make_price_series(
            spark, **dict.fromkeys(["SPLIT", "REVERSE", "TWIN", "FIXED"], [10] * 7)
        )
    )
    extra_bars = [
        make_bar(-200, None, "SPLIT", open=3),
        make_bar(1, 8, "SPLIT", asset_type="crypto"),
    ]
    store.prices.append(table(spark, PRICES, extra_bars))
    return store


def collect_restated_histories(raw_feeds, store):
    feed_bars = restatements.deduplicate_series_bars(
        feeds.parse_and_split_feeds(*raw_feeds, NOW)[0]
    )
    return rows(restatements.restated_histories(feed_bars, store.prices.read()))


def test_detects_splits_and_ignores_crypto_with_same_symbol(landed, stocked):
    assert collect_restated_histories(landed, stocked) == [
        ("REVERSE", "stock", 10, 5, 5, day(2), day(6)),
        ("SPLIT", "stock", 0.5, 5, 5, day(2), day(6)),
    ]


def test_retrying_interrupted_reload_rescales_once_and_refreshes_indicators(
    landed, stocked, monkeypatch
):
    with monkeypatch.context() as patcher, pytest.raises(TypeError):
        patcher.setattr(backfill, "refresh", None)
        backfill.reload_restated(stocked, *landed, NOW, "run")
    backfill.reload_restated(stocked, *landed, NOW, "run")

    prices = stocked.prices.read()
    assert rows(
        prices.filter(
            "symbol = 'SPLIT' AND date NOT BETWEEN '2024-01-03' AND '2024-01-07'"
        ).drop("symbol")
    ) == [
        ("crypto", day(1), None, None, None, 8, None, None),
        ("stock", day(-200), 1.5, None, None, None, None, None),
        ("stock", day(0), None, None, None, 5, None, None),
        ("stock", day(1), None, None, None, 5, None, None),
        ("stock", day(7), None, None, None, 5, None, NOW),
    ]
    other_closes = set(rows(prices.filter("symbol != 'SPLIT'"), "symbol", "close"))
    assert other_closes == {("FIXED", 10), ("REVERSE", 100), ("TWIN", 10)}
    assert collect_restated_histories(landed, stocked) == []
    assert set(values(stocked.indicators.read(), "symbol")) == {"REVERSE", "SPLIT"}
