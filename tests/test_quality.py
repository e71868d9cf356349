"""Boundary tests for the data quality checks."""

from datetime import date

from barflow.operators import quality
from barflow.sources.schemas import PRICES
from tests.helpers import NAN, make_bar, day, rows, table, values


def make_january_bars_with_gap(symbol: str, gap_start: int, gap_end: int) -> list[dict]:
    return [
        make_bar(day_of_month - 1, symbol=symbol)
        for day_of_month in range(1, 32)
        if not gap_start <= day_of_month <= gap_end
    ]


def test_date_gap_requires_more_than_three_missing_days_in_one_week(spark):
    gaps = {"SHORT": (8, 10), "FOUR": (8, 11), "WEEKEND": (10, 17), "LONG": (8, 19)}
    prices = table(
        spark,
        PRICES,
        [
            row
            for symbol, bounds in gaps.items()
            for row in make_january_bars_with_gap(symbol, *bounds)
        ],
    )
    assert rows(
        quality.find_date_gaps(prices), "symbol", "affected_date", "detail"
    ) == [
        (
            "FOUR",
            date(2024, 1, 8),
            "Missing trading dates from 2024-01-08 to 2024-01-11 (4 consecutive days)",
        ),
        (
            "LONG",
            date(2024, 1, 8),
            "Missing trading dates from 2024-01-08 to 2024-01-12 (5 consecutive days)",
        ),
        (
            "LONG",
            date(2024, 1, 15),
            "Missing trading dates from 2024-01-15 to 2024-01-19 (5 consecutive days)",
        ),
    ]


def test_finds_missing_weekdays_between_any_two_dates(spark):
    spans = [(start, start + length) for start in range(7) for length in range(17)]
    prices = table(
        spark,
        PRICES,
        [make_bar(endpoint, None, str(span)) for span in spans for endpoint in span],
    )
    expected = [
        (str(span), day(n))
        for span in spans
        for n in range(span[0] + 1, span[1])
        if day(n).weekday() < 5
    ]
    assert rows(quality.find_missing_weekdays(prices)) == sorted(expected)


def test_finds_price_anomalies(spark):
    cases = [
        (0, 2, 1),
        (15, 10, 9),
        (15.01, 10, 9),
        (None, 1, 2),
        (1, 10, 9),
        (NAN, 10, 9),
        (5, 6, NAN),
    ]
    prices = table(
        spark,
        PRICES,
        [
            make_bar(n, close, high=high, low=low)
            for n, (close, high, low) in enumerate(cases)
        ],
    )
    assert rows(quality.find_price_anomalies(prices), "affected_date", "detail") == [
        (day(0), "close=0.000000, high=2.000000, low=1.000000"),
        (day(2), "close=15.010000, high=10.000000, low=9.000000"),
        (day(3), None),
    ]


def test_friday_bar_is_stale_on_monday(spark):
    prices = table(spark, PRICES, [make_bar(4)])
    assert quality.stale_symbols(prices, as_of=day(6)).isEmpty()
    assert values(quality.stale_symbols(prices, as_of=day(7)), "detail") == [
        "Latest row is 3 days behind current_date"
    ]


def test_volume_spike_requires_full_window_including_current_row(spark):
    volumes = {
        "ABOVE": [100] * 19 + [1901],
        "EQUAL": [100] * 19 + [1900],
        "EQUAL_IN_FRACTIONS": [0.0007] * 19 + [0.0133],
        "TOO_EARLY": [100] * 18 + [1e6],
        "HOLE": [100] * 18 + [NAN, 1e6],
        "NEGATIVE_MEAN": [-100] * 19 + [1],
    }
    prices = table(
        spark,
        PRICES,
        [
            make_bar(n, symbol=s, volume=v)
            for s in volumes
            for n, v in enumerate(volumes[s])
        ],
    )
    assert rows(quality.find_volume_spikes(prices)) == [
        (
            "ABOVE",
            "volume_spike",
            "warning",
            day(19),
            "volume=1901.00, avg_20d=190.05",
            1901,
            190.05,
        )
    ]
