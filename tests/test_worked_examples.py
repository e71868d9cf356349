"""Edge cases covering ties, nulls and duplicates, with hand-calculated expected results."""

import pytest

from barflow.operators import (
    audit,
    bars,
    feeds,
    quality,
    returns,
    serving,
    signals,
    universe,
    watchlists,
)
from barflow.queries import loads
from barflow.sources.inputs import INPUT_SCHEMAS
from barflow.sources.schemas import (
    FINDINGS,
    PRICES,
    STAGE_RESULTS,
    WATCHLIST_EDITS,
    WATCHLISTS,
)
from tests.helpers import (
    NAN,
    NOW,
    START,
    make_bar,
    day,
    rows,
    second,
    make_price_series,
    table,
)

SECONDS_PER_DAY = 86_400


def test_coverage_is_case_sensitive_and_counts_distinct_watchers(spark):
    configured_df = table(
        spark,
        "symbol string, asset_type string",
        [("A", "stock"), ("A", "crypto"), ("NEW", "stock")],
    )
    watchlists_df = table(
        spark, WATCHLISTS, [("u", ["A", "A", None, "WISH"]), ("v", ["A"]), ("w", None)]
    )
    assert rows(
        universe.compute_universe_coverage(
            configured_df, make_price_series(spark, A=[1, 2], a=[1]), watchlists_df
        )
    ) == [
        ("A", True, day(1), 2, "tracked"),
        ("NEW", True, None, 0, "never_loaded"),
        ("WISH", False, None, 1, "watched_only"),
        ("a", False, day(0), 0, "dropped"),
    ]


def test_bar_changes_use_null_safe_comparison_against_deduplicated_bars(spark):
    stored_bars = [
        make_bar(0, 9),
        make_bar(0, 1, ingested_at=START),
        make_bar(1, None),
        make_bar(2, None, volume=5),
        make_bar(3, 3),
    ]
    incoming_bars = [
        make_bar(0, 1),
        make_bar(1, None),
        make_bar(2, 2),
        make_bar(3, 3, asset_type="crypto"),
        make_bar(4, 4),
    ]
    assert rows(
        feeds.classify_bar_changes(
            table(spark, PRICES, incoming_bars), table(spark, PRICES, stored_bars)
        ).drop("symbol")
    ) == [
        (day(0), "same", "", 1, 1),
        (day(1), "same", "", None, None),
        (day(2), "changed", "close,volume", None, 2),
        (day(3), "changed", "asset_type", 3, 3),
        (day(4), "new", "", None, 4),
    ]


def test_findings_diff_treats_date_change_as_resolved_and_new_and_ignores_details(
    spark,
):
    records = [
        ("1", "odd", 0, "x"),
        ("1", "odd", 0, "x"),
        ("2", "odd", 0, "y"),
        ("3", "odd", 5, None),
    ]
    records += [("1", "old", 1, None), ("2", "old", 2, None)]
    findings_df = table(
        spark,
        FINDINGS,
        [
            (run_id, NOW, "A", check, None, day(n), details)
            for run_id, check, n, details in records
        ],
    )
    assert rows(
        quality.diff_findings(findings_df, "1", "2").drop("symbol", "severity")
    ) == [
        ("odd", day(0), 2, 1, "open"),
        ("old", day(1), 1, 0, "resolved"),
        ("old", day(2), 0, 1, "new"),
    ]


def test_stage_health_deduplicates_and_computes_percentiles_over_completed_successes(
    spark,
):
    results = [
        (None, "sp_rsi", START, second(n + 0.0009), 10, "success") for n in range(1, 22)
    ]
    results += [
        results[0],
        ("r", "sp_rsi", START, None, None, "success"),
        ("r", "sp_rsi", START, NOW, None, "error"),
    ]
    results += [("r", "sp_rsi", second(-1), START, None, "error")]
    assert rows(audit.stage_health(table(spark, STAGE_RESULTS, results))) == [
        ("sp_rsi", day(-31), 1, 1, 0, None, None, None),
        ("sp_rsi", day(0), 23, 1, 210, 11, 20, 21),
    ]


def test_scorecard_counts_each_issue_type_and_includes_clean_symbols(spark):
    invalid_bars = [make_bar(0, 0), make_bar(0, 0), make_bar(7, NAN), make_bar(9, None)]
    volume_spike_bars = [
        make_bar(n, 1, "S", volume=20 if n == 10 else 1) for n in range(-9, 11)
    ]
    assert rows(
        quality.build_quality_scorecard(
            table(
                spark,
                PRICES,
                [*invalid_bars, *volume_spike_bars, make_bar(12, 1, "OK")],
            ),
            day(12),
        )
    ) == [
        ("A", day(0), day(9), 4, 1, 2, 5, 1, 2, 0, True),
        ("OK", day(12), day(12), 1, 0, 0, 0, 0, 0, 0, False),
        ("S", day(-9), day(10), 20, 0, 0, 0, 0, 0, 1, False),
    ]


def test_chart_summary_does_not_forward_fill_close_but_rsi_can_use_earlier_bars(spark):
    prices = [make_bar(-40, 1), make_bar(-30, 2), make_bar(-30, 3), make_bar(-30, NAN)]
    prices += [make_bar(-31, 1, "B"), make_bar(1, NAN, "B"), make_bar(-99, 1, "C")]
    assert rows(
        serving.get_chart_summary(table(spark, PRICES, prices), day(0), ranges=(30, 90))
    ) == [
        ("A", 30, 3, day(-30), 3, True),
        ("A", 90, 4, day(-30), 3, True),
        ("B", 30, 1, day(1), None, False),
        ("B", 90, 2, day(1), None, False),
    ]


def test_market_breadth_deduplicates_bars_and_excludes_nulls_from_indicator_counts(
    spark,
):
    prices_df = make_price_series(
        spark, UP=[1, 2], DOWN=[2, 1], NONE=[1, None], GONE=[1]
    ).union(make_price_series(spark, UP=[1, 2]))
    assert rows(signals.compute_market_breadth(prices_df)) == [
        (day(0), "stock", 4, 0, 0, 0, 0, 0),
        (day(1), "stock", 3, 0, 0, 1, 1, 1),
    ]


def test_trend_streak_spans_calendar_gaps_but_breaks_on_null_close(spark):
    # Both moving averages are equal for the first 20 bars, so the trend is neutral.
    closes = {**{n: n + 1 for n in range(21)}, 40: 22, 41: None, 42: 23}
    assert rows(
        signals.find_trend_streaks(
            table(spark, PRICES, [make_bar(*item) for item in closes.items()])
        ).drop("symbol")
    ) == [
        (day(0), day(19), "neutral", 20, 1, 20, False),
        (day(20), day(40), "bullish", 2, 21, 22, False),
        (day(41), day(41), "neutral", 1, None, None, False),
        (day(42), day(42), "bullish", 1, 23, 23, True),
    ]


def test_crossovers_skip_values_at_threshold_and_nulls(spark):
    # The daily RSI values are null, 100, 70, null, 50, 25 and 62.5.
    crossovers_df = signals.find_indicator_crossovers(
        make_price_series(spark, A=[50, 57, 54, None, 50, 36, 64])
    )
    assert rows(crossovers_df.filter("line_pair LIKE 'rsi%'").drop("symbol")) == [
        (day(4), "rsi_14/70", "down", day(1)),
        (day(5), "rsi_14/30", "down", day(4)),
        (day(6), "rsi_14/30", "up", day(5)),
    ]


def test_weekly_bar_spans_months_and_ignores_null_open_and_close(spark):
    daily_bars = [
        make_bar(29, 5, high=6, volume=1),
        make_bar(30, 7, open=4, low=3, volume=2, ingested_at=START),
        make_bar(31, None, open=8),
    ]
    superseded_bar = make_bar(30, 99, high=99, volume=99)
    assert rows(
        bars.resample_bars(table(spark, PRICES, [*daily_bars, superseded_bar])).drop(
            "symbol"
        )
    ) == [
        ("month", day(0), 4, 6, 3, 7, 3, 2),
        ("month", day(31), 8, None, None, None, None, 1),
        ("week", day(28), 4, 6, 3, 7, 3, 3),
    ]


def test_top_movers_break_ties_by_symbol_code_point_and_exclude_zero_returns(spark):
    prices_df = make_price_series(
        spark, a=[1, 2], B=[2, 4], C=[1, 3], DOWN=[4, 3], FLAT=[1, 1], BROKEN=[1, 0]
    )
    assert rows(
        returns.rank_top_movers(prices_df, places=2),
        "side",
        "place",
        "symbol",
        "daily_return",
        "trend_signal",
    ) == [
        ("gainer", 1, "C", 2, "neutral"),
        ("gainer", 2, "B", 1, "neutral"),
        ("loser", 1, "DOWN", -0.25, "neutral"),
    ]


def test_forward_returns_skip_invalid_bars_and_interpolate_median_for_even_counts(
    spark,
):
    forward_returns_df = returns.compute_signal_forward_returns(
        make_price_series(spark, A=[1, 2, None, 8, 8, 12, 3]), horizons=(1, 5)
    )
    assert rows(forward_returns_df.drop("asset_type", "trend_signal")) == [
        ("none", 1, 1, 1, 1, 1),
        ("none", 5, 1, 1, 2, 2),
        ("overbought", 1, 4, 0.5, (3 + 0 + 0.5 - 0.75) / 4, 0.25),
    ]


def test_dashboard_keeps_first_position_of_duplicates_and_symbols_without_bars(spark):
    watchlists_df = table(
        spark, WATCHLISTS, [("u", [None, "A", "a", "A"]), ("v", []), ("w", None)]
    )
    prices_df = table(
        spark,
        PRICES,
        [make_bar(0, 4), make_bar(1, 1, ingested_at=START), make_bar(1, 9)],
    )
    assert rows(watchlists.build_watchlist_dashboard(watchlists_df, prices_df)) == [
        ("u", "A", 2, day(1), 1, 100, "neutral"),
        ("u", "a", 3, None, None, None, None),
    ]


def test_alerts_count_duplicate_findings_but_deduplicate_watchlist_entries(spark):
    prices_df = table(
        spark,
        PRICES,
        [make_bar(9, 0), make_bar(9, 0), make_bar(2, 1, "OLD"), make_bar(9, 1, "FINE")],
    )
    watchlists_df = table(
        spark, WATCHLISTS, [("u", ["A", "A", "OLD", None]), ("v", ["FINE", "a"])]
    )
    alerts_df = watchlists.build_watchlist_quality_alerts(
        watchlists_df, quality.run_critical_checks(prices_df, day(9))
    )
    assert rows(alerts_df) == [("u", 2, 1, 3, day(9))]


def test_return_since_added_uses_last_positive_close_as_of_utc_add_date(spark):
    timestamps = [
        second(-1),
        second(2 * SECONDS_PER_DAY - 1),
        second(2 * SECONDS_PER_DAY),
        None,
    ]
    edits = [(seq, "u", "add", " a", ts) for seq, ts in enumerate(timestamps)]
    edits += [
        edits[1],
        (4, "u", "add", "x", START),
        (5, "u", "add", " ", START),
        (6, "u", "remove", "a", START),
    ]
    returns_df = watchlists.compute_return_since_added(
        table(spark, WATCHLIST_EDITS, edits),
        make_price_series(spark, A=[2, 0, 8, None]),
    )
    assert rows(returns_df.drop("uid")) == [
        (0, "A", None, None, 8, None),
        (1, "A", day(0), 2, 8, 3),
        (2, "A", day(2), 8, 8, 0),
        (3, "A", None, None, 8, None),
        (4, "X", None, None, None, None),
    ]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    """Write the input feeds as Parquet and return the landing directory.

    The data includes a revised bar, a bar older than the lookback window, an unconfigured symbol,
    and a fetch with a synthetic malformed date.
    """
    fetched_rows = [
        *[(1, "a", day(n), 9) for n in (-400, 0, 1)],
        (2, "a", day(1), 3),
        (2, "a", day(2), 6),
    ]
    fetched_rows += [
        (3, "x", day(2), 1),
        (4, "failed", day(2), 1),
        (4, "failed", "no day", 1),
        (5, "new", day(2), 7),
    ]
    records_by_input = {
        "symbol_lists": [(1, "stock", "a, failed,new")],
        "stock_history": [
            {
                "arrival": n,
                "fetch_id": fetch_id,
                "symbol": symbol,
                "date": str(date),
                "close": close,
            }
            for n, (fetch_id, symbol, date, close) in enumerate(fetched_rows)
        ],
        "crypto_payloads": [],
        "raw_prices": [make_bar(0, 3), make_bar(1, 1), *[make_bar(0, 5, "FAILED")] * 2],
    }
    landing_dir = tmp_path_factory.mktemp("landed")
    for name, records in records_by_input.items():
        table(spark, INPUT_SCHEMAS[name], records).write.parquet(
            f"{landing_dir}/{name}.parquet"
        )
    return str(landing_dir)


def test_first_load_backfills_one_year_for_configured_symbols(spark, landed):
    assert rows(
        loads.first_load(spark, landed, NOW),
        "symbol",
        "date",
        "sma_20",
        "rsi_14",
        "calculated_at",
    ) == [
        ("A", day(0), 9, None, NOW),
        ("A", day(1), 6, 0, NOW),
        ("A", day(2), 6, 33.33, NOW),
        ("NEW", day(2), 7, None, NOW),
    ]


def test_daily_load_adds_new_symbols_and_leaves_failed_symbols_unchanged(spark, landed):
    assert rows(
        loads.daily_load_to_latest(spark, landed, NOW),
        "symbol",
        "date",
        "latest_close",
        "sma_20",
    ) == [
        ("A", day(2), 6, 4),
        ("FAILED", day(0), 5, 5),
        ("FAILED", day(0), 5, 5),
        ("NEW", day(2), 7, 7),
    ]
