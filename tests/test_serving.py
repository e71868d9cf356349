"""Tests for dashboard queries, signals and derived chart bars."""

import pytest

from barflow.operators import bars, returns, serving, signals
from barflow.operators.indicators import technical_indicators
from barflow.plans.dashboard import Dashboard
from barflow.plans.refresh import refresh
from barflow.plans.watchlists import import_watchlists
from barflow.sources.schemas import PRICES, SYMBOL_LISTS, WATCHLISTS
from barflow.sources.store import Store
from tests.helpers import (
    NAN,
    NOW,
    make_bar,
    list_parquet_files,
    day,
    collect_in_order,
    rows,
    make_price_series,
    corrupt_files,
    table,
    values,
)


@pytest.fixture(scope="module")
def dashboard(spark, tmp_path_factory):
    """Return a dashboard as of day 100, with a day 101 bar appended after the last refresh."""
    store = Store(spark, str(tmp_path_factory.mktemp("dashboard") / "store"))
    store.prices.append(
        table(
            spark,
            PRICES,
            [
                make_bar(9, 1),
                make_bar(10, 2),
                make_bar(10, 3),
                make_bar(10, NAN),
                make_bar(50, 7, "b"),
            ],
        )
    )
    store.indicators.upsert(technical_indicators(store.prices.read(), NOW))
    store.prices.append(table(spark, PRICES, [make_bar(101, 4)]))
    return Dashboard(store, as_of=day(100))


def test_date_range_includes_start_and_has_no_upper_bound(dashboard):
    assert [date for _, date, *_ in collect_in_order(dashboard.prices("a"))] == [
        day(10)
    ] * 3 + [day(101)]
    assert rows(dashboard.indicators(), "symbol", "date", "sma_20") == [
        ("A", day(10), 2),
        ("b", day(50), 7),
    ]


@pytest.mark.parametrize("days", [0, 1826])
def test_rejects_out_of_range_days(dashboard, days):
    for query in (dashboard.prices, dashboard.indicators, dashboard.chart):
        with pytest.raises(ValueError, match="between 1 and 1825"):
            query(days=days)


def test_bar_added_after_refresh_appears_in_chart_but_not_in_latest(dashboard):
    assert rows(dashboard.chart("A", days=1), "date", "close", "sma_20") == [
        (day(101), 4, None)
    ]
    assert rows(dashboard.latest(), "symbol", "date") == [("A", day(10))] * 3 + [
        ("b", day(50))
    ]


def test_latest_uppercases_symbol_and_returns_at_most_one_row(dashboard):
    assert values(dashboard.latest("a"), "latest_close") == [3]
    assert dashboard.latest("b").isEmpty()


def test_register_views_exposes_store_to_sql(spark, dashboard):
    dashboard.register_views()
    joined_df = spark.sql(
        "SELECT DISTINCT symbol FROM vw_latest_indicators JOIN raw_prices USING (symbol, date)"
    )
    assert values(joined_df, "symbol") == ["A", "b"]


def test_views_reflect_subsequent_writes(spark, store):
    store.set_up()
    Dashboard(store).register_views()
    writer_store = Store(spark, store.root)
    for day_offset in range(2):
        writer_store.prices.append(table(spark, PRICES, [make_bar(day_offset)]))
        assert spark.table("raw_prices").count() == day_offset + 1
        refresh(writer_store, NOW)
        assert values(spark.table("vw_latest_indicators"), "date") == [day(day_offset)]


def test_latest_reads_only_partitions_containing_latest_dates(spark, store):
    store.prices.append(
        table(
            spark,
            PRICES,
            [
                make_bar(0),
                make_bar(200),
                make_bar(1, symbol="B"),
                make_bar(100, symbol="B"),
            ],
        )
    )
    store.indicators.append(technical_indicators(store.prices.read(), NOW))
    latest_df = Dashboard(store).latest()
    corrupt_files(
        {
            file
            for file in list_parquet_files(store.root)
            if "quarter=2024-01-01" in str(file)
        }
    )
    assert rows(latest_df, "symbol", "date") == [("A", day(200)), ("B", day(100))]


def test_missing_store_raises_and_is_not_created(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Dashboard(Store(spark, str(tmp_path / "mistyped")))
    assert not list(tmp_path.iterdir())


def test_dashboard_reads_configured_symbols_and_watchlists(spark, store):
    import_watchlists(store, table(spark, WATCHLISTS, [("u", ["B", "A"])]))
    configured_dashboard = Dashboard(
        store,
        symbol_lists=table(
            spark, SYMBOL_LISTS, [(1, "crypto", "a"), (2, "stock", "z")]
        ),
    )
    assert collect_in_order(configured_dashboard.symbols()) == [
        ("Z", "stock"),
        ("A", "crypto"),
    ]
    assert rows(
        configured_dashboard.watchlist("u").union(configured_dashboard.watchlist("U"))
    ) == [("U", []), ("u", ["B", "A"])]


def test_inventory(dashboard):
    assert rows(dashboard.inventory()) == [
        ("A", 5, day(101), 2, 1, 0),
        ("b", 1, day(50), 1, 0, 0),
    ]


def test_falls_back_to_stored_symbols_only_when_none_configured(spark, dashboard):
    configured_df = table(spark, "symbol string, asset_type string", [("Z", "stock")])
    prices_df = dashboard.store.prices.read()
    assert rows(serving.list_selectable_symbols(configured_df, prices_df)) == [
        ("Z", "stock")
    ]
    assert rows(
        serving.list_selectable_symbols(configured_df.limit(0), prices_df)
    ) == rows(dashboard.symbols())


def test_trend_signal_is_neutral_for_ties_and_missing_values(spark):
    cases = [(3, 2, 1), (1, 2, 3), (2, 2, 1), (3, 2, 2), (None, 2, 1), (NAN, 2, 1)]
    labels_df = table(
        spark, "close double, sma_20 double, sma_50 double", cases
    ).select(signals.trend_signal())
    assert [label for (label,) in collect_in_order(labels_df)] == [
        "bullish",
        "bearish",
    ] + ["neutral"] * 4


def test_rsi_zone_is_neutral_at_thresholds(spark):
    zones_df = table(
        spark, "rsi_14 double", [(70.01,), (70,), (30,), (29.99,), (None,)]
    ).select(signals.rsi_zone())
    assert [zone for (zone,) in collect_in_order(zones_df)] == [
        "overbought",
        "neutral",
        "neutral",
        "oversold",
        None,
    ]


def test_forward_fills_closes_on_weekdays_without_backfilling(spark):
    prices_df = table(
        spark,
        PRICES,
        [make_bar(2, None), make_bar(3, 0), make_bar(5, 7), make_bar(8, NAN)],
    )
    assert rows(bars.forward_fill_closes(prices_df).drop("symbol")) == [
        (day(2), None, None, False),
        (day(3), 0, day(3), False),
        (day(4), 0, day(3), True),
        (day(5), 7, day(5), False),
        (day(7), 7, day(5), True),
        (day(8), 7, day(5), True),
    ]


def test_returns_skip_invalid_bars_and_drawdown_is_measured_from_peak(spark):
    returns_df = returns.daily_returns(
        make_price_series(spark, A=[8, 0, None, 4, 16, 12])
    )
    assert rows(returns_df, "previous_date", "daily_return") == [
        (day(0), -0.5),
        (day(3), 3),
        (day(4), -0.25),
    ]
    assert rows(returns.summarize_risk(returns_df), "total_return", "max_drawdown") == [
        (0.5, 0.5)
    ]


def test_beta_requires_market_variance_and_r_squared_requires_symbol_variance(spark):
    returns_df = returns.daily_returns(
        make_price_series(spark, A=[1, 2, 1, 2], B=[1, 2, 1, 2], FLAT=[1, 1, 1, 1])
    )
    fits = rows(
        returns.compute_market_beta(returns_df, min_observations=3),
        "symbol",
        "beta",
        "r_squared",
    )
    assert fits == [
        pytest.approx(fit) for fit in [("A", 1, 1), ("B", 1, 1), ("FLAT", 0, None)]
    ]
    assert returns.compute_market_beta(
        returns_df.filter("symbol = 'FLAT'"), min_observations=3
    ).isEmpty()
