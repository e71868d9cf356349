"""Check every query that can be expressed in SQL against its reference SQL on the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barflow.queries import (
    indicators,
    ingest,
    loads,
    market,
    quality,
    requests,
    serving,
    streams,
    watchlists,
)
from barflow.queries.sql import load_statement
from barflow.session import materialize
from tests.helpers import assert_dataframes_equal, rows, create_duckdb_connection

EXACT_MATCH_QUERIES = [
    ingest.symbol_universe,
    ingest.ingest_lookback,
    ingest.universe_coverage,
    ingest.stock_bars,
    ingest.crypto_bars,
    ingest.dedupe_keep_last,
    ingest.bar_revisions,
    loads.daily_load,
    loads.daily_load_to_latest,
    loads.first_load,
    loads.findings_diff,
    loads.upsert_prices,
    loads.upsert_whole_batches,
    loads.incremental_refresh,
    loads.compact_prices,
    indicators.daily_close,
    indicators.sma,
    indicators.ema,
    indicators.moving_averages,
    indicators.rsi,
    indicators.macd,
    indicators.bollinger_bands,
    indicators.technical_indicators,
    indicators.audit_log,
    indicators.stage_health,
    quality.missing_weekdays,
    quality.date_gaps,
    quality.price_anomalies,
    quality.stale_symbols,
    quality.volume_spikes,
    quality.quality_report,
    quality.quality_scorecard,
    quality.filled_closes,
    serving.list_symbols,
    serving.offered_symbols,
    serving.price_history,
    serving.indicator_history,
    serving.chart_series,
    serving.chart_summary,
    serving.latest_indicators,
    serving.latest_for_symbol,
    market.trend_signal,
    market.rsi_zones,
    market.market_breadth,
    market.trend_spells,
    market.indicator_crossings,
    market.period_bars,
    market.daily_returns,
    market.top_movers,
    watchlists.watchlist_get,
    watchlists.watchlist_add,
    watchlists.watchlist_remove,
    watchlists.watchlist_dashboard,
    watchlists.watchlist_quality_alerts,
    watchlists.return_since_added,
    watchlists.cowatched_pairs,
    requests.client_keys,
    requests.request_routes,
    requests.history_as_requested,
]
# These queries sum unrounded doubles, so the last digits depend on summation order.
APPROX_MATCH_QUERIES = [
    market.risk_summary,
    market.signal_forward_returns,
    market.market_beta,
]
# Maps each streaming query to the batch SQL statement that its final output must match.
STREAMING_QUERIES = {
    streams.latest_trend_stream: "corrected_latest",
    streams.quality_stream: "findings",
    streams.traffic_stream: "traffic_by_minute",
    streams.feed_stream: "feed_prices",
}


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query on small tables leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(
            lambda query_fn: materialize(query_fn(spark, data_dir)), query
        )
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, query):
    return running[query].result()


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_drained_stream_matches_batch_result(database, query, result):
    assert_dataframes_equal(
        result, database.sql(load_statement(STREAMING_QUERIES[query]))
    )


@pytest.mark.parametrize("query", [streams.ingest_stream])
def test_streaming_ingest_matches_batch_upsert(database, result):
    expected = database.sql(
        f"SELECT * EXCLUDE (ingested_at) FROM ({load_statement('upsert_prices')})"
    )
    assert_dataframes_equal(result.drop("ingested_at"), expected)


@pytest.mark.parametrize("query", [indicators.refresh_all])
def test_refresh_logs_row_count_per_stage(database, result):
    statement_by_stage = {
        "sp_data_quality": "findings",
        "sp_moving_averages": "moving_averages",
        "sp_rsi": "rsi",
        "sp_macd": "macd",
        "sp_bollinger_bands": "bollinger_bands",
    }
    expected = {
        stage: len(database.sql(load_statement(name)))
        for stage, name in statement_by_stage.items()
    }
    assert rows(result, "procedure_name", "rows_merged") == sorted(
        {**expected, "sp_run_all": None}.items()
    )
    assert set(rows(result, "status", "error_message")) == {("success", None)}


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES)
def test_matches_sql_exactly(database, query, result):
    assert_dataframes_equal(result, database.sql(load_statement(query.__name__)))


@pytest.mark.parametrize("query", APPROX_MATCH_QUERIES)
def test_matches_sql_within_tolerance(database, query, result):
    assert_dataframes_equal(
        result, database.sql(load_statement(query.__name__)), tolerance=1e-12
    )


@pytest.mark.parametrize("query", [ingest.failed_fetches, ingest.conform_records])
def test_matches_sql_ignoring_reason_column(database, query, result):
    assert_dataframes_equal(
        result.drop("reason"), database.sql(load_statement(query.__name__))
    )


@pytest.mark.parametrize("query", [loads.write_price_store])
def test_price_store_round_trip(database, result):
    assert_dataframes_equal(result, database.table("raw_prices"))


def test_live_view_matches_sql_before_during_and_after_load(spark, data_dir, database):
    assert_dataframes_equal(
        loads.live_latest_view(spark, data_dir),
        database.sql(load_statement("live_latest_view")),
    )


def test_restated_histories_match_sql(spark, large_data_dir):
    expected = create_duckdb_connection(large_data_dir).sql(
        load_statement("restated_histories")
    )
    assert_dataframes_equal(
        ingest.restated_histories(spark, large_data_dir), expected, tolerance=1e-12
    )
