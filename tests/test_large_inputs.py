"""Tests that queries return the same rows on inputs treated as large, with no task holding a fixed fraction of them."""

import pytest

from barflow.queries import indicators, loads, serving, streams
from barflow.queries.sql import load_statement
from tests.helpers import assert_dataframes_equal, rows, create_duckdb_connection
from tests.large_inputs import as_if_large


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loads.daily_load, "daily_load"),
        (loads.daily_load_to_latest, "daily_load_to_latest"),
        (indicators.technical_indicators, "technical_indicators"),
        (serving.latest_for_symbol, "latest_for_symbol"),
        (serving.latest_indicators, "latest_indicators"),
        (streams.latest_trend_stream, "corrected_latest"),
        (serving.chart_series, "chart_series"),
        (serving.indicator_history, "indicator_history"),
        (loads.incremental_refresh, "incremental_refresh"),
        (indicators.moving_averages, "moving_averages"),
        (indicators.macd, "macd"),
    ],
)
def test_parallelism_scales_with_input_and_results_are_unchanged(
    spark, data_dir, tmp_path, query, sql
):
    with as_if_large(spark, data_dir, tmp_path) as input_dir:
        assert_dataframes_equal(
            query(spark, input_dir),
            create_duckdb_connection(input_dir).sql(load_statement(sql)),
        )


def test_sharded_stages_log_total_row_counts(spark, data_dir, tmp_path):
    with as_if_large(spark, data_dir, tmp_path) as input_dir:
        audit_rows = rows(
            indicators.refresh_all(spark, input_dir).dropna(subset="rows_merged"),
            "rows_merged",
            "status",
        )
    stages = ("findings", "moving_averages", "rsi", "macd", "bollinger_bands")
    database = create_duckdb_connection(input_dir)
    assert audit_rows == sorted(
        (len(rows(database.sql(load_statement(stage)))), "success") for stage in stages
    )


def test_streaming_ingest_upserts_into_sharded_store(spark, data_dir, tmp_path):
    with as_if_large(spark, data_dir, tmp_path) as input_dir:
        stored_df = streams.ingest_stream(spark, input_dir).drop("ingested_at")
    assert rows(stored_df) == rows(
        create_duckdb_connection(input_dir).sql(load_statement("upsert_prices")),
        *stored_df.columns
    )
