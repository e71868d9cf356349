"""Tests that tasks are sized from the input size rather than the session's shuffle partition count."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from barflow.operators.indicators import macd, moving_averages, technical_indicators
from barflow.operators.serving import latest_indicators
from barflow.plans import load, refresh
from barflow.queries import serving
from barflow.session import TASK_BYTES, materialize
from barflow.sources.folders import input_bytes
from barflow.sources.inputs import read_input
from barflow.sources.tables import Table
from tests.helpers import NOW, get_physical_plan, make_price_series, settings

NUM_TASKS = 97


def make_task_size_conf(df: DataFrame):
    """Return a settings context in which the input files of ``df`` require ``NUM_TASKS`` tasks."""
    return settings(df.sparkSession, {TASK_BYTES.key: input_bytes(df) // NUM_TASKS + 1})


def partitions(df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle in the physical plan of ``df``."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange \w+partitioning\(.*, (\d+)\), [A-Z]", get_physical_plan(df)
        )
    ]


@pytest.fixture
def merged_partitions():
    """Stub ``Table.merge`` to record the shuffle partition counts of each source without modifying the table."""
    partition_counts = []

    def fake_merge(table: Table, source: DataFrame, combine) -> int:
        partition_counts.extend(partitions(source))
        return 0

    with patch.object(Table, "merge", fake_merge):
        yield partition_counts


def test_load_partition_count_scales_with_feed_size(
    spark, data_dir, store, merged_partitions
):
    feeds = load.Feeds.from_folder(spark, data_dir)
    with make_task_size_conf(feeds.stock_history):
        load.load_feeds(store, feeds, NOW, "run")
    assert min(merged_partitions) >= NUM_TASKS


def test_indicators_keep_parallelism_with_many_shuffle_partitions(spark, data_dir):
    prices_df = read_input(spark, data_dir, "raw_prices")
    with make_task_size_conf(prices_df), settings(
        spark, {"spark.sql.shuffle.partitions": 200}
    ):
        assert technical_indicators(prices_df, NOW).rdd.getNumPartitions() >= NUM_TASKS


@pytest.mark.parametrize(
    "query", [serving.latest_for_symbol, serving.latest_indicators]
)
def test_latest_queries_filter_out_history_before_sort_and_join(spark, data_dir, query):
    with patch(
        "barflow.operators.serving.latest_indicators", wraps=latest_indicators
    ) as join_spy:
        latest_count = query(spark, data_dir).count()
    assert all(
        0 < input_df.count() <= 2 * latest_count for input_df in join_spy.call_args.args
    )


def test_chart_series_sort_partition_count_scales_with_input_size(spark, data_dir):
    with make_task_size_conf(read_input(spark, data_dir, "raw_prices")):
        assert partitions(serving.chart_series(spark, data_dir))[0] >= NUM_TASKS


def test_indicator_history_sort_partition_count_scales_with_input_size(spark, data_dir):
    with make_task_size_conf(read_input(spark, data_dir, "raw_prices")):
        assert min(partitions(serving.indicator_history(spark, data_dir))) >= NUM_TASKS


def test_stage_daily_closes_partition_count_scales_with_input_size(
    spark, data_dir, store, merged_partitions
):
    prices_df = read_input(spark, data_dir, "raw_prices")
    with make_task_size_conf(prices_df):
        refresh.run_stage(refresh.Run(store, prices_df, "run", NOW), refresh.RSI)
    assert min(merged_partitions) >= NUM_TASKS


def test_moving_averages_keep_parallelism_with_many_shuffle_partitions(spark, data_dir):
    prices_df = read_input(spark, data_dir, "raw_prices")
    with make_task_size_conf(prices_df), settings(
        spark, {"spark.sql.shuffle.partitions": 200}
    ):
        assert moving_averages(prices_df).rdd.getNumPartitions() >= NUM_TASKS


def test_macd_keeps_parallelism_with_many_shuffle_partitions(spark, data_dir):
    emas_df = read_input(spark, data_dir, "raw_prices").withColumnsRenamed(
        {"high": "ema_12", "low": "ema_26"}
    )
    with make_task_size_conf(emas_df), settings(
        spark, {"spark.sql.shuffle.partitions": 200}
    ):
        assert macd(emas_df).rdd.getNumPartitions() >= NUM_TASKS


def test_combined_stage_profiling_partition_count_scales_with_oversized_store(
    spark, store
):
    store.prices.append(make_price_series(spark, A=[1.0, 2.0], B=[3.0]))
    partition_counts = []

    def spy_materialize(profiles_df: DataFrame) -> DataFrame:
        partition_counts.extend(partitions(profiles_df))
        return materialize(profiles_df)

    task_bytes = input_bytes(store.prices.read()) // 12
    with settings(spark, {TASK_BYTES.key: task_bytes}), patch.object(
        refresh, "materialize", spy_materialize
    ):
        run_id = refresh.refresh(store, NOW, stages=refresh.INDICATOR_STAGES)
    assert min(partition_counts) >= 12 and refresh.has_succeeded(store, run_id)
