"""Tests that merging a large store shard by shard gives the same results as an unsharded merge."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from barflow.operators import indicators as indicator_operators
from barflow.operators import quality
from barflow.operators.merge import upsert_all_columns, upsert_columns, upsert_prices
from barflow.operators.serving import latest_indicators, filter_latest_bar_candidates
from barflow.plans.refresh import ALL_STAGES, refresh, read_run_audit_log
from barflow.session import SHARD_ROWS, STORE_BUCKETS, TASK_BYTES, write_and_reread
from barflow.sources.folders import count_input_shards
from barflow.sources.schemas import BAR_KEY, PRICES
from barflow.sources.store import Store
from barflow.sources.tables import Table
from barflow.streaming import prices as price_streams
from barflow.streaming.replay import replay
from tests.helpers import (
    NAN,
    NOW,
    START,
    make_bar,
    list_parquet_files,
    day,
    get_physical_plan,
    rows,
    settings,
    corrupt_files,
    table,
)

BARS = [
    make_bar(day_offset, day_offset + 1, symbol)
    for symbol in "ABCDEFGH"
    for day_offset in (0, 1, 2, 100, 101)
]
BARS += [make_bar(0, NAN, ingested_at=START), make_bar(1, 2), make_bar(3, None, "B")]


@pytest.fixture
def sharded(spark, tmp_path) -> Store:
    """Return a sharded store populated with ``BARS``."""
    with settings(spark, {TASK_BYTES.key: 1000, STORE_BUCKETS.key: 2}):
        store = Store(spark, str(tmp_path / "a user's store"))
        store.prices.append(
            write_and_reread(
                table(spark, PRICES, BARS).coalesce(1), str(tmp_path / "landed")
            )
        )
    return Store(spark, store.root)


def test_stage_is_computed_and_merged_without_shuffle(sharded):
    prices_df = sharded.prices.read_by_shard()
    sharded.indicators.upsert(indicator_operators.moving_averages(prices_df))
    merged_df = upsert_columns(
        sharded.indicators.read_by_shard(), indicator_operators.rsi(prices_df), BAR_KEY
    )
    expected_df = upsert_columns(
        sharded.indicators.read(),
        indicator_operators.rsi(sharded.prices.read()),
        BAR_KEY,
    )
    assert rows(merged_df) == rows(expected_df) and "Exchange" not in get_physical_plan(
        merged_df
    )


def test_sharded_price_upsert_matches_join_upsert_and_shuffles_only_batch(
    spark, sharded
):
    batch_df = table(
        spark,
        PRICES,
        [
            make_bar(0, None, ingested_at=NOW),
            make_bar(5, 4, ingested_at=NOW),
            make_bar(0, 7, "NEW"),
        ],
    )
    expected = rows(upsert_prices(table(spark, PRICES, BARS), batch_df))
    assert (
        get_physical_plan(
            upsert_prices(sharded.prices.read_by_shard(), batch_df)
        ).count("Exchange")
        == 1
    )
    assert sharded.prices.merge(batch_df, upsert_prices) == 3
    for day_offset in (0, 6):
        with pytest.raises(Exception, match="repeats a key"):
            sharded.prices.merge(
                table(
                    spark, PRICES, [make_bar(day_offset, 1), make_bar(day_offset, 2)]
                ),
                upsert_prices,
            )
    assert rows(sharded.prices.read()) == expected


def test_sharded_merge_does_not_read_or_rewrite_unaffected_partitions(spark, sharded):
    old_quarter_files = list_parquet_files(f"{sharded.prices.path}/quarter=2024-01-01")
    corrupt_files(old_quarter_files)
    sharded.prices.merge(table(spark, PRICES, [make_bar(101, 11)]), upsert_prices)
    assert rows(sharded.prices.read_part("A", since=day(101)), "date", "close") == [
        (day(101), 11)
    ]
    assert (
        old_quarter_files < list_parquet_files(sharded.prices.path)
        and sharded.prices.read_part(since=day(100)).count() == 16
    )


def test_falls_back_to_shuffle_when_shard_row_limit_is_exceeded(spark, sharded):
    with settings(spark, {SHARD_ROWS.key: 4}):
        assert count_input_shards(sharded.prices.read_by_shard(), "symbol") == 0
        sharded.prices.merge(table(spark, PRICES, [make_bar(7)]), upsert_prices)
    assert rows(sharded.prices.read_by_shard()) == rows(
        table(spark, PRICES, [*BARS, make_bar(7)])
    )


def test_latest_bar_candidates_exclude_older_bars(spark):
    prices_df = table(spark, PRICES, BARS)
    daily_df = prices_df.filter((F.col("symbol") != "A") | (F.col("date") <= day(1)))
    expected_keys = [("A", day(1))] * 2 + [(symbol, day(101)) for symbol in "BCDEFGH"]
    assert (
        rows(filter_latest_bar_candidates(prices_df, daily_df), *BAR_KEY)
        == expected_keys
    )


def test_sharded_read_leaves_no_table_in_catalog(spark, sharded):
    assert sharded.prices.read_by_shard().count() == len(BARS)
    assert spark.sql("SHOW TABLES").filter("NOT isTemporary").isEmpty()


def test_partial_refresh_profiles_prices_once_and_checks_all_symbols(spark, sharded):
    with patch.object(
        quality, "series_profiles", wraps=quality.series_profiles
    ) as profiles_spy:
        run_id = refresh(
            sharded, NOW, symbols=table(spark, "symbol string", [("C",), ("UNKNOWN",)])
        )
    assert profiles_spy.call_count == 1
    findings = rows(quality.run_all_checks(table(spark, PRICES, BARS), NOW.date()))
    assert rows(sharded.findings.read(), *quality.FINDING_COLUMNS) == findings
    counts = dict(
        rows(read_run_audit_log(sharded, run_id), "procedure_name", "rows_merged")
    )
    assert [counts[stage.name] for stage in ALL_STAGES] == [len(findings), 5, 4, 5, 5]


def test_stages_after_moving_averages_share_one_rewrite_without_shuffle(spark, sharded):
    prices_df = sharded.prices.read_by_shard()
    plans = []
    original_replace = Table.replace_partitions
    sharded.indicators.upsert(
        indicator_operators.moving_averages(prices_df).withColumn(
            "calculated_at", F.lit(NOW)
        )
    )

    def spy_replace_partitions(target_table: Table, merged_df) -> None:
        plans.append(get_physical_plan(merged_df))
        original_replace(target_table, merged_df)

    with patch.object(Table, "replace_partitions", spy_replace_partitions):
        run_id = refresh(sharded, NOW, stages=ALL_STAGES[2:])
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert rows(sharded.indicators.read()) == rows(
        indicator_operators.technical_indicators(prices_df, NOW)
    )
    counts = dict(
        rows(read_run_audit_log(sharded, run_id), "procedure_name", "rows_merged")
    )
    assert [counts[stage.name] for stage in ALL_STAGES[2:]] == [32, 38, 40]


def test_multi_source_upsert_matches_sequential_upserts(spark):
    target_df = table(
        spark, "key int, a int, b int", [(1, 1, 1), (2, 2, 2), (None, 3, 3)]
    )
    first_df = table(spark, "key int, a int, b int", [(1, None, 5), (4, 6, 6)])
    second_df = table(spark, "key int, b int", [(1, 7), (4, None), (5, 8), (None, 9)])
    expected = [(None, 3, 9), (1, None, 7), (2, 2, 2), (4, 6, None), (5, None, 8)]
    assert (
        rows(upsert_all_columns(target_df, [first_df, second_df], ["key"])) == expected
    )
    with pytest.raises(Exception, match="repeats a key"):
        upsert_all_columns(
            target_df, [first_df, second_df.union(second_df)], ["key"]
        ).collect()


def test_trend_stream_recomputes_by_shard_and_joins_only_latest_bars(spark, sharded):
    record = json.dumps(
        {"symbol": "C", "asset_type": "stock", "date": str(day(102)), "close": 7.0}
    )
    batches = [
        table(spark, "record_id long, batch_id long, record string", [(n, n, record)])
        for n in (1, 2)
    ]
    join_calls = []

    def spy_latest_indicators(indicators_df, prices_df):
        join_calls.append(
            (count_input_shards(indicators_df, "symbol") > 0, prices_df.count())
        )
        return latest_indicators(indicators_df, prices_df)

    with patch.object(price_streams, "latest_indicators", spy_latest_indicators):
        replay(
            lambda records_df: price_streams.latest_trend_stream(sharded, records_df),
            batches,
        )
    assert join_calls == [(True, 8), (True, 1)]
    closes = dict(
        rows(
            sharded.table(price_streams.CURRENT_STATE).read(), "symbol", "latest_close"
        )
    )
    assert closes == dict.fromkeys("ABCDEFGH", 102) | {"C": 7}


def test_recompute_does_not_shuffle_prices_when_symbols_cannot_be_broadcast(
    spark, sharded
):
    symbols_df = table(spark, "symbol string", [("A",), ("C",), ("UNKNOWN",), (None,)])
    expected = rows(
        indicator_operators.rsi(
            table(spark, PRICES, BARS).filter("symbol IN ('A', 'C')")
        )
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 200,
        },
    ):
        recomputed_df = indicator_operators.rsi(
            sharded.prices.read_matching(symbols_df, by_shard=True)
        )
        assert get_physical_plan(recomputed_df).count(
            "Exchange"
        ) == 1 and "Bucketed: true" in get_physical_plan(recomputed_df)
        assert rows(recomputed_df) == expected
