"""Tests that results stay correct when hot keys are split across tasks and that physical plans scale to large data."""

import re

import pytest
from pyspark.sql import functions as F

from barflow import session
from barflow.operators import indicators as indicator_operators
from barflow.operators import skew
from barflow.operators.admission import request_outcomes
from barflow.operators.quality import build_quality_report
from barflow.queries import (
    indicators,
    ingest,
    loads,
    market,
    quality,
    requests,
    serving,
    watchlists,
)
from barflow.queries.sql import load_statement
from barflow.sources.folders import input_bytes
from barflow.sources.inputs import INPUT_SCHEMAS, read_input
from tests.helpers import (
    NO_COALESCE_CONF,
    NOW,
    assert_dataframes_equal,
    get_physical_plan,
    rows,
    settings,
    table,
    create_duckdb_connection,
)

# Inject skew and dirty data: assign a third of the rows to one key and set some values to null or NaN.
DIRTY_DATA_PROJECTIONS = {
    "raw_prices": """
        if(hash(symbol, date) % 3 = 0, 'HOT', symbol) AS symbol,
        if(hash(symbol, date) % 9 = 0, DATE '2025-06-30', date) AS date,
        if(hash(close) % 29 = 0 AND date > '2025-05-01', 'NaN', close) AS close,
        if(hash(volume) % 97 = 0, NULL, volume) AS volume,
        if(hash(close) % 7 = 0, NULL, ingested_at) AS ingested_at""",
    "api_requests": "if(request_id % 3 = 0, '/api/prices/hot', path) AS path",
    "stock_history": "if(arrival % 3 = 0, 1, fetch_id) AS fetch_id",
    "bar_records": "if(record_id % 3 = 0, 1, batch_id) AS batch_id",
    "watchlist_edits": "if(seq % 3 = 0, 'busy', uid) AS uid, if(seq % 3 = 0, 'hot', symbol) AS symbol",
}


@pytest.fixture(scope="module")
def rough_dir(database, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    for name in INPUT_SCHEMAS:
        replace_clause = (
            f"REPLACE ({DIRTY_DATA_PROJECTIONS[name]})"
            if name in DIRTY_DATA_PROJECTIONS
            else ""
        )
        database.sql(f"SELECT * {replace_clause} FROM {name}").write_parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        indicators.sma,
        indicators.stage_health,
        ingest.bar_revisions,
        loads.upsert_whole_batches,
        market.market_breadth,
        quality.quality_scorecard,
        quality.volume_spikes,
        requests.history_as_requested,
        serving.chart_series,
        watchlists.cowatched_pairs,
        watchlists.return_since_added,
    ],
)
def test_matches_sql_with_hot_keys_and_no_broadcast(
    spark, rough_dir, as_if_huge, query
):
    assert_dataframes_equal(
        query(spark, rough_dir),
        create_duckdb_connection(rough_dir).sql(load_statement(query.__name__)),
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 40,000 rows in 16 partitions, where 75% of the rows are identical."""
    is_hot = F.col("id") % 4 != 0
    return spark.range(40_000, numPartitions=16).select(
        F.when(is_hot, 1).otherwise(F.col("id")).alias("key"),
        F.when(~is_hot, F.col("id")).alias("value"),
    )


@pytest.mark.parametrize(
    "most_named", [10, 0], ids=["named hot keys", "too many to name"]
)
def test_trailing_window_splits_hot_key_across_tasks(
    spark, as_if_huge, lopsided, monkeypatch, most_named
):
    def count_last_three(df, window):
        counted = df.withColumn("seen", F.count("*").over(window.rowsBetween(-2, 0)))
        return counted.withColumn("task", F.spark_partition_id())

    monkeypatch.setattr(skew, "_MAX_HOT_KEYS", most_named)
    with settings(spark, NO_COALESCE_CONF):
        windowed = skew.apply_trailing_window(
            lopsided, "key", ["value"], 3, count_last_three
        ).toPandas()
    hot_rows = windowed[windowed.key == 1].sort_values("position")
    assert list(zip(hot_rows.position, hot_rows.seen)) == [
        (n, min(n, 3)) for n in range(1, 30_001)
    ]
    assert hot_rows.task.value_counts(normalize=True).max() < 0.3


def test_group_row_number_handles_null_keys_and_values(spark):
    df = table(spark, "key long, value long", [(None, 5), (1, 2), (None, None)])
    assert rows(skew.with_group_row_number(df, ["key"], ["value"])) == [
        (None, None, 1, 2),
        (None, 5, 2, 2),
        (1, 2, 1, 1),
    ]


def test_lookup_join_between_aggregations_uses_aqe_skew_join(
    spark, as_if_huge, lopsided
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
    }
    skewed_df = lopsided.withColumn(
        "value", F.xxhash64(F.monotonically_increasing_id())
    )
    with settings(spark, skew_join_conf):
        joined = skew.lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        result = (
            joined.groupBy("key")
            .agg(F.max("count").alias("count"), F.max("value"))
            .where("count > 1")
        )
        assert [row[:2] for row in result.collect()] == [(1, 30_000)]
    assert "skew=true" in get_physical_plan(result)


def test_indicators_use_one_pruned_scan_one_shuffle_and_one_python_pass(
    spark, data_dir
):
    plan = get_physical_plan(
        indicator_operators.technical_indicators(
            read_input(spark, data_dir, "raw_prices"), NOW
        )
    )
    assert [
        plan.count(node) for node in ("FileScan", "Exchange", "MapInArrow", "Join")
    ] == [1, 1, 1, 0]
    assert "ReadSchema: struct<symbol:string,date:date,close:double>" in plan


def test_price_history_pushes_down_symbol_and_date_filters(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        pushed_filters = re.search(
            r"PushedFilters: \[(.*?)]",
            get_physical_plan(serving.price_history(spark, data_dir, "abc")),
        )[1]
    assert (
        "EqualTo(symbol,ABC)" in pushed_filters
        and "GreaterThanOrEqual(date,2025-04-02)" in pushed_filters
    )


def test_top_movers_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(market.top_movers(spark, data_dir)),
    )


def test_semi_join_filters_symbols_before_computing_indicators(spark, data_dir):
    upstream_plan = get_physical_plan(
        serving.latest_for_symbol(spark, data_dir)
    ).partition("MapInArrow")[2]
    assert "LeftSemi" in upstream_plan.partition("FileScan")[0]


def test_quality_checks_share_two_scans(spark, data_dir):
    report = build_quality_report(read_input(spark, data_dir, "raw_prices"), "run", NOW)
    report.collect()
    assert get_physical_plan(report).partition("Initial Plan")[0].count("FileScan") == 2


def test_request_outcomes_scans_log_once(spark, data_dir):
    log = read_input(spark, data_dir, "api_requests")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows(
        request_outcomes(
            log.mapInArrow(count_rows, log.schema),
            read_input(spark, data_dir, "raw_prices"),
        )
    )
    assert rows_read.value == log.count()


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)


def test_shuffle_partitions_scale_with_input_size_and_are_restored(spark, data_dir):
    log = read_input(spark, data_dir, "api_requests")

    def get_shuffle_partitions() -> int:
        return int(
            re.search(
                r"hashpartitioning\(.*?, (\d+)\)",
                get_physical_plan(log.groupBy("request_id").count()),
            )[1]
        )

    with settings(
        spark, {session.TASK_BYTES.key: input_bytes(log) // 40 + 1}
    ), session.shuffles_sized_for(log):
        assert get_shuffle_partitions() == 40
    assert get_shuffle_partitions() == 8
