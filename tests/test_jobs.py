"""Tests for store state after refresh, daily load and backfill jobs, including failed and interrupted runs."""

import json
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from barflow.operators import audit, indicators
from barflow.plans import backfill
from barflow.plans.dashboard import Dashboard
from barflow.plans.load import Feeds, daily_load
from barflow.plans.refresh import (
    ALL_STAGES,
    AVERAGES,
    BANDS,
    QUALITY,
    RSI,
    Run,
    StageFailedError,
    has_succeeded,
    refresh,
    read_run_audit_log,
    run_stage,
)
from barflow.session import STORE_BUCKETS
from barflow.sources import tables
from barflow.sources.schemas import (
    BAR_RECORDS,
    CRYPTO_PAYLOADS,
    PRICES,
    STAGE_RESULTS,
    STOCK_HISTORY,
    SYMBOL_LISTS,
)
from barflow.sources.store import Store
from tests.helpers import (
    NAN,
    NOW,
    make_bar,
    list_parquet_files,
    day,
    rows,
    second,
    make_price_series,
    settings,
    corrupt_files,
    table,
    values,
)


def fail(*_):
    raise RuntimeError("made-up failure")


def make_stages_with_failures(*failing_stages):
    return [
        replace(stage, work=fail) if stage in failing_stages else stage
        for stage in ALL_STAGES
    ]


def get_run_outcomes(store, run_id):
    return rows(
        read_run_audit_log(store, run_id),
        "procedure_name",
        "status",
        "rows_merged",
        "error_message",
    )


def assert_indicators_are_current(store, now=NOW):
    assert rows(store.indicators.read()) == rows(
        indicators.technical_indicators(store.prices.read(), now)
    )


@pytest.fixture
def stocked(spark, store):
    store.prices.append(make_price_series(spark, A=[10, None, 12], B=[0]))
    return store


def test_single_pass_and_per_stage_refresh_write_same_results_and_audit_log(stocked):
    per_stage_run_id = refresh(stocked, NOW, single_pass=False)
    assert_indicators_are_current(stocked)
    single_pass_run_id = refresh(stocked, NOW + timedelta(hours=1))
    assert_indicators_are_current(stocked, NOW + timedelta(hours=1))

    expected = [
        ("sp_bollinger_bands", "success", 3, None),
        ("sp_data_quality", "success", 3, None),
        ("sp_macd", "success", 2, None),
        ("sp_moving_averages", "success", 4, None),
        ("sp_rsi", "success", 1, None),
        ("sp_run_all", "success", None, None),
    ]
    assert (
        get_run_outcomes(stocked, per_stage_run_id)
        == get_run_outcomes(stocked, single_pass_run_id)
        == expected
    )
    assert values(stocked.findings.read(), "run_id") == sorted(
        [per_stage_run_id, single_pass_run_id] * 3
    )

    audit_rows = rows(
        read_run_audit_log(stocked, per_stage_run_id),
        "procedure_name",
        "started_at",
        "finished_at",
    )
    intervals = {name: interval for name, *interval in audit_rows}
    run_start, run_end = intervals.pop("sp_run_all")
    timestamps = [
        run_start,
        *[timestamp for stage in ALL_STAGES for timestamp in intervals[stage.name]],
        run_end,
    ]
    assert timestamps == sorted(timestamps)


def test_failed_stages_are_logged_and_remaining_stages_still_run(stocked):
    refresh(stocked, NOW, "007", stages=make_stages_with_failures(AVERAGES, BANDS))
    assert get_run_outcomes(stocked, "007") == [
        ("sp_bollinger_bands", "error", None, "made-up failure"),
        ("sp_data_quality", "success", 3, None),
        ("sp_macd", "success", 0, None),
        ("sp_moving_averages", "error", None, "made-up failure"),
        ("sp_rsi", "success", 1, None),
        (
            "sp_run_all",
            "error",
            None,
            "Failed child procedures: sp_moving_averages, sp_bollinger_bands",
        ),
    ]
    assert rows(stocked.indicators.read(), "date", "sma_20", "rsi_14") == [
        (day(2), None, 100)
    ]
    assert not has_succeeded(stocked, "007")

    assert has_succeeded(
        stocked, refresh(stocked, NOW, stages=make_stages_with_failures(QUALITY))
    )
    assert values(stocked.findings.read(), "run_id") == ["007"] * 3
    assert_indicators_are_current(stocked)


def test_single_pass_failure_is_isolated_to_failing_stage(stocked, monkeypatch):
    monkeypatch.setattr(indicators, "with_rsi", fail)
    failures = [
        (name, error)
        for name, _, _, error in get_run_outcomes(stocked, refresh(stocked, NOW))
        if error
    ]
    assert failures == [
        ("sp_rsi", "made-up failure"),
        ("sp_run_all", "Failed child procedures: sp_rsi"),
    ]
    assert values(stocked.indicators.read(), "bb_upper", "symbol", "date") == [
        10,
        None,
        13,
        0,
    ]


def test_run_stage_raises_on_failure_except_for_quality_stage(stocked):
    run = Run(stocked, stocked.prices.read(), "by hand", NOW)
    run_stage(run, replace(QUALITY, work=fail))
    with pytest.raises(StageFailedError):
        run_stage(run, replace(RSI, work=fail))
    assert values(stocked.audit_log.read(), "status") == ["error", "error"]


def timing_out(run):
    # Synthetic error message that mimics a storage client timeout.
    run.store.spark.sql(
        "SELECT raise_error('java.io.InterruptedIOException: InterruptedException: timeout')"
    ).collect()


def test_storage_timeout_is_logged_as_stage_failure(stocked):
    stages = [
        replace(stage, work=timing_out) if stage in (QUALITY, RSI) else stage
        for stage in ALL_STAGES
    ]
    statuses = {
        name: status
        for name, status, *_ in get_run_outcomes(
            stocked, refresh(stocked, NOW, stages=stages)
        )
    }
    assert [statuses[stage.name] for stage in stages] == [
        "error",
        "success",
        "error",
        "success",
        "success",
    ]
    assert statuses["sp_run_all"] == "error" and stocked.indicators.read().count() == 4


def test_error_during_shutdown_propagates_without_audit_row(stocked):
    with pytest.raises(Exception, match="timeout"):
        refresh(
            stocked,
            NOW,
            stages=[replace(QUALITY, work=timing_out)],
            is_stopping=lambda: True,
        )
    assert stocked.audit_log.read().isEmpty()


def test_refresh_of_empty_store_succeeds_with_zero_rows(store):
    assert {
        tuple(row[1:3]) for row in get_run_outcomes(store, refresh(store, NOW))
    } == {("success", 0), ("success", None)}


def test_stage_cancellation_propagates_without_audit_row(spark, stocked):
    def run_and_cancel_job(run):
        long_running_df = spark.range(10**15).filter("hash(id) = 7")
        with ThreadPoolExecutor(1) as pool:
            count_future = pool.submit(long_running_df.count)
            while wait([count_future], timeout=0.2).not_done:
                spark.sparkContext.cancelAllJobs()
        return count_future.result()

    with pytest.raises(Exception, match="cancelled"):
        refresh(stocked, NOW, stages=[replace(QUALITY, work=run_and_cancel_job)])
    assert stocked.audit_log.read().isEmpty()


def test_load_interrupted_before_audit_write_resumes_next_day(spark, stocked):
    feeds = Feeds(
        table(spark, SYMBOL_LISTS, [(1, "stock", "a")]),
        table(
            spark,
            STOCK_HISTORY,
            [
                (1, 1, "a", "2024-01-01"),
                (2, 1, "a", "2024-01-04"),
                (3, 2, "x", "2024-01-04"),
            ],
        ),
        table(spark, CRYPTO_PAYLOADS, [(1, "coin", 500)]),
    )

    def write_then_interrupt(run):
        QUALITY.work(run)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        daily_load(
            stocked,
            feeds,
            NOW,
            "run",
            stages=[replace(QUALITY, work=write_then_interrupt)],
        )
    next_day = NOW + timedelta(days=1)
    daily_load(Store(spark, stocked.root), feeds, next_day, "run")

    assert values(stocked.prices.read(), "close", "symbol", "date") == [
        10,
        None,
        12,
        None,
        0,
    ]
    assert [
        log.read().count()
        for log in (stocked.findings, stocked.failed_fetches, stocked.audit_log)
    ] == [3, 1, 6]
    assert_indicators_are_current(stocked, next_day)


def make_staged_bar_json(
    day_offset: int, close: float | None, ingested_at_seconds: int = 0
) -> str:
    return json.dumps(
        make_bar(
            day_offset,
            close,
            date=day(day_offset).isoformat(),
            ingested_at=second(ingested_at_seconds).isoformat(),
        )
    )


def test_atomic_batch_upsert_matches_sequential_merges(spark, stocked):
    records = [
        (8, 1, make_staged_bar_json(5, 1, 1)),
        (9, 1, make_staged_bar_json(5, 2, 2)),
        (1, 3, make_staged_bar_json(5, 3, 3)),
        (2, 3, make_staged_bar_json(0, 4, 4)),
    ]
    # Synthetic batch containing a truncated record.
    records += [(5, 2, make_staged_bar_json(6, 5)), (6, 2, "{"), (6, 2, "{")]
    report_df = backfill.upsert_atomic_batches(
        stocked, table(spark, BAR_RECORDS, records)
    )

    assert rows(report_df) == [
        (1, "merged", 2, 0, 1, 0),
        (2, "refused", 2, 1, 0, 0),
        (3, "merged", 2, 0, 0, 2),
    ]
    assert rows(
        stocked.prices.read().filter("symbol = 'A' AND close < 10"),
        "date",
        "close",
        "ingested_at",
    ) == [
        (day(0), 4, None),
        (day(5), 3, second(2)),
    ]
    assert rows(stocked.rejected_records.read(), "record_id", "record") == [
        (5, make_staged_bar_json(6, 5)),
        (6, "{"),
    ]


def test_corrections_recompute_only_affected_symbols_without_clearing_values(
    spark, stocked
):
    yesterday = NOW - timedelta(days=1)
    stocked.indicators.upsert(
        indicators.technical_indicators(stocked.prices.read(), yesterday)
    )
    backfill.apply_corrections(
        stocked,
        table(
            spark, BAR_RECORDS, [(1, 1, make_staged_bar_json(2, None)), (2, 1, None)]
        ),
        NOW,
    )
    assert rows(
        stocked.indicators.read(), "symbol", "date", "sma_20", "rsi_14", "calculated_at"
    )[2:] == [
        ("A", day(2), 10, 100, NOW),
        ("B", day(0), 0, None, yesterday),
    ]
    assert values(stocked.rejected_records.read(), "record_id") == [2]


def test_corrections_and_symbol_lookups_prune_other_buckets(spark, tmp_path):
    with settings(spark, {STORE_BUCKETS.key: 4}):
        Store(spark, str(tmp_path)).prices.append(
            make_price_series(spark, **dict.fromkeys("ABCDEFGH", [1, 2]))
        )
    corrupt_files(
        [
            file
            for file in list_parquet_files(tmp_path)
            if "A" not in pq.read_table(file)["symbol"].to_pylist()
        ]
    )

    reopened_store = Store(spark, str(tmp_path))
    run_id = backfill.apply_corrections(
        reopened_store,
        table(spark, BAR_RECORDS, [(1, 1, make_staged_bar_json(1, 5))]),
        NOW,
    )
    assert has_succeeded(reopened_store, run_id)
    assert rows(Dashboard(reopened_store).latest("a"), "latest_close", "sma_20") == [
        (5, 3)
    ]


def test_existing_store_ignores_configured_bucket_count(spark, stocked):
    with settings(spark, {STORE_BUCKETS.key: 4}):
        reopened_store = Store(spark, stocked.root)
        refresh(reopened_store, NOW)
    assert reopened_store.layout.buckets("symbol") == 1


def test_large_store_is_bucketed_to_limit_rows_rewritten_by_corrections(
    spark, store, tmp_path, monkeypatch
):
    store.prices.append(
        make_price_series(spark, A=[1, 2], **{f"S{n}": [n, n] for n in range(500)})
    )
    refresh(store, NOW)
    monkeypatch.setattr(tables, "_BUCKET_UNIT_BYTES", 50)
    bucketed_store = Store(spark, str(tmp_path / "grown"))
    backfill.copy_store(store, bucketed_store)
    assert (
        rows(bucketed_store.indicators.read()) == rows(store.indicators.read())
        and bucketed_store.layout.buckets("symbol") >= 8
    )

    files_before = list_parquet_files(bucketed_store.indicators.path)
    backfill.apply_corrections(
        bucketed_store,
        table(spark, BAR_RECORDS, [(1, 1, make_staged_bar_json(1, 5))]),
        NOW,
    )
    assert (
        0
        < sum(
            len(pq.read_table(file))
            for file in list_parquet_files(bucketed_store.indicators.path)
            - files_before
        )
        < 200
    )
    assert_indicators_are_current(bucketed_store)


def test_compaction_keeps_latest_version_without_merging_columns(spark, store):
    versions = [
        make_bar(0, 9, volume=9),
        make_bar(0, NAN, volume=8, ingested_at=NOW),
        make_bar(0, 1, ingested_at=NOW),
        make_bar(1),
        make_bar(1),
    ]
    store.prices.append(table(spark, PRICES, versions))
    assert values(backfill.compact(store), "copies", "date") == [3, 2]
    assert rows(store.prices.read(), "date", "close", "volume") == [
        (day(0), 1, None),
        (day(1), 10, None),
    ]


def test_run_summary_lists_distinct_failed_stages_in_failure_order(spark):
    stage_results = [
        ("r", "sp_rsi", second(1), second(2.0019), None, "error"),
        ("r", "sp_rsi", second(1), second(2.0019), None, "error"),
        ("r", "sp_macd", second(3), None, None, "error"),
        ("r", "sp_rsi", second(4), second(3.9981), None, "error"),
        ("r", "sp_data_quality", second(0), second(1), None, "error"),
        (None, "sp_macd", second(5), second(6), 1, "success"),
    ]
    audit_df = audit.audit_log(table(spark, STAGE_RESULTS, stage_results))
    assert values(audit_df, "duration_seconds", "started_at", "procedure_name") == [
        1,
        3.998,
        1.001,
        None,
        -0.001,
        1,
    ]
    assert values(audit_df.dropna(subset="error_message"), "error_message") == [
        "Failed child procedures: sp_rsi, sp_macd"
    ]
