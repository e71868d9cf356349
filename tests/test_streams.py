"""Tests for streams under worst-case delivery: late rows, duplicate rows, and every batch applied twice."""

import json
from functools import partial
from queue import SimpleQueue

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barflow.operators.throttle import RateLimit
from barflow.plans.watchlists import apply_requests, edit_watchlists, import_watchlists
from barflow.session import STORE_BUCKETS
from barflow.sources.inputs import stream_input
from barflow.sources.schemas import (
    BAR_RECORDS,
    CRYPTO_PAYLOADS,
    PRICES,
    STOCK_HISTORY,
    WATCHLIST_EDITS,
    WATCHLISTS,
)
from barflow.sources.store import Store
from barflow.sources.tables import Table
from barflow.streaming import (
    journals,
    micro_batches,
    prices,
    quality,
    requests,
    watchlists,
)
from barflow.streaming.replay import split_into_batches, replay
from tests.helpers import (
    NOW,
    make_bar,
    list_parquet_files,
    day,
    make_request_log,
    rows,
    second,
    make_price_series,
    settings,
    corrupt_files,
    table,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    """Return a bucketed store, matching the layout of a large store."""
    with settings(spark, {STORE_BUCKETS.key: 4}):
        return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def every_batch_twice(monkeypatch):
    """Apply each micro-batch twice to simulate a restart after processing but before the checkpoint commit."""

    def start_with_redelivery(store, name, source, process_batch, interval):
        def process_twice(batch):
            process_batch(batch)
            process_batch(batch)

        return micro_batches.start(store, name, source, process_twice, interval)

    for module in (prices, quality, requests, watchlists):
        monkeypatch.setattr(module, "start", start_with_redelivery)


@pytest.fixture
def land_and_drain(spark, tmp_path):
    """Return a function that writes rows as a new input file and runs a stream until they are processed."""

    def write_and_process(start_stream, input_df):
        input_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        start_stream(
            spark.readStream.schema(input_df.schema).parquet(f"{tmp_path}/inbox")
        ).awaitTermination()

    return write_and_process


def create_bar_records_df(spark, *records):
    return table(
        spark,
        BAR_RECORDS,
        [
            (record_id, 1, json.dumps(fields, default=str))
            for record_id, fields in records
        ],
    )


def test_split_into_batches_includes_each_row_once_in_order(spark):
    numbers = [None, 1, 1, 1, 2, 3, 4, 5, 6]
    batches = split_into_batches(
        table(spark, "n long", [(n,) for n in numbers]), F.col("n")
    )
    assert [values(batch_df, "n") for batch_df in batches] == [
        [None, 1, 1, 1],
        [2, 3, 4],
        [5, 6],
    ]


def test_late_record_does_not_overwrite_newer_record(spark, store, every_batch_twice):
    store.prices.append(make_price_series(spark, A=[1], UNTOUCHED=[5]))
    batches = [
        create_bar_records_df(spark, (5, make_bar(0, 2)), (6, {})),
        create_bar_records_df(spark, (3, make_bar(0, 9)), (4, make_bar(1, 4))),
    ]
    replay(partial(prices.ingest_stream, store, now=NOW), batches)

    assert values(store.prices.read(), "close", "symbol", "date") == [2, 4, 5]
    assert values(store.indicators.read(), "sma_20", "symbol", "date") == [2, 3, 5]
    assert [
        output_table.read().count()
        for output_table in (store.audit_log, store.rejected_records)
    ] == [12, 1]
    assert rows(store.findings.read(), "run_id", "symbol") == [
        ("ingest-0", "A"),
        ("ingest-0", "UNTOUCHED"),
        ("ingest-1", "A"),
        ("ingest-1", "UNTOUCHED"),
    ]


def test_batch_detects_stream_shutdown(spark, store, tmp_path):
    create_bar_records_df(spark, (1, make_bar(0))).write.parquet(
        f"{tmp_path}/bar_records.parquet"
    )
    source_df = stream_input(spark, str(tmp_path), "bar_records")
    batch_queue = SimpleQueue()
    query = micro_batches.start(store, "idle", source_df, batch_queue.put, "1 second")
    batch = batch_queue.get(timeout=120)
    assert not batch.is_stopping()
    query.stop()
    assert batch.is_stopping()


def test_failed_indicator_write_is_retried_after_restart(
    spark, store, tmp_path, monkeypatch
):
    create_bar_records_df(spark, (1, make_bar(0, 2))).write.parquet(
        f"{tmp_path}/bar_records.parquet"
    )

    def run_ingest():
        prices.ingest_stream(
            store, stream_input(spark, str(tmp_path), "bar_records"), NOW
        ).awaitTermination()

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="could not be stored"
    ):
        patcher.setattr(type(store), "indicators", None)
        run_ingest()
    run_ingest()
    assert values(store.indicators.read(), "sma_20") == [2]
    assert values(store.findings.read(), "run_id") == ["ingest-0"]


def test_correcting_null_close_recomputes_current_averages(
    spark, store, every_batch_twice
):
    store.prices.append(make_price_series(spark, A=[13, None], UNTOUCHED=[5]))
    batches = [
        create_bar_records_df(spark, (1, make_bar(2, 26))),
        create_bar_records_df(spark, (2, make_bar(1, 13))),
    ]
    replay(partial(prices.latest_trend_stream, store), batches)
    assert rows(
        store.table(prices.CURRENT_STATE).read(), "symbol", "date", "ema_12"
    ) == [
        ("A", day(2), 15),
        ("UNTOUCHED", day(0), 5),
    ]


def test_feed_deduplication_is_independent_of_arrival_order(
    spark, store, every_batch_twice
):
    chart_payload = (2, "a", 200, '{"prices": [[1704067200000, 7]]}')
    failed_payload = (1, "a", 500)
    stock_batches = [
        [(5, 2, "b", "2024-01-01", 1.0)],
        [(9, 3, "a", "2024-01-01", 2.0), (4, 1, "b", "2024-01-01", 3.0)],
    ]
    replay(
        partial(prices.feed_stream, store, now=NOW),
        [table(spark, STOCK_HISTORY, batch) for batch in stock_batches],
        [
            table(spark, CRYPTO_PAYLOADS, batch)
            for batch in ([chart_payload, failed_payload], [failed_payload])
        ],
    )
    assert rows(store.prices.read(), "symbol", "asset_type", "open") == [
        ("A", "crypto", 7),
        ("B", "stock", 1),
    ]
    assert rows(store.failed_fetches.read(), "asset_type", "fetch_id") == [
        ("crypto", 1)
    ]


def test_late_bars_retract_invalidated_findings(spark, store, every_batch_twice):
    spike_bars = [
        make_bar(n, symbol="SPIKE", volume=100 if n == 30 else 1) for n in range(11, 31)
    ]
    early_bars = [
        make_bar(21, 1, "GAP"),
        make_bar(30, 1, "GAP"),
        make_bar(25, 1, "STALE"),
        make_bar(0, 0, "BAD"),
        make_bar(0, 0, "BAD"),
        *spike_bars,
    ]
    late_bars = [
        make_bar(23, 1, "GAP"),
        make_bar(28, 1, "STALE"),
        make_bar(29, symbol="SPIKE"),
    ]
    replay(
        partial(quality.quality_stream, store, as_of=day(30)),
        [table(spark, PRICES, batch) for batch in (early_bars, late_bars)],
    )
    assert rows(quality.open_findings(store), "symbol", "check_name") == [
        ("BAD", "price_anomaly"),
        ("BAD", "price_anomaly"),
        ("BAD", "stale_data"),
    ]


def test_inactive_symbol_is_flagged_stale_without_reading_its_bars(
    spark, store, land_and_drain
):
    land_and_drain(
        partial(quality.quality_stream, store, as_of=day(1)),
        table(spark, PRICES, [make_bar(0, 0, "QUIET")]),
    )
    corrupt_files(list_parquet_files(store.table(quality.RECEIVED_BARS).path))
    land_and_drain(
        partial(quality.quality_stream, store, as_of=day(3)),
        table(spark, PRICES, [make_bar(3, 1, "BUSY")]),
    )
    findings_df = quality.open_findings(store).filter("symbol = 'QUIET'")
    assert values(findings_df, "check_name") == ["price_anomaly", "stale_data"]


def test_external_watchlist_changes_between_batches_are_preserved(
    spark, store, every_batch_twice, land_and_drain
):
    def create_edits_df(*edits):
        return table(
            spark, WATCHLIST_EDITS, [(seq, "u", *edit.split()) for seq, edit in edits]
        )

    def stream_edits(*edits):
        land_and_drain(
            partial(watchlists.watchlist_stream, store), create_edits_df(*edits)
        )
        return values(store.watchlists.read(), "symbols")[0]

    stream_edits((5, "add a"))
    edit_watchlists(store, create_edits_df((1, "add b")))
    assert stream_edits((7, "add c")) == ["A", "B", "C"]
    apply_requests(
        store,
        make_request_log(
            spark, [{"method": "DELETE", "path": "/api/watchlist/a", "uid": "u"}]
        ),
    )
    assert stream_edits(
        (5, "add a"), (6, "remove c"), (8, "add d"), (9, "remove b")
    ) == ["C", "D"]


def test_failed_watchlist_write_is_not_treated_as_external_change(
    spark, store, land_and_drain
):
    start_stream = partial(watchlists.watchlist_stream, store)
    land_and_drain(start_stream, table(spark, WATCHLIST_EDITS, [(2, "u", "add", "b")]))
    original_upsert = Table.upsert
    with pytest.MonkeyPatch.context() as patcher, pytest.raises(
        StreamingQueryException
    ):
        patcher.setattr(
            Table,
            "upsert",
            lambda self, source_df: original_upsert(
                self, None if self.spec.name == "watchlists" else source_df
            ),
        )
        land_and_drain(
            start_stream, table(spark, WATCHLIST_EDITS, [(1, "u", "add", "a")])
        )
    land_and_drain(start_stream, table(spark, WATCHLIST_EDITS, []))
    assert rows(store.watchlists.read()) == [("u", ["A", "B"])]


@pytest.mark.parametrize(
    ("stream", "journal"),
    [
        (requests.throttle_stream, requests.DECISIONS),
        (requests.traffic_stream, requests.VISITS),
    ],
)
def test_batch_skips_same_day_journal_files_outside_its_time_ranges(
    spark, store, land_and_drain, stream, journal
):
    log_df = make_request_log(
        spark, [{"ts": second(60 * minute)} for minute in (1, 200, 205, 1)]
    )
    land_and_drain(partial(stream, store), log_df.filter("request_id = 0"))
    required_files = list_parquet_files(store.table(journal).path)
    land_and_drain(partial(stream, store), log_df.filter("request_id = 1"))
    corrupt_files(list_parquet_files(store.table(journal).path) - required_files)
    land_and_drain(partial(stream, store), log_df.filter("request_id > 1"))
    time_ranges = journals.compute_time_ranges(log_df.filter("request_id != 1"), "ts")
    assert values(
        journals.read_journal(store.table(journal), time_ranges), "request_id"
    ) == [0, 2, 3]


def test_late_edits_are_applied_in_sequence_order(spark, store, every_batch_twice):
    import_watchlists(
        store, table(spark, WATCHLISTS, [("u", ["A", None, "B"]), ("idle", None)])
    )
    early_edits = [
        (3, "u", "add", "a"),
        (4, "u", "add", "c"),
        (6, "new", "remove", "a"),
    ]
    late_edits = [
        (1, "u", "remove", "a"),
        (2, "u", "add", "d"),
        (5, "new", "add", "a"),
        early_edits[0],
    ]
    replay(
        partial(watchlists.watchlist_stream, store),
        [table(spark, WATCHLIST_EDITS, batch) for batch in (early_edits, late_edits)],
    )
    assert rows(store.watchlists.read()) == [
        ("idle", []),
        ("new", []),
        ("u", [None, "B", "D", "A", "C"]),
    ]


def test_rate_limit_spans_batches_and_redelivery_consumes_no_quota(
    spark, store, every_batch_twice
):
    log_df = make_request_log(
        spark, [{"ts": second(offset)} for offset in (-10, 0, 0, 50, 51, 60, 61)]
    )
    batches = [
        log_df.filter(F.col("request_id").isin(ids))
        for ids in ([0, 1], [1, 2, 3, 4], [0, 2, 5, 6])
    ]
    replay(partial(requests.throttle_stream, store, rate=RateLimit(2)), batches)
    decisions = values(store.table(requests.DECISIONS).read(), "admitted", "request_id")
    assert decisions == [True, True, False, False, True, False, True]


def test_traffic_stream_recovers_from_crash_and_counts_late_requests_once(
    spark, store, land_and_drain, monkeypatch
):
    events = [(0, "a"), (9e4, "a"), (59, "b"), (1, "a")]
    log_df = make_request_log(
        spark,
        [{"ts": second(offset), "client_host": client} for offset, client in events],
    )
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(requests, "traffic_by_minute", None)
        land_and_drain(
            partial(requests.traffic_stream, store), log_df.filter("request_id < 2")
        )
    land_and_drain(
        partial(requests.traffic_stream, store), log_df.filter("request_id != 1")
    )
    assert rows(store.table(requests.TRAFFIC).read()) == [
        (second(0), "symbols", 3, 2),
        (second(9e4), "symbols", 1, 1),
    ]
