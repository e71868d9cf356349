"""End-to-end CLI tests, from ingesting raw text files to querying the store."""

import pytest

from barflow.cli import main
from barflow.sources.schemas import (
    AUDIT_LOG,
    CRYPTO_PAYLOADS,
    STOCK_HISTORY,
    SYMBOL_LISTS,
    WATCHLIST_EDITS,
)
from barflow.streaming.watchlists import RECEIVED_EDITS
from tests.helpers import (
    NOW,
    day,
    make_request_log,
    rows,
    make_price_series,
    table,
    values,
)


def test_load_then_read(spark, store, tmp_path, capsys):
    table(spark, SYMBOL_LISTS, [(1, "stock", "a")]).write.json(
        f"{tmp_path}/symbol_lists.json"
    )
    table(spark, STOCK_HISTORY, [(1, 1, "a", "2024-01-01", 1, 3, 1, 2)]).write.json(
        f"{tmp_path}/stock_history.json"
    )
    table(spark, CRYPTO_PAYLOADS, []).write.json(f"{tmp_path}/crypto_payloads.json")

    input_args = ["--inputs", str(tmp_path), "--format", "json"]
    assert (
        main(
            [
                "load",
                "--store",
                store.root,
                *input_args,
                "--now",
                "2024-01-02",
                "--stage-by-stage",
            ]
        )
        == 0
    )
    assert len(set(values(store.audit_log.read(), "started_at"))) == 5
    assert "sp_run_all" in capsys.readouterr().out
    assert (
        main(
            [
                "latest",
                "--store",
                store.root,
                "--symbol",
                "a",
                "--output",
                f"{tmp_path}/latest",
            ]
        )
        == 0
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/latest"), "symbol", "date", "sma_20"
    ) == [("A", day(0), 2)]


def test_import_fails_if_store_already_has_prices(spark, store, tmp_path):
    make_price_series(spark, A=[1, 2]).write.parquet(f"{tmp_path}/raw_prices.parquet")
    command = ["import", "raw_prices", "--store", store.root, "--inputs", str(tmp_path)]
    assert main(command) == 0
    with pytest.raises(SystemExit, match="already has prices"):
        main(command)
    assert store.prices.read().count() == 2


def test_compaction_merges_audit_files_and_preserves_rows(spark, store):
    store.prices.append(
        make_price_series(spark, A=[1]).union(make_price_series(spark, A=[2]))
    )
    for run_id in "abc":
        store.audit_log.append_few(
            table(spark, AUDIT_LOG, [(run_id, "sp_rsi", NOW, NOW, 0, 1, "success")])
        )
    assert main(["compact", "--store", store.root]) == 0
    assert values(store.prices.read(), "close") == [2]
    assert values(store.audit_log.read(), "run_id") == ["a", "b", "c"]
    assert len(store.audit_log.read().inputFiles()) == 1


def test_stream_processes_all_available_files(spark, store, tmp_path):
    edits_df = table(
        spark, WATCHLIST_EDITS, [(2, "u", "add", "a"), (1, "u", "add", "b")]
    )
    edits_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/watchlist_edits.parquet"
    )
    options = [
        "--store",
        store.root,
        "--inputs",
        str(tmp_path),
        "--files-per-batch",
        "1",
    ]
    assert main(["stream", "watchlist", *options]) == 0
    assert rows(store.watchlists.read()) == [("u", ["B", "A"])]
    assert rows(store.table(RECEIVED_EDITS).read(), "micro_batch") == [(0,), (1,)]


def test_serve_applies_request_and_write_rate_limits(spark, store, tmp_path):
    store.prices.append(make_price_series(spark, A=[1]))
    add_requests = [
        {
            "method": "POST",
            "path": "/api/watchlist",
            "uid": "u",
            "body": f'{{"symbol": "{s}"}}',
        }
        for s in "ab"
    ]
    make_request_log(spark, [*add_requests, {}, {}]).write.parquet(
        f"{tmp_path}/api_requests.parquet"
    )

    def run_and_read_output(*command):
        assert (
            main(
                [
                    *command,
                    "--store",
                    store.root,
                    "--output",
                    f"{tmp_path}/{command[0]}",
                ]
            )
            == 0
        )
        return spark.read.parquet(f"{tmp_path}/{command[0]}")

    responses_df = run_and_read_output(
        "serve", "--inputs", str(tmp_path), "--limit", "3", "--write-limit", "1"
    )
    assert rows(responses_df, "request_id", "items") == [(2, 1)]
    assert rows(run_and_read_output("watchlist", "--uid", "u")) == [("u", ["A"])]
    assert rows(run_and_read_output("symbols")) == [("A", "stock")]
    assert rows(
        run_and_read_output("prices", "--symbol", "a", "--now", "2024-01-02"), "close"
    ) == [(1,)]


def test_runs_query_by_name(spark, data_dir, capsys):
    assert main(["query", "stale_symbols", "--inputs", data_dir]) == 0
    assert "days behind" in capsys.readouterr().out
