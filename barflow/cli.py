"""The command line: ``python -m barflow <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.dates import to_utc_date
from barflow.operators.admission import REQUEST_LIMIT, WRITE_LIMIT
from barflow.operators.serving import DEFAULT_DAYS
from barflow.operators.throttle import RateLimit
from barflow.plans import backfill
from barflow.plans.dashboard import Dashboard
from barflow.plans.load import Feeds, daily_load
from barflow.plans.refresh import has_succeeded, refresh, read_run_audit_log
from barflow.plans.service import serve_requests
from barflow.plans.watchlists import edit_watchlists, import_watchlists
from barflow.queries import (
    indicators,
    ingest,
    loads,
    market,
    models,
    quality,
    requests,
    serving,
    streams,
    watchlists,
)
from barflow.session import create_session_builder, staging
from barflow.sources.inputs import FORMAT_OPTIONS, read_input, stream_input
from barflow.sources.store import Store
from barflow.streaming.prices import feed_stream, ingest_stream, latest_trend_stream
from barflow.streaming.quality import quality_stream
from barflow.streaming.requests import throttle_stream, traffic_stream
from barflow.streaming.watchlists import watchlist_stream

QUERIES = {
    name: query
    for module in (
        ingest,
        loads,
        indicators,
        quality,
        serving,
        market,
        watchlists,
        requests,
        models,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

# Each stream with the inputs that it reads.
STREAMS = {
    "ingest": (ingest_stream, ["bar_records"]),
    "feed": (feed_stream, ["stock_history", "crypto_payloads"]),
    "latest_trend": (latest_trend_stream, ["bar_records"]),
    "quality": (quality_stream, ["raw_prices"]),
    "watchlist": (watchlist_stream, ["watchlist_edits"]),
    "throttle": (throttle_stream, ["api_requests"]),
    "traffic": (traffic_stream, ["api_requests"]),
}

_OPTIONS = {
    "store": {"required": True, "help": "the folder of the store"},
    "inputs": {"required": True, "help": "the folder of the landed tables"},
    "format": {
        "choices": FORMAT_OPTIONS,
        "default": "parquet",
        "help": "the format of the landed tables",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time to run as of, in ISO 8601",
    },
    "run-id": {
        "help": "the id of the run; give that of an unfinished run to finish it"
    },
    "stage-by-stage": {
        "action": "store_true",
        "help": "run and time the indicator stages one by one",
    },
    "symbol": {"help": "one symbol instead of all"},
    "uid": {"required": True, "help": "the account of the user"},
    "lists": {
        "help": "a folder with the configured symbol_lists, which are offered in place of the stored symbols"
    },
    "limit": {
        "type": int,
        "default": REQUEST_LIMIT.limit,
        "help": "the requests admitted per minute and client",
    },
    "write-limit": {
        "type": int,
        "default": WRITE_LIMIT.limit,
        "help": "the writes admitted per minute and client",
    },
    "into": {"required": True, "help": "the folder of the new store"},
    "days": {
        "type": int,
        "default": DEFAULT_DAYS,
        "help": "how many days to look back",
    },
    "every": {
        "help": "keep running with this interval, such as '1 minute' (default: stop when drained)"
    },
    "files-per-batch": {
        "type": int,
        "help": "the most files in one micro-batch (default: all that have landed)",
    },
    "output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _supported_kwargs(
    function: Callable, args: argparse.Namespace
) -> dict[str, object]:
    """The clock and the rate limits, as far as ``function`` has parameters for them."""
    given = {"rate": RateLimit(args.limit), "write_rate": RateLimit(args.write_limit)}
    given |= (
        {
            "now": args.now,
            "today": to_utc_date(args.now),
            "as_of": to_utc_date(args.now),
        }
        if args.now
        else {}
    )
    return {
        name: value
        for name, value in given.items()
        if name in inspect.signature(function).parameters
    }


def _build_dashboard(spark: SparkSession, args: argparse.Namespace) -> Dashboard:
    lists = (
        read_input(spark, args.lists, "symbol_lists", args.format)
        if args.lists
        else None
    )
    return Dashboard(
        Store(spark, args.store), to_utc_date(args.now) if args.now else None, lists
    )


def _report_run(store: Store, run_id: str) -> int:
    """Show a run's audit rows and turn its outcome into an exit status."""
    read_run_audit_log(store, run_id).orderBy("finished_at", "duration_seconds").show(
        truncate=60
    )
    return 0 if has_succeeded(store, run_id) else 1


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the tables of a store."""
    Store(spark, args.store).set_up()


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move existing prices or watchlists into a store. Prices are only imported into an empty table."""
    store = Store(spark, args.store)
    existing = read_input(spark, args.inputs, args.name, args.format)
    if args.name == "watchlists":
        import_watchlists(store, existing)
    elif store.prices.read().isEmpty():
        store.prices.append(existing)
    else:
        raise SystemExit(
            "the store already has prices; merge further ones with the correct command"
        )


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the landed feeds and refresh the store."""
    store = Store(spark, args.store)
    feeds = Feeds.from_folder(spark, args.inputs, args.format)
    return _report_run(
        store,
        daily_load(
            store, feeds, args.now, args.run_id, single_pass=not args.stage_by_stage
        ),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the stored prices and recompute the indicators."""
    store = Store(spark, args.store)
    return _report_run(
        store,
        refresh(store, args.now, args.run_id, single_pass=not args.stage_by_stage),
    )


def _correct(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge staged records and recompute the symbols that they touch."""
    store = Store(spark, args.store)
    records = read_input(spark, args.inputs, "bar_records", args.format)
    return _report_run(
        store, backfill.apply_corrections(store, records, args.now, args.run_id)
    )


def _reload(spark: SparkSession, args: argparse.Namespace) -> int:
    """Repair the series that the landed feeds have rescaled, as after a split."""
    store = Store(spark, args.store)
    feeds = [
        read_input(spark, args.inputs, name, args.format)
        for name in ("stock_history", "crypto_payloads")
    ]
    return _report_run(
        store, backfill.reload_restated(store, *feeds, args.now, args.run_id)
    )


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a store that has outgrown its buckets into a new one."""
    backfill.copy_store(Store(spark, args.store), Store(spark, args.into))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reduce the stored prices to one bar per symbol and day, and merge the audit log's small files."""
    store = Store(spark, args.store)
    with staging(spark):
        backfill.compact(store)
    store.audit_log.replace_partitions(store.audit_log.read())


def _edit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply logged adds and removes to the stored watchlists."""
    edit_watchlists(
        Store(spark, args.store),
        read_input(spark, args.inputs, "watchlist_edits", args.format),
    )


def _symbols(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the symbols that a user may pick."""
    _write_or_show(_build_dashboard(spark, args).symbols(), args)


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read recent prices, recent indicators, or a chart of both from a store."""
    _write_or_show(
        args.read(_build_dashboard(spark, args), args.symbol, args.days), args
    )


def _latest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the current indicators and trend from a store."""
    _write_or_show(_build_dashboard(spark, args).latest(args.symbol), args)


def _watchlist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a user's watchlist from a store."""
    _write_or_show(_build_dashboard(spark, args).watchlist(args.uid), args)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the reads of a request log from a store, and apply its writes."""
    log = read_input(spark, args.inputs, "api_requests", args.format)
    _write_or_show(
        serve_requests(
            _build_dashboard(spark, args),
            log,
            **_supported_kwargs(serve_requests, args),
        ),
        args,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream over the files that land in the input folders."""
    start, inputs = STREAMS[args.name]
    sources = [
        stream_input(spark, args.inputs, name, args.format, args.files_per_batch)
        for name in inputs
    ]
    start(
        Store(spark, args.store),
        *sources,
        interval=args.every,
        **_supported_kwargs(start, args),
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    query = QUERIES[args.name]
    _write_or_show(query(spark, args.inputs, **_supported_kwargs(query, args)), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barflow", description="Daily market data on Spark."
    )
    parser.set_defaults(now=None, lists=None, write_limit=WRITE_LIMIT.limit)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(name: str, run: Callable, *options: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    command("setup", _setup, "store")
    command("import", _import, "store", "inputs", "format").add_argument(
        "name", choices=["raw_prices", "watchlists"]
    )
    command(
        "load", _load, "store", "inputs", "format", "now", "run-id", "stage-by-stage"
    )
    command("refresh", _refresh, "store", "now", "run-id", "stage-by-stage")
    command("correct", _correct, "store", "inputs", "format", "now", "run-id")
    command("reload-restated", _reload, "store", "inputs", "format", "now", "run-id")
    command("compact", _compact, "store")
    command("copy", _copy, "store", "into")
    command("edit-watchlists", _edit, "store", "inputs", "format")
    command("symbols", _symbols, "store", "lists", "format", "output")
    for read in (Dashboard.prices, Dashboard.indicators, Dashboard.chart):
        command(
            read.__name__, _history, "store", "symbol", "days", "now", "output"
        ).set_defaults(read=read)
    command("latest", _latest, "store", "symbol", "output")
    command("watchlist", _watchlist, "store", "uid", "output")
    command(
        "serve",
        _serve,
        "store",
        "inputs",
        "lists",
        "format",
        "now",
        "limit",
        "write-limit",
        "output",
    )
    stream = command(
        "stream",
        _stream,
        "store",
        "inputs",
        "format",
        "now",
        "limit",
        "every",
        "files-per-batch",
    )
    stream.add_argument("name", choices=STREAMS)
    query = command("query", _query, "inputs", "now", "limit", "write-limit", "output")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; returns the exit status, which is 1 if an indicator stage failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    return (
        args.run(
            SparkSession.getActiveSession() or create_session_builder().getOrCreate(),
            args,
        )
        or 0
    )
