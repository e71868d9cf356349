"""Tests for request log parsing, rate limiting and client statistics. Addresses and users are synthetic."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barflow.operators import admission, answers, point_in_time, requests, traffic
from barflow.operators.throttle import RateLimit, throttle
from barflow.queries import requests as queries
from barflow.queries import streams, watchlists
from barflow.queries.snapshot import TODAY
from barflow.queries.sql import load_statement
from barflow.session import BURST_ROWS, LEG_ROWS, SERIES_ROWS
from barflow.sources.schemas import PRICES, WATCHLISTS
from tests import brute_force
from tests.helpers import (
    NO_COALESCE_CONF,
    make_bar,
    day,
    make_request_log,
    rows,
    second,
    settings,
    table,
    values,
)

CHUNKED_CONF = {**NO_COALESCE_CONF, BURST_ROWS.key: 40, LEG_ROWS.key: 90}


def test_extracts_client_keys(spark):
    cases = [
        ("\xa0A , b", "h"),
        (" ", "h"),
        (",a", "h"),
        ("", " h"),
        (None, "h"),
        ("", ""),
        (None, None),
    ]
    log = make_request_log(
        spark,
        [{"forwarded_for": header, "client_host": host} for header, host in cases],
    )
    keys = values(requests.extract_client_keys(log), "client_key", "request_id")
    assert keys == ["A", "", "", " h", "h", "unknown", "unknown"]


def test_routes_match_on_method_and_full_path(spark):
    expected = {
        ("GET", "/api/prices/ é\n"): ("prices", " É\n"),
        ("GET", "/api/indicators/latest"): ("indicators", "LATEST"),
        ("GET", "/api/indicators/a/latest"): ("latest", "A"),
        ("DELETE", "/api/watchlist/a"): ("list_remove", "A"),
        **dict.fromkeys(
            [("get", "/health"), ("GET", "/Health"), ("GET", "/api/watchlist/a")],
            ("other", None),
        ),
        **{
            ("GET", f"/api/indicators/{suffix}"): ("other", None)
            for suffix in ("", "a/", "/latest", "a/latest\n")
        },
    }
    log = make_request_log(
        spark, [{"method": method, "path": path} for method, path in expected]
    )
    assert [row[1:3] for row in rows(requests.parse_request_routes(log))] == list(
        expected.values()
    )


def test_validates_days_param_and_request_body(spark):
    days_cases = {None: 90, "1": 1, "+1825": 1825, "0" * 30 + "7": 7}
    days_cases |= dict.fromkeys(["0", "-1", "1826", "9" * 30], "out_of_range")
    days_cases |= dict.fromkeys(["", " 5", "5\n", "5.0", "1e2", "٥"], "malformed")
    body_cases = {'{"symbol": " "}': None, '{"symbol": 1, "symbol": "a"}': None}
    body_cases |= dict.fromkeys(
        [None, "{}", '{"symbol": 17}', '{"symbol": "a"} x', '[{"symbol": "a"}]'],
        "malformed",
    )
    log = make_request_log(
        spark,
        [
            {"path": "/api/prices/A", "days_param": days_param}
            for days_param in days_cases
        ]
        + [
            {
                "method": "POST",
                "path": "/api/watchlist",
                "body": body,
                "days_param": "5",
            }
            for body in body_cases
        ],
    )
    assert [
        days or error for *_, days, error in rows(requests.parse_request_routes(log))
    ] == [
        *days_cases.values(),
        *body_cases.values(),
    ]


def test_rate_limit_window_is_inclusive_and_ignores_rejected_requests(spark):
    log = make_request_log(
        spark,
        [{"path": "/health"}]
        + [{"ts": second(n)} for n in (0, 10, 20, 60, 60.000001, 70, 71)],
    )
    decisions = values(
        admission.throttle_requests(log.union(log), RateLimit(2)),
        "admitted",
        "request_id",
    )
    assert decisions == [True, True, True, False, False, True, False, True]


def test_events_with_null_key_or_timestamp_are_not_throttled(spark):
    events = [
        (n, *event)
        for n, event in enumerate(
            [(None, second(0)), ("k", None), ("k", second(0))] * 3
        )
    ]
    decisions = throttle(
        table(spark, "n long, who string, at timestamp", events),
        RateLimit(1, 5),
        "who",
        "at",
        "n",
    )
    assert values(decisions.filter("NOT admitted"), "n") == [5, 8]


@given(st.lists(st.integers(0, 20), max_size=60), st.integers(1, 6))
def test_batched_rate_limit_matches_sequential_reference(quarter_minutes, limit):
    offsets = sorted(15 * n for n in quarter_minutes)
    expected = brute_force.admitted(
        [(second(offset), n, "client") for n, offset in enumerate(offsets)], limit
    )
    assert RateLimit(limit).admits(
        np.array(offsets, dtype=np.int64) * 10**6
    ).tolist() == list(expected.values())


@pytest.mark.parametrize("changes", [{}, CHUNKED_CONF], ids=["whole bursts", "in legs"])
def test_throttle_decisions_are_independent_of_chunking(spark, changes):
    rng = random.Random(4)
    offsets = {
        "never pauses": [rng.randrange(-300, 600) for _ in range(350)],
        "on and off": [rng.randrange(4000) for _ in range(250)],
        "all at once": [30] * 200 + [90, 91],
    }
    events = rng.sample(
        [(second(offset), client) for client in offsets for offset in offsets[client]],
        k=802,
    )
    with settings(spark, changes):
        log = make_request_log(
            spark, [{"ts": ts, "client_host": client} for ts, client in events]
        )
        decisions = rows(
            admission.throttle_requests(log.union(log.limit(99)), RateLimit(5)),
            "request_id",
            "admitted",
        )
    assert decisions == sorted(
        brute_force.admitted(
            [(ts, n, client) for n, (ts, client) in enumerate(events)], 5
        ).items()
    )


def test_peak_load_window_spans_midnight(spark):
    log = make_request_log(
        spark,
        [{"ts": second(offset)} for offset in (-59, -59, -59, -50, -1, 10, 10, 71)],
    )
    assert rows(admission.throttled_clients(log, RateLimit(4)).drop("client_key")) == [
        (day(-1), 5, 1, second(-1), second(-1), 5)
    ]
    assert rows(
        admission.throttled_clients(log, RateLimit(1)),
        "request_date",
        "rejected",
        "peak_load",
    ) == [
        (day(-1), 4, 5),
        (day(0), 1, 4),
    ]


def test_user_id_does_not_collide_with_identical_client_key(spark):
    sign_ins = [
        ("a", "u"),
        ("b", "u"),
        ("u", "v"),
        ("unknown", "u"),
        ("unknown", "v"),
        ("c", None),
    ]
    log = make_request_log(
        spark, [{"client_host": client, "uid": uid} for client, uid in sign_ins]
    )
    assert rows(traffic.find_linked_clients(log)) == [
        ("a", "a", 2, 1),
        ("b", "a", 2, 1),
        ("u", "u", 1, 1),
    ]


@pytest.mark.parametrize(
    "changes",
    [{}, {**NO_COALESCE_CONF, SERIES_ROWS.key: 9}],
    ids=["whole", "in blocks"],
)
def test_history_includes_only_bars_ingested_as_of_request_time(spark, changes):
    rng = random.Random(5)
    stored_bars = [
        (-rng.randrange(30), rng.choice([None, *map(second, range(40))]))
        for _ in range(80)
    ]
    request_params = [
        (rng.choice("aaab"), rng.randrange(1, 35), second(rng.randrange(-2, 42)))
        for _ in range(150)
    ]
    log = make_request_log(
        spark,
        [
            {"path": f"/api/prices/{s}", "days_param": str(days), "ts": ts}
            for s, days, ts in request_params
        ],
    )
    prices = table(
        spark, PRICES, [make_bar(offset, ingested_at=ts) for offset, ts in stored_bars]
    )
    expected = []
    for request_id, (symbol, days, ts) in enumerate(request_params):
        visible_dates = [
            day(n)
            for n, ingested_at in stored_bars
            if symbol == "a"
            and n >= -days
            and (ingested_at is None or ingested_at <= ts)
        ]
        expected.append(
            (
                request_id,
                symbol.upper(),
                days,
                len(visible_dates),
                min(visible_dates, default=None),
                max(visible_dates, default=None),
            )
        )
    with settings(spark, changes):
        assert rows(point_in_time.get_history_as_of_requests(log, prices)) == expected


@pytest.fixture(scope="module")
def sample(database):
    """Return the deduplicated sample requests in time order, with brute-force decisions for both rate limits."""
    log = pa.table(
        database.sql(load_statement("parsed_requests")).order("ts, request_id")
    ).to_pylist()
    log = [SimpleNamespace(**request) for request in log]
    general_decisions = brute_force.admitted(
        [(r.ts, r.request_id, r.client_key) for r in log if r.path != "/health"], 240
    )
    writes = [
        r
        for r in log
        if r.route in ("list_add", "list_remove")
        and r.uid is not None
        and general_decisions[r.request_id]
    ]
    write_decisions = brute_force.admitted(
        [(r.ts, r.request_id, r.client_key) for r in writes], 20
    )
    assert not all(general_decisions.values()) and not all(write_decisions.values())
    for request in log:
        request.admitted, request.written = general_decisions.get(
            request.request_id, True
        ), write_decisions.get(request.request_id)
    return log


@pytest.mark.parametrize("query", [queries.throttle, streams.throttle_stream])
def test_general_rate_limit_matches_reference(spark, data_dir, sample, query):
    assert rows(query(spark, data_dir)) == sorted(
        (r.request_id, r.client_key, r.ts, r.admitted) for r in sample
    )


def test_write_rate_limit_matches_reference(spark, data_dir, sample):
    expected = [
        (r.request_id, r.client_key, r.uid, r.ts, r.written)
        for r in sample
        if r.written is not None
    ]
    assert rows(queries.write_throttle(spark, data_dir)) == sorted(expected)


def test_request_outcomes_match_reference(spark, data_dir, database, sample):
    stored_symbols = {
        symbol for (symbol,) in database.table("raw_prices").select("symbol").fetchall()
    }

    def classify_outcome(r):
        checks = {
            "throttled": not r.admitted,
            "no_route": r.route == "other",
            "unauthorized": r.route.startswith("list_") and r.uid is None,
            "write_throttled": r.written is False,
            r.problem: r.problem is not None,
            "not_found": r.route == "latest" and r.symbol not in stored_symbols,
        }
        return next((name for name, applies in checks.items() if applies), "ok")

    expected = [
        (r.request_id, r.client_key, r.route, classify_outcome(r)) for r in sample
    ]
    assert rows(queries.request_outcomes(spark, data_dir)) == sorted(expected)


def test_only_admitted_writes_update_watchlists(spark, data_dir, database, sample):
    admitted_writes = [r for r in sample if r.written and r.symbol is not None]
    edits = [
        (seq, r.uid, r.route.removeprefix("list_"), r.symbol)
        for seq, r in enumerate(admitted_writes)
    ]
    expected = brute_force.apply_watchlist_edits(
        dict(database.table("watchlists").fetchall()), edits
    )
    assert rows(watchlists.watchlist_from_requests(spark, data_dir)) == expected


def test_admitted_reads_get_point_in_time_responses(spark, data_dir, database, sample):
    series = {"prices": defaultdict(list), "indicators": defaultdict(list)}
    for symbol, date, close in rows(
        database.sql(load_statement("clean_prices")), "symbol", "date", "close"
    ):
        series["prices"][symbol].append((date, close, None))
    for symbol, date, rsi in rows(
        database.sql(load_statement("technical_indicators")), "symbol", "date", "rsi_14"
    ):
        series["indicators"][symbol].append((date, None, rsi))
    universe_size = len(database.sql(load_statement("symbol_universe")))
    watchlist_by_uid = dict(database.table("watchlists").fetchall())

    expected = []
    for r in (r for r in sample if r.admitted and r.problem is None):
        watchlist = watchlist_by_uid.get(r.uid) or []
        bars = series["prices"][r.symbol]
        if r.written:
            watchlist_by_uid |= brute_force.apply_watchlist_edits(
                {r.uid: watchlist},
                [(0, r.uid, r.route.removeprefix("list_"), r.symbol)],
            )
        elif r.route == "list_read" and r.uid is not None:
            expected.append(
                (r.request_id, r.route, len(watchlist), None, None, None, watchlist)
            )
        elif r.route == "symbols":
            expected.append(
                (r.request_id, r.route, universe_size, None, None, None, None)
            )
        elif r.route == "latest" and bars:
            expected.append(
                (
                    r.request_id,
                    r.route,
                    1,
                    *bars[-1][:2],
                    series["indicators"][r.symbol][-1][2],
                    None,
                )
            )
        elif r.route in series:
            recent = [
                row
                for row in series[r.route][r.symbol]
                if row[0] >= TODAY - timedelta(days=r.days)
            ]
            expected.append(
                (
                    r.request_id,
                    r.route,
                    len(recent),
                    *(recent[-1] if recent else [None] * 3),
                    None,
                )
            )
    assert rows(queries.serve_requests(spark, data_dir)) == sorted(expected)


def test_watchlist_read_reflects_only_prior_edits(spark):
    rng = random.Random(6)
    initial_state = {"u": ["A", None, "B", "A"], "v": None}
    events = [
        (
            seq,
            rng.choice("uuvw"),
            rng.choice(["add", "remove", None]),
            rng.choice("ABCD"),
        )
        for seq in range(200)
    ]
    edits = [event for event in events if event[2]]
    expected = [
        (
            uid,
            seq,
            dict(
                brute_force.apply_watchlist_edits(
                    initial_state, [edit for edit in edits if edit[0] < seq]
                )
            ).get(uid),
        )
        for seq, uid, edit_type, _ in events
        if not edit_type
    ]
    log = table(spark, "seq long, uid string, edit_type string, symbol string", events)
    watchlists_df = table(spark, WATCHLISTS, initial_state.items())
    with settings(spark, NO_COALESCE_CONF):
        result = answers.get_watchlists_at_read(
            log.filter("edit_type IS NULL"), watchlists_df, log.dropna()
        )
    assert rows(result) == sorted(row for row in expected if row[2])


def test_throttled_clients_match_reference(spark, data_dir, sample):
    expected = []
    for client, date in {
        (r.client_key, r.request_date) for r in sample if not r.admitted
    }:
        client_requests = [
            r for r in sample if r.client_key == client and r.path != "/health"
        ]
        timestamps, daily_requests = [r.ts for r in client_requests], [
            r for r in client_requests if r.request_date == date
        ]
        rejected = [r.ts for r in daily_requests if not r.admitted]
        peak_load = max(
            bisect_right(timestamps, r.ts)
            - bisect_left(timestamps, r.ts - timedelta(minutes=1))
            for r in daily_requests
        )
        expected.append(
            (
                client,
                date,
                len(daily_requests),
                len(rejected),
                min(rejected),
                max(rejected),
                peak_load,
            )
        )
    assert rows(queries.throttled_clients(spark, data_dir)) == sorted(expected)


def test_linked_clients_match_reference(spark, data_dir, sample):
    edges = [
        (r.client_key, (r.uid,))
        for r in sample
        if r.uid is not None and r.client_key not in ("", "unknown")
    ]
    expected = []
    for component in brute_force.components(edges):
        clients = [node for node in component if isinstance(node, str)]
        expected += [
            (client, min(clients), len(clients), len(component) - len(clients))
            for client in clients
        ]
    assert rows(queries.linked_clients(spark, data_dir)) == sorted(expected)


def test_approx_distinct_client_counts_are_within_five_percent(spark, data_dir, sample):
    views = defaultdict(list)
    for r in sample:
        if r.route in ("prices", "indicators", "latest"):
            views[r.symbol, "day", r.request_date].append(r.client_key)
            views[
                r.symbol,
                "week",
                r.request_date - timedelta(days=r.request_date.weekday()),
            ].append(r.client_key)
    result = rows(queries.symbol_audience_approx(spark, data_dir))
    assert [row[:4] for row in result] == sorted(
        (*key, len(clients)) for key, clients in views.items()
    )
    assert [row[4] for row in result] == [
        pytest.approx(len(set(views[row[:3]])), rel=0.05, abs=1) for row in result
    ]


def test_heavy_hitter_clients_match_reference(spark, data_dir, sample):
    daily_totals = Counter(r.request_date for r in sample)
    request_counts = Counter((r.request_date, r.client_key) for r in sample)
    expected = [
        (date, client, n, daily_totals[date])
        for (date, client), n in request_counts.items()
        if n * 1000 > daily_totals[date]
    ]
    assert rows(queries.heavy_clients_approx(spark, data_dir)) == sorted(expected)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    request_counts = Counter({"heavy": 3000, "barely": 1001, "light": 499}) + Counter(
        map(str, range(5500))
    )
    clients = random.Random(6).sample(list(request_counts.elements()), k=10_000)
    heavy_hitters = traffic.find_heavy_hitter_clients(
        make_request_log(spark, [{"client_host": client} for client in clients]),
        one_in=10,
    )
    assert dict(rows(heavy_hitters, "client_key", "approx_requests")) == pytest.approx(
        {"heavy": 3000, "barely": 1001}, abs=500
    )
