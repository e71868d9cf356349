"""Tests for parsing feeds, staged records and symbol lists. All malformed input here is synthetic."""

import json
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from barflow.functions.rounding import round_half_even
from barflow.operators import feeds, records, universe
from barflow.sources.schemas import (
    BAR_RECORDS,
    CRYPTO_PAYLOADS,
    PRICES,
    STOCK_HISTORY,
    SYMBOL_LISTS,
)
from tests.helpers import (
    NAN,
    NOW,
    make_bar,
    day,
    collect_in_order,
    rows,
    second,
    table,
    values,
)

NEW_YEAR, DAY = 1_704_067_200_000, 86_400_000


def create_payloads_df(spark, *bodies):
    texts = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    return table(
        spark,
        CRYPTO_PAYLOADS,
        [(fetch_id, " coin", 200, text) for fetch_id, text in enumerate(texts)],
    )


def test_stock_bars_keep_exchange_local_date_and_round_half_even(spark):
    row = (
        1,
        7,
        "\xa0\tstraße ",
        "2024-01-02 00:00:00+09:00",
        0.0078125,
        0.0234375,
        NAN,
        None,
        0.125,
    )
    assert rows(feeds.extract_stock_bars(table(spark, STOCK_HISTORY, [row]), NOW)) == [
        (
            1,
            7,
            "STRASSE",
            "stock",
            date(2024, 1, 2),
            0.007812,
            0.023438,
            None,
            None,
            0.125,
            NOW,
        )
    ]


def test_round_half_even_fast_path_matches_bround(spark):
    base_value = F.col("id") * 997 - 5_000_000
    decimals_df = spark.range(10_000).select(
        F.explode(F.array(*[base_value / 10.0**n for n in (-300, -9, 0, 7, 8, 12)]))
    )
    assert decimals_df.filter(
        round_half_even(F.col("col"), 6) != F.bround("col", 6)
    ).isEmpty()


def test_one_invalid_row_fails_entire_stock_fetch(spark):
    invalid_rows = [
        ("B", "2024-02-30"),
        ("B", "2024-1-2"),
        ("B", "02/01/2024"),
        ("B", None),
        (" ", "2024-01-02"),
        (None, ""),
    ]
    history = [(n, n, *row) for n, row in enumerate(invalid_rows)] + [
        (100 + n, n, "b", "2024-01-03") for n in range(7)
    ]
    valid_df, failed_df = feeds.parse_and_split_feeds(
        table(spark, STOCK_HISTORY, history), create_payloads_df(spark), NOW
    )
    assert rows(failed_df, "fetch_id", "symbol") == [(n, "B") for n in range(6)]
    assert values(valid_df, "arrival") == [106]


def test_crypto_bars_use_last_volume_with_exact_timestamp_match(spark):
    payload = {
        "prices": [
            [NEW_YEAR, 42000.1234567],
            [NEW_YEAR + DAY, 43000],
            [NEW_YEAR + 2 * DAY - 1, 1e-6],
            [-1, 2],
        ],
        "total_volumes": [
            [NEW_YEAR, None],
            [float(NEW_YEAR), 1000.456],
            [NEW_YEAR + DAY + 1, None],
            [None, 5],
        ],
    }
    assert rows(
        feeds.extract_crypto_bars(create_payloads_df(spark, payload), NOW),
        "point_no",
        "symbol",
        "date",
        "low",
        "volume",
    ) == [
        (0, "COIN", day(0), 42000.123457, 1000.46),
        (1, "COIN", day(1), 43000, 0),
        (2, "COIN", day(1), 0.000001, 0),
        (3, "COIN", date(1969, 12, 31), 2, 0),
    ]


def test_rejects_malformed_crypto_payloads(spark):
    valid = [
        "{}",
        ' {"prices": [], "other": 1}\n',
        '{"prices": [[1, 2]]}',
        '{"Prices": 5}',
    ]
    unparseable = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "<html>",
        '{"prices": [[1, 2]',
        "{} x",
        "{}]",
        "{},{}",
        "{'a': 1}",
    ]
    schema_mismatches = [
        {"prices": value}
        for value in (None, 5, "[[1, 2]]", {}, [1, 2], [[1]], [[1, 2, 3]], [None])
    ]
    invalid_points = [
        {"prices": [[0, 1], point]}
        for point in ([1, None], [1, "2"], [1, True], ["1", 2], [1e30, 2])
    ]
    invalid_volumes = [
        {"prices": [[1, 2]], "total_volumes": value}
        for value in ([[1, 3], [1, None]], [[1, "3"]], [[9]])
    ]
    bodies = [
        *valid,
        *unparseable,
        *schema_mismatches,
        *invalid_points,
        *invalid_volumes,
    ]
    valid_df, failed_df = feeds.parse_and_split_feeds(
        table(spark, STOCK_HISTORY, []), create_payloads_df(spark, *bodies), NOW
    )
    assert values(failed_df, "fetch_id") == list(range(len(valid), len(bodies)))
    assert all(values(failed_df, "reason"))
    assert values(valid_df, "fetch_id") == [2]


def test_crypto_fetch_requires_symbol_and_non_error_http_status(spark):
    responses = [
        (0, "a", 399, "{}"),
        (1, "a", 400, "{}"),
        (2, "a", None, "{}"),
        (3, "\t", 200, "{}"),
    ]
    _, failed_df = feeds.parse_and_split_feeds(
        table(spark, STOCK_HISTORY, []), table(spark, CRYPTO_PAYLOADS, responses), NOW
    )
    assert rows(failed_df, "fetch_id", "symbol") == [(1, "A"), (2, "A"), (3, None)]


def test_deduplication_keeps_last_listed_point_and_prefers_crypto_over_stock(spark):
    history = [
        (9, 1, "coin", "2024-01-01", 1.0),
        (2, 2, "x", "2024-01-01", None),
        (1, 2, "X", "2024-01-01", 5.0),
    ]
    payload = {"prices": [[NEW_YEAR + 9, 2], [NEW_YEAR, 3]]}
    bars_df, _ = feeds.parse_and_split_feeds(
        table(spark, STOCK_HISTORY, history), create_payloads_df(spark, payload), NOW
    )
    assert rows(
        feeds.deduplicate_bars_by_arrival(bars_df),
        "symbol",
        "asset_type",
        "open",
        "copies",
    ) == [
        ("COIN", "crypto", 3, 3),
        ("X", "stock", None, 2),
    ]


def make_json_record(**overrides) -> str:
    return json.dumps(
        {"symbol": " a", "asset_type": "bond", "date": "2024-01-01", **overrides}
    )


def test_validation_preserves_values_of_valid_records(spark):
    texts = [
        make_json_record(
            close=-1.23456789,
            volume=7,
            open=None,
            ingested_at="2024-01-01T05:30:00.000001+05:30",
        ),
        make_json_record(ingested_at="2024-01-01T00:00Z"),
        make_json_record(ingested_at=None),
    ]
    staged_df = table(
        spark, BAR_RECORDS, [(n, 1, text) for n, text in enumerate(texts)] * 2
    )
    assert rows(
        records.validate_records(staged_df),
        "record_id",
        "symbol",
        "close",
        "volume",
        "ingested_at",
        "reason",
    ) == [
        (0, " a", -1.23456789, 7, datetime(2024, 1, 1, 0, 0, 0, 1, UTC), None),
        (1, " a", None, None, datetime(2024, 1, 1, tzinfo=UTC), None),
        (2, " a", None, None, None, None),
    ]


def test_timestamps_accept_iso8601_basic_format_and_decimal_comma(spark):
    texts = [
        "20240101T000005Z",
        "2024-01-01T01:00:00,5+01:00",
        "20231231T2301-01",
        "20240101T01Z",
    ]
    texts += [
        "20240101T000000.25Z",
        "20240101T00:00Z",
        "20240101T000Z",
        "20240101T000000",
    ]
    staged_df = table(
        spark,
        BAR_RECORDS,
        [(n, 1, make_json_record(ingested_at=text)) for n, text in enumerate(texts)],
    )
    parsed = values(records.validate_records(staged_df), "ingested_at", "record_id")
    assert parsed == [*map(second, [5, 0.5, 60, 3600, 0.25]), None, None, None]


def test_invalid_records_have_rejection_reason_and_null_values(spark):
    texts = [
        None,
        "",
        "null",
        "[]",
        "{}",
        make_json_record()[:-1],
        make_json_record() + "}",
        f"[{make_json_record()}]",
        make_json_record().replace('"', "'"),
    ]
    texts += [
        make_json_record(symbol=None),
        make_json_record(symbol=5),
        make_json_record(asset_type=["stock"]),
        make_json_record(extra=None),
        make_json_record(Close=1),
    ]
    texts += [
        make_json_record(date=text)
        for text in (
            "2023-02-29",
            "2024-1-1",
            "2024-01-01T00:00:00",
            "2024-01-01\n",
            20240101,
        )
    ]
    texts += [
        make_json_record(close=value) for value in ("1.5", "NaN", NAN, True, [1], {})
    ]
    texts += [
        make_json_record(ingested_at=text)
        for text in ("2024-01-01T00:00:00", "2024-01-01T25:00:00Z", "today", "", 0)
    ]
    validated_df = records.validate_records(
        table(spark, BAR_RECORDS, [(n, 1, text) for n, text in enumerate(texts)])
    )
    assert rows(validated_df, "valid", *PRICES.names) == [
        (False, *[None] * len(PRICES))
    ] * len(texts)
    assert all(values(validated_df, "reason"))


def test_symbol_universe_is_normalized_and_lists_stocks_first(spark):
    symbol_lists = [
        (1, "crypto", "b,\xa0a\n,,"),
        (2, "stock", "z, Z ,b"),
        (3, "stock", None),
        (4, "Stock", "q"),
    ]
    assert collect_in_order(
        universe.symbol_universe(table(spark, SYMBOL_LISTS, symbol_lists))
    ) == [
        ("B", "stock"),
        ("Z", "stock"),
        ("A", "crypto"),
        ("B", "crypto"),
    ]


def test_lookback_extends_to_latest_stored_bar(spark):
    universe_df = universe.symbol_universe(
        table(spark, SYMBOL_LISTS, [(1, "stock", "ahead,behind,current,new")])
    )
    latest_day_by_symbol = {"AHEAD": 11, "BEHIND": 7, "CURRENT": 10, "new": 0}
    prices_df = table(
        spark,
        PRICES,
        [
            make_bar(day_offset, None, symbol)
            for symbol, day_offset in latest_day_by_symbol.items()
        ],
    )
    assert rows(
        universe.compute_ingest_lookback(universe_df, prices_df, day(10)),
        "symbol",
        "lookback_days",
        "needs_load",
    ) == [
        ("AHEAD", -1, False),
        ("BEHIND", 3, True),
        ("CURRENT", 0, False),
        ("NEW", 365, True),
    ]
