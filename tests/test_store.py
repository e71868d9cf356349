"""Tests for stored tables, upserts and input readers."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from barflow.operators.merge import upsert_prices
from barflow.session import materialize, materialize_result, staging
from barflow.sources.inputs import FORMAT_OPTIONS, read_input
from barflow.sources.schemas import CRYPTO_PAYLOADS, PRICES
from barflow.sources.store import Store
from tests.helpers import (
    NAN,
    NOW,
    START,
    make_bar,
    list_parquet_files,
    day,
    rows,
    second,
    corrupt_files,
    table,
    values,
)

SMA_SOURCE_SCHEMA = "symbol string, date date, sma_20 double"
RSI_SOURCE_SCHEMA = "symbol string, date date, rsi_14 double"


def test_set_up_creates_empty_table_and_preserves_rows_on_rerun(spark, store):
    store.set_up()
    assert store.prices.read().columns == PRICES.names
    assert store.prices.read().isEmpty()

    edge_cases_df = table(
        spark,
        PRICES,
        [
            make_bar(0, NAN, " é\t", ingested_at=second(1e-6)),
            make_bar(-200_000, None),
            make_bar(1),
            make_bar(1),
        ],
    )
    store.prices.append(edge_cases_df)
    reopened_store = Store(spark, store.root)
    reopened_store.set_up()
    assert rows(reopened_store.prices.read()) == rows(edge_cases_df)


def test_read_does_not_create_store_directory(store):
    assert store.prices.read().isEmpty() and store.watchlists.read_part("u").isEmpty()
    assert not Path(store.root).exists()


def test_rejects_glob_pattern_in_store_path(spark):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, "stores/[1]")


def test_null_in_required_column_fails_entire_write(spark, store):
    with pytest.raises(Exception, match="required column asset_type is null"):
        store.prices.append(
            table(spark, PRICES, [make_bar(0), make_bar(1, asset_type=None)])
        )
    assert store.prices.read().isEmpty()


def test_upsert_overwrites_with_nulls_and_preserves_duplicates_and_ingested_at(
    spark, store
):
    store.prices.append(
        table(
            spark,
            PRICES,
            [make_bar(0, 1, ingested_at=START), make_bar(0, 2), make_bar(1, 3)],
        )
    )
    batch_df = table(
        spark,
        PRICES,
        [make_bar(0, None, ingested_at=NOW), make_bar(2, 4, ingested_at=NOW)],
    )
    for _ in range(2):
        store.prices.merge(batch_df, upsert_prices)
        assert rows(store.prices.read(), "date", "close", "ingested_at") == [
            (day(0), None, None),
            (day(0), None, START),
            (day(1), 3, None),
            (day(2), 4, NOW),
        ]


def test_merge_reads_and_rewrites_only_affected_partitions(spark, store):
    store.prices.append(
        table(spark, PRICES, [make_bar(0), make_bar(100), make_bar(110)])
    )
    old_quarter_files = list_parquet_files(f"{store.prices.path}/quarter=2024-01-01")
    corrupt_files(old_quarter_files)

    store.prices.merge(table(spark, PRICES, [make_bar(110, 11)]), upsert_prices)
    assert rows(store.prices.read_part(since=day(101)), "date", "close") == [
        (day(110), 11)
    ]
    assert old_quarter_files and old_quarter_files < list_parquet_files(
        store.prices.path
    )


def test_column_upsert_preserves_other_columns(spark, store):
    store.indicators.upsert(
        table(spark, SMA_SOURCE_SCHEMA, [("A", day(0), 1.0), ("A", day(1), 1.0)])
    )
    store.indicators.upsert(
        table(
            spark,
            RSI_SOURCE_SCHEMA,
            [("A", day(1), 50.0), ("A", day(2), 60.0), ("A", day(3), 70.0)],
        )
    )
    store.indicators.upsert(
        table(spark, RSI_SOURCE_SCHEMA, [("A", day(2), None)]), keep_if_null=["rsi_14"]
    )
    store.indicators.upsert(table(spark, RSI_SOURCE_SCHEMA, [("A", day(3), None)]))
    assert rows(store.indicators.read(), "date", "sma_20", "rsi_14") == [
        (day(0), 1, None),
        (day(1), 1, 50),
        (day(2), None, 60),
        (day(3), None, None),
    ]


def test_duplicate_source_keys_raise_and_leave_table_unchanged(spark, store):
    store.prices.append(table(spark, PRICES, [make_bar(0, 1)]))
    with pytest.raises(Exception, match="repeats a key"):
        store.prices.merge(
            table(spark, PRICES, [make_bar(0, 2), make_bar(1), make_bar(1)]),
            upsert_prices,
        )
    assert values(store.prices.read(), "close") == [1]

    store.indicators.upsert(table(spark, RSI_SOURCE_SCHEMA, [("A", day(0), 1.0)]))
    with pytest.raises(Exception, match="repeats a key"):
        store.indicators.upsert(
            table(spark, RSI_SOURCE_SCHEMA, [("A", day(0), 2.0)] * 2)
        )
    assert values(store.indicators.read(), "rsi_14") == [1]


def test_staged_data_is_removed_even_if_the_job_fails(spark):
    with staging(spark):
        outer_df = materialize(spark.range(3))
        with pytest.raises(KeyboardInterrupt), staging(spark):
            inner_files = materialize(outer_df).inputFiles()
            raise KeyboardInterrupt
        assert outer_df.count() == 3
    assert inner_files and not any(
        Path(urlparse(file).path).exists()
        for file in [*inner_files, *outer_df.inputFiles()]
    )


def test_materialized_result_is_readable_after_staging_cleanup(spark):
    staged_files = []

    def build_result():
        intermediate_df = materialize(spark.range(3))
        staged_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert materialize_result(spark, build_result).count() == 3
    assert staged_files and not any(
        Path(urlparse(file).path).exists() for file in staged_files
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_inputs_round_trip_in_every_format(spark, tmp_path, file_format):
    payloads_df = table(
        spark,
        CRYPTO_PAYLOADS,
        [(1, "007", 200, '{"prices": [[1, 2]],\n"a": "\\""}', START), (2,)],
    )
    payloads_df.write.save(
        f"{tmp_path}/crypto_payloads.{file_format}",
        file_format,
        header=True,
        escape='"',
    )
    assert rows(
        read_input(spark, str(tmp_path), "crypto_payloads", file_format)
    ) == rows(payloads_df)
