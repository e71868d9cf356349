"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.sources.inputs import INPUT_SCHEMAS
from barflow.sources.schemas import API_REQUESTS, PRICES

# A Monday.
FIRST_DAY = date(2024, 1, 1)
START = datetime(2024, 1, 1, tzinfo=UTC)
NOW = datetime(2024, 2, 1, 18, tzinfo=UTC)
NAN = math.nan

# Prevents AQE from coalescing small shuffle partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def second(number: float) -> datetime:
    return START + timedelta(seconds=number)


def table(
    spark: SparkSession, schema: StructType | str, records: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_bar(
    number: int, close: float | None = 10.0, symbol: str = "A", **overrides
) -> dict:
    """Build a stock bar dated ``number`` days after ``FIRST_DAY``."""
    return {
        "symbol": symbol,
        "asset_type": "stock",
        "date": day(number),
        "close": close,
        **overrides,
    }


def make_price_series(
    spark: SparkSession, **closes: Sequence[float | None]
) -> DataFrame:
    """Create a prices DataFrame with one bar per close, on consecutive days for each symbol."""
    return table(
        spark,
        PRICES,
        [
            make_bar(i, close, symbol)
            for symbol in closes
            for i, close in enumerate(closes[symbol])
        ],
    )


def make_request_log(spark: SparkSession, requests: Iterable[Mapping]) -> DataFrame:
    """Create a request log with IDs starting at 0. Requests default to ``GET /api/symbols`` from a single client."""
    defaults = {
        "ts": START,
        "method": "GET",
        "path": "/api/symbols",
        "client_host": "host",
    }
    return table(
        spark,
        API_REQUESTS,
        [
            {"request_id": i, **defaults, **request}
            for i, request in enumerate(requests)
        ],
    )


def collect_in_order(result: DataFrame | duckdb.DuckDBPyRelation) -> list[tuple]:
    """Collect the rows of a result without sorting, with timestamps in UTC."""
    columns = (
        result.toArrow() if isinstance(result, DataFrame) else pa.table(result)
    ).columns
    return list(zip(*[column.to_pylist() for column in columns]))


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, replacing NaN with a string so that it compares equal to itself."""
    normalized = [
        tuple("NaN" if value != value else value for value in record)
        for record in records
    ]
    return sorted(
        normalized,
        key=lambda record: [
            (value is not None, value == "NaN", value) for value in record
        ],
    )


def rows(result: DataFrame | duckdb.DuckDBPyRelation, *columns: str) -> list[tuple]:
    """Collect and sort the rows of a result, selecting only ``columns`` if any are given."""
    return sort_rows(collect_in_order(result.select(*columns) if columns else result))


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` columns and then by value."""
    return [record[-1] for record in rows(df, *order_by, column)]


def assert_dataframes_equal(
    actual: DataFrame, expected: duckdb.DuckDBPyRelation, tolerance: float = 0
) -> None:
    """Assert that both results are non-empty and have the same columns and rows, ignoring row order."""
    assert actual.columns == expected.columns, f"{actual.columns} != {expected.columns}"
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert (
        len(actual_rows) == len(expected_rows) > 0
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if tolerance:
            expected_row = tuple(
                (
                    pytest.approx(x, rel=tolerance, abs=tolerance)
                    if isinstance(x, float)
                    else x
                )
                for x in expected_row
            )
        assert actual_row == expected_row, (actual_row, expected_row)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def corrupt_files(files: Collection[Path]) -> None:
    """Overwrite ``files``, which must not be empty, with invalid Parquet so that any later read of them fails."""
    assert files
    for file in files:
        file.write_text("not Parquet")


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
