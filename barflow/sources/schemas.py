"""Explicit schemas for landed inputs and stored tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()

STOCK, CRYPTO = "stock", "crypto"

BAR_KEY = ["symbol", "date"]
OHLC = ["open", "high", "low", "close"]
OHLCV = [*OHLC, "volume"]
# Columns that are overwritten when a bar is updated.
BAR_VALUES = ["asset_type", *OHLCV]

# Indicator table columns, grouped by the stage that writes them.
AVERAGE_COLUMNS = ["sma_20", "sma_50", "sma_200", "ema_12", "ema_26"]
RSI_COLUMNS = ["rsi_14"]
MACD_COLUMNS = ["macd", "macd_signal", "macd_histogram"]
BAND_COLUMNS = ["bb_upper", "bb_lower"]
INDICATOR_COLUMNS = [*AVERAGE_COLUMNS, *RSI_COLUMNS, *MACD_COLUMNS, *BAND_COLUMNS]


def schema(required: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema in which the ``required`` columns are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


PRICES = schema(
    required=["symbol", "asset_type", "date"],
    symbol=STRING,
    asset_type=STRING,
    date=DATE,
    **dict.fromkeys(OHLCV, DOUBLE),
    ingested_at=TIMESTAMP,
)
INDICATORS = schema(
    required=BAR_KEY,
    symbol=STRING,
    date=DATE,
    **dict.fromkeys(INDICATOR_COLUMNS, DOUBLE),
    calculated_at=TIMESTAMP,
)
FINDINGS = schema(
    required=["run_id", "checked_at"],
    run_id=STRING,
    checked_at=TIMESTAMP,
    symbol=STRING,
    check_name=STRING,
    severity=STRING,
    affected_date=DATE,
    detail=STRING,
)
AUDIT_LOG = schema(
    required=["procedure_name", "started_at", "status"],
    run_id=STRING,
    procedure_name=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    duration_seconds=DOUBLE,
    rows_merged=LONG,
    status=STRING,
    error_message=STRING,
)
WATCHLISTS = schema(required=["uid"], uid=STRING, symbols=ArrayType(STRING))
FAILED_FETCHES = schema(
    required=["run_id"],
    run_id=STRING,
    asset_type=STRING,
    fetch_id=LONG,
    symbol=STRING,
    reason=STRING,
)
REJECTED_RECORDS = schema(
    required=["run_id"],
    run_id=STRING,
    record_id=LONG,
    batch_id=LONG,
    record=STRING,
    reason=STRING,
)
BATCH_REPORTS = schema(
    required=["run_id"],
    run_id=STRING,
    batch_id=LONG,
    status=STRING,
    **dict.fromkeys(["records", "invalid_records", "inserted", "updated"], LONG),
)
RESTATEMENTS = schema(
    required=["run_id"], run_id=STRING, symbol=STRING, asset_type=STRING, factor=DOUBLE
)

STOCK_HISTORY = schema(
    arrival=LONG,
    fetch_id=LONG,
    symbol=STRING,
    date=STRING,
    **dict.fromkeys(OHLCV, DOUBLE),
    fetched_at=TIMESTAMP,
)
CRYPTO_PAYLOADS = schema(
    payload_id=LONG,
    coin_id=STRING,
    http_status=INT,
    payload=STRING,
    fetched_at=TIMESTAMP,
)
BAR_RECORDS = schema(record_id=LONG, batch_id=LONG, record=STRING)
SYMBOL_LISTS = schema(list_id=LONG, asset_type=STRING, symbols_csv=STRING)
WATCHLIST_EDITS = schema(
    seq=LONG, uid=STRING, edit_type=STRING, symbol=STRING, edited_at=TIMESTAMP
)
API_REQUESTS = schema(
    request_id=LONG,
    ts=TIMESTAMP,
    method=STRING,
    path=STRING,
    days_param=STRING,
    forwarded_for=STRING,
    client_host=STRING,
    uid=STRING,
    body=STRING,
)
STAGE_RESULTS = StructType(
    [field for field in AUDIT_LOG if field.name != "duration_seconds"]
)
