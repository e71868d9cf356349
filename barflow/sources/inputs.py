"""Readers for landed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.sources import schemas

INPUT_SCHEMAS = {
    "raw_prices": schemas.PRICES,
    "stock_history": schemas.STOCK_HISTORY,
    "crypto_payloads": schemas.CRYPTO_PAYLOADS,
    "bar_records": schemas.BAR_RECORDS,
    "symbol_lists": schemas.SYMBOL_LISTS,
    "watchlists": schemas.WATCHLISTS,
    "watchlist_edits": schemas.WATCHLIST_EDITS,
    "api_requests": schemas.API_REQUESTS,
    "stage_results": schemas.STAGE_RESULTS,
}

# Fail fast when a text file does not match its schema, rather than silently producing rows of nulls.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}


def read_input(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the file or directory ``<folder>/<name>.<file_format>`` with the input's declared schema."""
    return spark.read.load(
        f"{folder}/{name}.{file_format}",
        file_format,
        INPUT_SCHEMAS[name],
        **FORMAT_OPTIONS[file_format],
    )


def stream_input(
    spark: SparkSession,
    folder: str,
    name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land in the directory ``<folder>/<name>.<file_format>``, oldest first.

    ``files_per_batch`` sets ``maxFilesPerTrigger``, which splits a backlog into several micro-batches.
    """
    options = FORMAT_OPTIONS[file_format] | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.load(
        f"{folder}/{name}.{file_format}", file_format, INPUT_SCHEMAS[name], **options
    )
