"""Queries for the technical indicators, the refresh job that writes them, and its audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import audit, indicators
from barflow.plans.refresh import (
    AVERAGES,
    BANDS,
    MACD,
    RSI,
    Run,
    Stage,
    refresh,
    run_indicators_together,
    run_stage,
)
from barflow.queries.snapshot import (
    NOW,
    RUN_ID,
    create_empty_store,
    create_store_with_prices,
)
from barflow.sources.inputs import read_input
from barflow.sources.schemas import (
    AVERAGE_COLUMNS,
    BAND_COLUMNS,
    BAR_KEY,
    MACD_COLUMNS,
    RSI_COLUMNS,
)


def _run_indicator_stages(
    spark: SparkSession, data_dir: str, *stages: Stage
) -> DataFrame:
    """Run the audited ``stages`` on the input prices in a new store and return its indicator table."""
    run = Run(
        create_empty_store(spark),
        read_input(spark, data_dir, "raw_prices"),
        RUN_ID,
        NOW,
    )
    for stage in stages:
        run_stage(run, stage)
    return run.store.indicators.read()


def daily_close(
    spark: SparkSession, data_dir: str, drop_null: bool = False
) -> DataFrame:
    """Return one close per symbol and day, averaged across its stored versions."""
    return indicators.compute_daily_close(
        read_input(spark, data_dir, "raw_prices"), drop_null
    )


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-, 50- and 200-row simple moving averages for every stored row."""
    return indicators.sma(read_input(spark, data_dir, "raw_prices"))


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages with spans 12 and 26."""
    return indicators.ema(read_input(spark, data_dir, "raw_prices"))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the moving-average stage and return its stored output."""
    return _run_indicator_stages(spark, data_dir, AVERAGES).select(
        *BAR_KEY, *AVERAGE_COLUMNS
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the RSI stage and return its stored output."""
    return _run_indicator_stages(spark, data_dir, RSI).select(*BAR_KEY, *RSI_COLUMNS)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the MACD stage after the moving-average stage it depends on and return its stored output."""
    return (
        _run_indicator_stages(spark, data_dir, AVERAGES, MACD)
        .select(*BAR_KEY, *MACD_COLUMNS)
        .dropna(subset="macd")
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bollinger Bands stage and return its stored output."""
    return _run_indicator_stages(spark, data_dir, BANDS).select(*BAR_KEY, *BAND_COLUMNS)


def technical_indicators(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute all eleven indicators in a single pass and return the stored table."""
    run = Run(
        create_empty_store(spark),
        read_input(spark, data_dir, "raw_prices"),
        RUN_ID,
        now,
    )
    run_indicators_together(run)
    return run.store.indicators.read()


def refresh_all(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run and time the quality checks and the four indicator stages sequentially, and return the audit log."""
    store = create_store_with_prices(spark, data_dir)
    refresh(store, now, single_pass=False)
    return store.audit_log.read()


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw stage results and return the audit table, including durations and a summary row per run."""
    table = create_empty_store(spark).audit_log
    audit_rows = audit.audit_log(read_input(spark, data_dir, "stage_results"))
    table.append(audit_rows, tasks=spark.sparkContext.defaultParallelism)
    return table.read()


def stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly failures, throughput and durations for each refresh stage."""
    return audit.stage_health(read_input(spark, data_dir, "stage_results"))
