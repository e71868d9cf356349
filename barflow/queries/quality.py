"""Data quality queries over the stored prices."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import bars, quality
from barflow.plans.refresh import QUALITY, Run, run_stage
from barflow.queries.snapshot import NOW, RUN_ID, TODAY, create_empty_store
from barflow.sources.inputs import read_input


def missing_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekdays within each symbol's date range that have no bar."""
    return quality.find_missing_weekdays(read_input(spark, data_dir, "raw_prices"))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three consecutive missing trading days."""
    return quality.find_date_gaps(read_input(spark, data_dir, "raw_prices"))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with invalid prices."""
    return quality.find_price_anomalies(read_input(spark, data_dir, "raw_prices"))


def stale_symbols(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Find symbols whose latest bar is more than two days old."""
    return quality.stale_symbols(read_input(spark, data_dir, "raw_prices"), today)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose volume exceeds ten times the 20-row average."""
    return quality.find_volume_spikes(read_input(spark, data_dir, "raw_prices"))


def quality_report(
    spark: SparkSession, data_dir: str, now: datetime = NOW, run_id: str = RUN_ID
) -> DataFrame:
    """Run all four checks in the audited quality stage and return the findings table."""
    store = create_empty_store(spark)
    run_stage(
        Run(store, read_input(spark, data_dir, "raw_prices"), run_id, now), QUALITY
    )
    return store.findings.read()


def quality_scorecard(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarize completeness and data quality issues for each price series."""
    return quality.build_quality_scorecard(
        read_input(spark, data_dir, "raw_prices"), today
    )


def filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes across missing weekdays and null values."""
    return bars.forward_fill_closes(read_input(spark, data_dir, "raw_prices"))
