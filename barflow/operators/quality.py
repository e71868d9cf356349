"""Data-quality checks on stored prices. Checks only report findings; they never modify or reject a bar."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barflow.functions.dates import to_utc_date, timestamp_lit, is_weekday
from barflow.functions.rounding import (
    PRICE_PLACES,
    VOLUME_PLACES,
    format_decimal,
    subtract_with_tolerance,
    nan_to_null,
    round_units,
    to_units,
)
from barflow.operators.bars import get_last_dates
from barflow.operators.skew import apply_trailing_window
from barflow.sources.schemas import BAR_KEY

# Check names and severities, as persisted with each finding.
GAP = "missing_date_gap"
ANOMALY = "price_anomaly"
STALE = "stale_data"
SPIKE = "volume_spike"
SEVERITY = {GAP: "critical", ANOMALY: "critical", STALE: "critical", SPIKE: "warning"}

# Default check thresholds.
MAX_MISSING_DAYS = 3
MAX_CLOSE_TO_HIGH = 1.5
MAX_AGE_DAYS = 2
SPIKE_PERIOD = 20
SPIKE_FACTOR = 10

FINDING_COLUMNS = ["symbol", "check_name", "severity", "affected_date", "detail"]
_ANOMALY_VALUES = ["close", "high", "low"]


def _build_finding_columns(
    check_name: str, affected_date: str, template: str, *values: Column | str
) -> list[Column]:
    """Build the columns of a finding. ``detail`` is null if any of ``values`` is null."""
    format_args = [
        (F.col(value) if isinstance(value, str) else value).cast("string")
        for value in values
    ]
    return [
        F.col("symbol"),
        F.lit(check_name).alias("check_name"),
        F.lit(SEVERITY[check_name]).alias("severity"),
        F.col(affected_date).alias("affected_date"),
        F.when(
            F.concat(*format_args).isNotNull(), F.format_string(template, *format_args)
        ).alias("detail"),
    ]


def _collect_symbol_dates(prices: DataFrame, *extras: Column) -> DataFrame:
    """Collect each symbol's sorted distinct ``dates``. The array size is bounded by the date range, not row count."""
    return prices.groupBy("symbol").agg(
        F.sort_array(F.collect_set("date")).alias("dates"), *extras
    )


def _missing_weekday_ranges(dates: Column) -> Column:
    """Return the ranges of weekdays missing from ``dates`` as (first, last, days) structs, split at weekends."""

    def clip_to_week(gap: Column, monday: Column) -> Column:
        first = F.greatest(gap["first"], monday)
        last = F.least(gap["last"], F.date_add(monday, 4))
        return F.struct(
            first.alias("first"),
            last.alias("last"),
            (F.datediff(last, first) + 1).alias("days"),
        )

    def split_by_week(gap: Column) -> Column:
        mondays = F.sequence(
            F.trunc(gap["first"], "week"), gap["last"], F.expr("INTERVAL 7 DAYS")
        )
        return F.transform(mondays, lambda monday: clip_to_week(gap, monday))

    def find_gap(previous_date: Column, next_date: Column) -> Column:
        day_after = F.date_add(previous_date, 1)
        first = F.when(is_weekday(day_after), day_after).otherwise(
            F.next_day(day_after, "Monday")
        )
        return F.when(
            first < next_date,
            F.struct(first.alias("first"), F.date_sub(next_date, 1).alias("last")),
        )

    gaps = F.array_compact(
        F.zip_with(dates, F.slice(dates, 2, F.size(dates)), find_gap)
    )
    return F.flatten(F.transform(gaps, split_by_week))


def find_missing_weekdays(prices: DataFrame) -> DataFrame:
    """Return the weekdays with no row between each symbol's first and last bar. Holidays are not excluded."""
    gaps = _collect_symbol_dates(prices).select(
        "symbol", F.inline(_missing_weekday_ranges(F.col("dates")))
    )
    return gaps.select(
        "symbol", F.explode(F.sequence("first", "last")).alias("missing_date")
    )


def series_profiles(
    prices: DataFrame, *extras: Column, max_missing: int = MAX_MISSING_DAYS
) -> DataFrame:
    """Return each symbol's row ``count``, ``last_date``, ``gaps`` over ``max_missing`` weekdays, and ``extras``."""
    gaps = F.filter(
        _missing_weekday_ranges(F.col("dates")), lambda gap: gap["days"] > max_missing
    )
    symbol_dates = _collect_symbol_dates(prices, F.count("*").alias("count"), *extras)
    return symbol_dates.withColumns(
        {"last_date": F.array_max("dates"), "gaps": gaps}
    ).drop("dates")


def _build_gap_findings(profiles: DataFrame) -> DataFrame:
    template = "Missing trading dates from %s to %s (%s consecutive days)"
    gaps = profiles.select("symbol", F.inline_outer("gaps")).dropna(subset="days")
    return gaps.select(
        *_build_finding_columns(GAP, "first", template, "first", "last", "days")
    )


def find_date_gaps(prices: DataFrame, max_missing: int = MAX_MISSING_DAYS) -> DataFrame:
    """Return a finding for each gap of more than ``max_missing`` consecutive weekdays within one week."""
    return _build_gap_findings(series_profiles(prices, max_missing=max_missing))


def is_anomaly(ratio: float = MAX_CLOSE_TO_HIGH) -> Column:
    """Check whether a bar has a non-positive close, a high below its low, or a close above ``ratio`` times its high."""
    close = nan_to_null("close")
    high = nan_to_null("high")
    low = nan_to_null("low")
    return F.coalesce(
        (close <= 0) | (high < low) | (close > high * ratio), F.lit(False)
    )


def _anomaly_finding_columns() -> list[Column]:
    formatted = [
        format_decimal(nan_to_null(name), PRICE_PLACES) for name in _ANOMALY_VALUES
    ]
    return _build_finding_columns(
        ANOMALY, "date", "close=%s, high=%s, low=%s", *formatted
    )


def find_price_anomalies(
    prices: DataFrame, ratio: float = MAX_CLOSE_TO_HIGH
) -> DataFrame:
    """Return a finding for each stored row with anomalous prices, along with its close, high and low."""
    price_columns = [nan_to_null(name).alias(name) for name in _ANOMALY_VALUES]
    return prices.filter(is_anomaly(ratio)).select(
        *_anomaly_finding_columns(), *price_columns
    )


def _age_in_days(as_of: date) -> Column:
    return F.datediff(F.lit(as_of), "last_date")


def find_stale_symbols(
    newest: DataFrame, as_of: date, max_age: int = MAX_AGE_DAYS
) -> DataFrame:
    """Return a finding for each ``symbol`` whose ``last_date`` is more than ``max_age`` calendar days old."""
    stale = newest.filter(_age_in_days(as_of) > max_age)
    return stale.select(
        *_build_finding_columns(
            STALE,
            "last_date",
            "Latest row is %s days behind current_date",
            _age_in_days(as_of),
        )
    )


def stale_symbols(
    prices: DataFrame, as_of: date, max_age: int = MAX_AGE_DAYS
) -> DataFrame:
    """Return a finding for each symbol whose latest bar is more than ``max_age`` calendar days old."""
    return find_stale_symbols(get_last_dates(prices), as_of, max_age)


def _with_volume_spikes(
    prices: DataFrame,
    period: int,
    factor: float,
    *extras: Column,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``extras``, ``volume``, rolling ``mean`` and ``spike`` finding (null if not a spike)."""

    def with_rolling_totals(bars: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - period, 0)
        return bars.withColumns(
            {
                "total": F.sum("units").over(frame),
                "volumes": F.count("units").over(frame),
            }
        )

    volume = nan_to_null("volume")
    total = F.col("total")
    is_spike = (
        (F.col("volumes") == period)
        & (total > 0)
        & (subtract_with_tolerance(F.col("units") * (period / factor), total) > 0)
    )
    mean = round_units(total / period, VOLUME_PLACES, unit_places=VOLUME_PLACES)
    formatted = [
        format_decimal(F.col(name), VOLUME_PLACES) for name in ("volume", "mean")
    ]
    finding = F.struct(
        *_build_finding_columns(
            SPIKE, "date", f"volume=%s, avg_{period}d=%s", *formatted
        )
    )
    volumes = prices.select(
        *BAR_KEY,
        volume.alias("volume"),
        to_units(volume, VOLUME_PLACES).alias("units"),
        *extras,
    )
    return (
        apply_trailing_window(
            volumes,
            "symbol",
            ["date", "volume"],
            period,
            with_rolling_totals,
            sizes=sizes,
        )
        .withColumns({"is_spike": is_spike, "mean": mean})
        .withColumn("spike", F.when(F.col("is_spike"), finding))
    )


def find_volume_spikes(
    prices: DataFrame, period: int = SPIKE_PERIOD, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return a finding for each row whose volume exceeds ``factor`` times the rolling mean.

    The trailing window includes the current row and must contain ``period`` non-null volumes.
    """
    spikes = _with_volume_spikes(prices, period, factor).filter("is_spike")
    return spikes.select("spike.*", "volume", F.col("mean").alias(f"avg_{period}d"))


def union_findings(*check_results: DataFrame) -> DataFrame:
    """Union the findings of several checks, keeping only the columns common to all checks."""
    return reduce(
        DataFrame.unionByName, [df.select(*FINDING_COLUMNS) for df in check_results]
    )


def run_critical_checks(prices: DataFrame, as_of: date) -> DataFrame:
    """Run the date gap, price anomaly and staleness checks."""
    return union_findings(
        find_date_gaps(prices),
        find_price_anomalies(prices),
        stale_symbols(prices, as_of),
    )


def run_all_checks(
    prices: DataFrame, as_of: date, profiles: DataFrame | None = None
) -> DataFrame:
    """Run all four checks using one aggregation by symbol and one pass over the rows.

    Pass precomputed ``profiles`` from :func:`series_profiles` to skip the aggregation and hot key detection.
    """
    anomaly = F.when(is_anomaly(), F.struct(*_anomaly_finding_columns())).alias(
        "anomaly"
    )
    row_findings = (
        _with_volume_spikes(prices, SPIKE_PERIOD, SPIKE_FACTOR, anomaly, sizes=profiles)
        .filter("is_spike OR anomaly IS NOT NULL")
        .select(F.inline(F.array_compact(F.array("anomaly", "spike"))))
    )
    profiles = series_profiles(prices) if profiles is None else profiles
    return union_findings(
        _build_gap_findings(profiles), find_stale_symbols(profiles, as_of), row_findings
    )


def build_quality_report(
    prices: DataFrame, run_id: str, now: datetime, profiles: DataFrame | None = None
) -> DataFrame:
    """Run all four checks over the full history and tag the findings with the run ID and timestamp."""
    findings = run_all_checks(prices, to_utc_date(now), profiles)
    return findings.select(
        F.lit(run_id).alias("run_id"),
        timestamp_lit(now).alias("checked_at"),
        *FINDING_COLUMNS,
    )


def diff_findings(findings: DataFrame, run_before: str, run_after: str) -> DataFrame:
    """Compare two runs and classify each finding as ``new``, ``resolved`` or still ``open``."""
    run_id = F.col("run_id")
    before = F.col("rows_before")
    after = F.col("rows_after")
    return (
        findings.filter(run_id.isin(run_before, run_after))
        .groupBy("symbol", "check_name", "affected_date", "severity")
        .agg(
            F.count_if(run_id == run_before).alias("rows_before"),
            F.count_if(run_id == run_after).alias("rows_after"),
        )
        .withColumn(
            "state",
            F.when(before == 0, "new").when(after == 0, "resolved").otherwise("open"),
        )
    )


def build_quality_scorecard(prices: DataFrame, as_of: date) -> DataFrame:
    """Return one row per symbol with its date range, bar count and a count of each type of issue."""
    symbol_stats = _collect_symbol_dates(
        prices,
        F.count("*").alias("bars"),
        F.count_if(nan_to_null("close").isNull()).alias("null_closes"),
        F.count_if(is_anomaly()).alias("anomalies"),
    ).withColumns(
        {
            "runs": _missing_weekday_ranges(F.col("dates"))["days"],
            "last_date": F.array_max("dates"),
        }
    )
    spike_counts = (
        find_volume_spikes(prices).groupBy("symbol").agg(F.count("*").alias("spikes"))
    )
    return symbol_stats.join(spike_counts, "symbol", "left").select(
        "symbol",
        F.array_min("dates").alias("first_date"),
        "last_date",
        "bars",
        (F.col("bars") - F.size("dates")).alias("repeated_bars"),
        "null_closes",
        F.aggregate(
            "runs", F.lit(0).cast("long"), lambda total, days: total + days
        ).alias("missing_days"),
        F.size(F.filter("runs", lambda days: days > MAX_MISSING_DAYS))
        .cast("long")
        .alias("gaps"),
        "anomalies",
        F.coalesce("spikes", F.lit(0)).alias("spikes"),
        (_age_in_days(as_of) > MAX_AGE_DAYS).alias("stale"),
    )
