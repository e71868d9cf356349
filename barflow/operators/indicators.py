"""Technical indicators over stored prices.

Window frames are row-based, not date-based, and there is no warm-up period: a short history uses a partial
frame. NaN is treated as null. The indicators intentionally handle dirty input differently:

=========== ============================ ===========================================
Indicator   Duplicate rows for a day     Null close
=========== ============================ ===========================================
SMA         each counts as a frame row   in the frame, but excluded from the mean
EMA         mean of the duplicates       null from that day on
MACD        same as the EMAs             no value once the EMAs are null
RSI, bands  mean of the duplicates       skipped
=========== ============================ ===========================================

Scalability: only the SMA operates on individual stored rows, and it splits hot symbols into blocks to handle
skew. Everything else runs on daily aggregates (``days``): one row per symbol and date, with ``has_close`` and
the mean close in ``close_units``. Their size per symbol is bounded by the calendar, regardless of duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barflow.functions.dates import timestamp_lit
from barflow.functions.frames import with_trailing_means
from barflow.functions.rounding import (
    subtract_with_tolerance,
    from_units,
    nan_to_null,
    round_array,
    round_units,
    to_units,
)
from barflow.functions.smoothing import compute_ema, rebatch_by_series
from barflow.operators.skew import apply_trailing_window, repartition_by_input_size
from barflow.sources.schemas import (
    AVERAGE_COLUMNS,
    BAND_COLUMNS,
    BAR_KEY,
    DOUBLE,
    INDICATOR_COLUMNS,
    MACD_COLUMNS,
)

# Parameters of the stored indicators.
SMA_PERIODS = (20, 50, 200)
EMA_SPANS = (12, 26)
RSI_PERIOD = 14
SIGNAL_SPAN = 9
BAND_PERIOD = 20
BAND_NUM_STDDEV = 2

# Decimal places of the stored indicators. EMAs use six, like prices.
INDICATOR_DECIMALS = 4
RSI_DECIMALS = 2


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date. Assumes one row per symbol and day."""
    return Window.partitionBy("symbol").orderBy("date")


def _non_null_close_window() -> WindowSpec:
    """Like :func:`symbol_date_window`, but also partitioned by ``has_close`` so that frames skip null closes."""
    return Window.partitionBy("symbol", "has_close").orderBy("date")


def _close_in_units() -> Column:
    return to_units(nan_to_null("close"))


def _mean_close() -> Column:
    """Return a day's mean close in units, clamped to its min and max so that identical duplicates average exactly."""
    units = _close_in_units()
    return F.least(F.greatest(F.avg(units), F.min(units)), F.max(units)).alias(
        "close_units"
    )


def aggregate_daily_closes(prices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``prices`` to one row per symbol and day, with the mean close and any ``extra_aggs``."""
    days = prices.groupBy(*BAR_KEY).agg(_mean_close(), *extra_aggs)
    return days.withColumn("has_close", F.col("close_units").isNotNull())


def compute_daily_close(prices: DataFrame, drop_null: bool = False) -> DataFrame:
    """Compute the mean close per symbol and day. ``drop_null`` excludes days without a close."""
    days = aggregate_daily_closes(
        prices,
        F.count("*").alias("bars"),
        F.count(nan_to_null("close")).alias("closes"),
    )
    days = days.select(
        *BAR_KEY, from_units(F.col("close_units")).alias("close"), "bars", "closes"
    )
    return days.where(F.col("closes") > 0) if drop_null else days


def _compute_row_smas(
    prices: DataFrame,
    periods: Sequence[int],
    reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    sizes: DataFrame | None = None,
) -> DataFrame:
    period_by_column = {f"sma_{n}": n for n in periods}

    def add_smas(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_trailing_means(
            df.withColumn("_units", _close_in_units()),
            window,
            "_units",
            period_by_column,
        )

    closes = prices.withColumn("close", nan_to_null("close"))
    sma_df = apply_trailing_window(
        closes, "symbol", ["date", "close"], max(periods), add_smas, reduce_fn, sizes
    )
    return sma_df.withColumns(
        {
            name: round_units(F.col(name), INDICATOR_DECIMALS)
            for name in period_by_column
        }
    )


def sma(prices: DataFrame, periods: Sequence[int] = SMA_PERIODS) -> DataFrame:
    """Compute simple moving averages for every stored row. A day's duplicates are ordered by close, nulls first."""
    sma_df = _compute_row_smas(prices.select(*BAR_KEY, "close"), periods)
    return sma_df.select(*BAR_KEY, "close", *[f"sma_{n}" for n in periods])


def compute_daily_smas(
    prices: DataFrame, *extra_aggs: Column, sizes: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``prices`` per symbol and day, with the SMAs of each day's last row and any ``extra_aggs``."""
    last_smas = [
        F.max_by(f"sma_{n}", "position").alias(f"sma_{n}") for n in SMA_PERIODS
    ]
    days = _compute_row_smas(
        prices,
        SMA_PERIODS,
        lambda df: aggregate_daily_closes(df, *last_smas, *extra_aggs),
        sizes,
    )
    return repartition_by_input_size(days, "symbol")


def with_rsi(days: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``rsi_<period>``: gains as a percentage of gains plus losses over the period, or 100 with no losses."""
    close = F.col("close_units")
    change = F.col("_change")
    gains = F.col("_rises")
    losses = F.col("_falls")
    window = _non_null_close_window()
    frame = window.rowsBetween(1 - period, 0)
    max_rsi_units = 100 * 10.0**RSI_DECIMALS
    rsi_value = round_units(
        F.try_divide(max_rsi_units * gains, gains + losses),
        RSI_DECIMALS,
        unit_places=RSI_DECIMALS,
        operands=max_rsi_units * (1 + F.try_divide(F.abs(close), gains + losses)),
    )
    return (
        days.withColumn("_previous", F.lag(close).over(window))
        .withColumn("_change", subtract_with_tolerance(close, F.col("_previous")))
        .withColumns(
            {
                "_rises": F.sum(F.greatest(change, F.lit(0.0))).over(frame),
                "_falls": F.sum(F.greatest(-change, F.lit(0.0))).over(frame),
            }
        )
        .withColumn(
            f"rsi_{period}",
            F.when(change.isNotNull(), F.when(losses == 0, 100.0).otherwise(rsi_value)),
        )
        .drop("_previous", "_change", "_rises", "_falls")
    )


def with_bollinger_bands(
    days: DataFrame, period: int = BAND_PERIOD, num_stddev: float = BAND_NUM_STDDEV
) -> DataFrame:
    """Add ``bb_upper`` and ``bb_lower``: the rolling mean close +/- ``num_stddev`` population standard deviations."""
    frame = _non_null_close_window().rowsBetween(1 - period, 0)
    middle_band = F.col("_middle")
    half_width = num_stddev * F.col("_deviation")
    operands = F.abs(middle_band) + half_width
    return (
        days.withColumns(
            {
                "_middle": F.avg("close_units").over(frame),
                "_deviation": F.stddev_pop("close_units").over(frame),
            }
        )
        .withColumns(
            {
                "bb_upper": round_units(
                    middle_band + half_width, INDICATOR_DECIMALS, operands=operands
                ),
                "bb_lower": round_units(
                    middle_band - half_width, INDICATOR_DECIMALS, operands=operands
                ),
            }
        )
        .drop("_middle", "_deviation")
    )


def _with_recurrence(
    days: DataFrame,
    source: str,
    outputs: Sequence[str],
    step: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
) -> DataFrame:
    """Add ``outputs = step(source values, series start offsets)`` in one ordered Arrow pass over each partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, starts in rebatch_by_series(batches, "_is_first"):
            for name, values in zip(
                outputs, step(table[source].to_numpy(), starts), strict=True
            ):
                table = table.append_column(name, pa.array(values, from_pandas=True))
            yield from table.to_batches()

    # Partition by an alias of symbol, or the optimizer would move this window between earlier ones, adding two sorts.
    series_window = Window.partitionBy("_series").orderBy("date")
    sorted_df = (
        days.withColumn("_series", F.col("symbol"))
        .withColumn("_is_first", F.row_number().over(series_window) == 1)
        .sortWithinPartitions("_series", "date")
        .drop("_series")
    )
    return sorted_df.mapInArrow(
        process_partition,
        StructType([*days.schema, *[StructField(name, DOUBLE) for name in outputs]]),
    )


def _convert_units_to_prices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: from_units(F.col(name)) for name in columns})


def with_emas(days: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """Add ``ema_<span>`` columns, seeded with the first close and rounded to six decimal places at every step."""
    ema_cols = [f"ema_{span}" for span in spans]
    smoothed = _with_recurrence(
        days,
        "close_units",
        ema_cols,
        lambda closes, starts: compute_ema(closes, starts, spans),
    )
    return _convert_units_to_prices(smoothed, ema_cols)


def _compute_macd_and_signal(
    ema_diff: np.ndarray, starts: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    macd_line = round_array(ema_diff)
    return macd_line, compute_ema(macd_line, starts, [span])[0]


def _macd_columns() -> dict[str, Column]:
    """Return the rounded MACD line, signal and histogram columns.

    The histogram uses the six-decimal line and signal, so it may be 0.0001 off the difference of their rounded values.
    """
    macd_line = F.col("_line")
    signal_line = F.col("_signal")
    values = (macd_line, signal_line, macd_line - signal_line)
    return {
        name: round_units(units, INDICATOR_DECIMALS)
        for name, units in zip(MACD_COLUMNS, values, strict=True)
    }


def with_indicators(days: DataFrame) -> DataFrame:
    """Extend the output of :func:`compute_daily_smas` to all eleven indicators, without another shuffle."""

    def compute_emas_and_macd(
        closes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        fast, slow = compute_ema(closes, starts, EMA_SPANS)
        return fast, slow, *_compute_macd_and_signal(fast - slow, starts, SIGNAL_SPAN)

    ema_cols = [f"ema_{span}" for span in EMA_SPANS]
    smoothed = _with_recurrence(
        with_bollinger_bands(with_rsi(days)),
        "close_units",
        [*ema_cols, "_line", "_signal"],
        compute_emas_and_macd,
    )
    return (
        _convert_units_to_prices(smoothed, ema_cols)
        .withColumns(_macd_columns())
        .drop("_line", "_signal")
    )


def ema(prices: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """Compute exponential moving averages per symbol and day."""
    return with_emas(
        repartition_by_input_size(aggregate_daily_closes(prices), "symbol"), spans
    ).drop("close_units", "has_close")


def moving_averages(prices: DataFrame) -> DataFrame:
    """Compute the three SMAs and two EMAs per symbol and day."""
    return with_emas(compute_daily_smas(prices.select(*BAR_KEY, "close"))).select(
        *BAR_KEY, *AVERAGE_COLUMNS
    )


def rsi(prices: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute RSI from simple averages of gains and losses, for every day with both a close and a prior close."""
    return (
        with_rsi(
            repartition_by_input_size(aggregate_daily_closes(prices), "symbol"), period
        )
        .select(*BAR_KEY, f"rsi_{period}")
        .dropna()
    )


def bollinger_bands(
    prices: DataFrame, period: int = BAND_PERIOD, num_stddev: float = BAND_NUM_STDDEV
) -> DataFrame:
    """Compute the upper and lower Bollinger Bands for every day with a close."""
    days = repartition_by_input_size(
        aggregate_daily_closes(prices).where("has_close"), "symbol"
    )
    return with_bollinger_bands(days, period, num_stddev).select(
        *BAR_KEY, *BAND_COLUMNS
    )


def macd(emas: DataFrame, signal_span: int = SIGNAL_SPAN) -> DataFrame:
    """Compute the MACD line, signal and histogram for rows of ``emas`` that have both ``ema_12`` and ``ema_26``."""
    ema_diff = to_units(F.col("ema_12")) - to_units(F.col("ema_26"))
    days = repartition_by_input_size(
        emas.dropna(subset=["ema_12", "ema_26"]).select(
            *BAR_KEY, ema_diff.alias("_gap")
        ),
        "symbol",
    )
    smoothed = _with_recurrence(
        days,
        "_gap",
        ["_line", "_signal"],
        lambda diffs, starts: _compute_macd_and_signal(diffs, starts, signal_span),
    )
    return smoothed.withColumns(_macd_columns()).select(*BAR_KEY, *MACD_COLUMNS)


def days_with_values() -> Column:
    """Return an aggregate over a symbol's bars that counts days with ``averages``, ``rsi``, ``macd`` and ``bands``."""
    dates = F.collect_set("date")
    dates_with_close = F.collect_set(
        F.when(nan_to_null("close").isNotNull(), F.col("date"))
    )
    days_before_first_null = (
        F.array_position(
            F.sort_array(dates), F.array_min(F.array_except(dates, dates_with_close))
        )
        - 1
    )
    return F.struct(
        F.size(dates).alias("averages"),
        F.greatest(F.size(dates_with_close) - 1, F.lit(0)).alias("rsi"),
        F.coalesce(days_before_first_null, F.size(dates)).alias("macd"),
        F.size(dates_with_close).alias("bands"),
    ).alias("days_with_values")


def technical_indicators(
    prices: DataFrame, now: datetime, sizes: DataFrame | None = None
) -> DataFrame:
    """Compute all eleven indicators per symbol and day in one shuffle. An indicator is null on days it skips.

    Pass ``sizes``, the row ``count`` per symbol, to avoid the scan that detects hot symbols.
    """
    days = with_indicators(
        compute_daily_smas(prices.select(*BAR_KEY, "close"), sizes=sizes)
    )
    return days.select(
        *BAR_KEY, *INDICATOR_COLUMNS, timestamp_lit(now).alias("calculated_at")
    )
