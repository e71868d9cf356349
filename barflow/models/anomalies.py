"""Per-symbol anomaly scoring for price bars, independent of the rule-based quality checks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.rounding import PRICE_PLACES
from barflow.operators.bars import compact_prices
from barflow.operators.indicators import symbol_date_window
from barflow.operators.quality import is_anomaly
from barflow.sources.schemas import BAR_KEY

ANOMALY_THRESHOLD = 10.0

_NEIGHBOURS_EACH_SIDE = 3
# The interdecile range of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Minimum log-scale spread per measure, so that small moves in a flat series are not flagged as anomalies.
_MIN_SPREAD = {"close": 0.005, "range": 0.005, "volume": 0.1}
# Maximum log10 distance from an integer power of ten for a jump to count as a decimal point shift.
_SHIFT_TOLERANCE = 0.1


def _with_neighbours(value: Column) -> Column:
    offsets = [n for n in range(-_NEIGHBOURS_EACH_SIDE, _NEIGHBOURS_EACH_SIDE + 1) if n]
    return F.struct(
        value.alias("own"),
        F.array(*[F.lag(value, n).over(symbol_date_window()) for n in offsets]).alias(
            "around"
        ),
    )


def _median_residual(col_name: str) -> Column:
    """Return a bar's value minus the median of its neighbours, which is robust to one or two bad bars."""
    neighbours = F.sort_array(F.array_compact(F.col(col_name)["around"]))
    middle_values = [
        F.get(neighbours, F.shiftright(F.size(neighbours) - step, 1)) for step in (0, 1)
    ]
    return F.col(col_name)["own"] - (middle_values[0] + middle_values[1]) / 2


def bar_anomaly_scores(
    prices: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per symbol and day with an anomaly ``score``: a robust z-score relative to the symbol.

    Three measures are computed on a log scale: close and volume relative to neighbouring bars, and the
    high-low range. Their median and spread are estimated per symbol from quantiles, which are robust
    to outliers. ``reason`` names the measure with the highest score. ``decimal_shift`` is the power of
    ten by which a suspect close appears to be shifted, and ``fails_rules`` indicates whether the
    rule-based price check flags the bar.
    """
    measures_df = (
        compact_prices(prices)
        .withColumns(
            {
                "closes": _with_neighbours(F.log("close")),
                "volumes": _with_neighbours(F.log("volume")),
            }
        )
        .withColumns(
            {
                "close_offset": _median_residual("closes"),
                "volume_offset": _median_residual("volumes"),
                "range_offset": F.log("high") - F.log("low"),
            }
        )
    )
    deciles = {
        f"{name}_deciles": F.percentile(f"{name}_offset", [0.1, 0.5, 0.9]).over(
            Window.partitionBy("symbol")
        )
        for name in _MIN_SPREAD
    }
    # For a coin priced at a few millionths, even a single tick is a large relative move.
    relative_tick_size = F.try_divide(F.lit(10.0**-PRICE_PLACES), "close")

    def score_measure(name: str) -> Column:
        p10, median, p90 = (F.col(f"{name}_deciles")[i] for i in range(3))
        spread = F.greatest(
            (p90 - p10) / _INTERDECILE_RANGE_SIGMAS,
            F.lit(_MIN_SPREAD[name]),
            relative_tick_size,
        )
        score = F.coalesce(F.abs(F.col(f"{name}_offset") - median) / spread, F.lit(0.0))
        return F.struct(score.alias("score"), F.lit(name).alias("reason"))

    is_suspect = F.col("worst.score") > threshold
    log10_offset = F.col("close_offset") / math.log(10)
    is_shifted = (
        is_suspect
        & (F.rint(log10_offset) != 0)
        & (F.abs(log10_offset - F.rint(log10_offset)) < _SHIFT_TOLERANCE)
    )
    return (
        measures_df.withColumns(deciles)
        .withColumn("worst", F.greatest(*map(score_measure, _MIN_SPREAD)))
        .select(
            *BAR_KEY,
            "close",
            "worst.score",
            is_suspect.alias("is_suspect"),
            F.when(is_suspect, F.col("worst.reason")).alias("reason"),
            F.when(is_shifted, F.rint(log10_offset).cast("int")).alias("decimal_shift"),
            is_anomaly().alias("fails_rules"),
        )
    )
