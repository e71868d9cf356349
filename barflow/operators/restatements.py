"""Detect and apply restatements: price histories that a feed has rescaled, for example after a stock split.

A daily load overwrites only the most recent days, which would leave a discontinuity in a restated series. Series are
keyed by symbol and asset type, so a stock is never compared with a cryptocurrency that has the same symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.rounding import PRICE_PLACES, round_half_even
from barflow.operators.bars import latest_version_close
from barflow.operators.merge import dedupe_keep_last
from barflow.operators.skew import lookup_join
from barflow.sources.schemas import BAR_KEY, OHLC, OHLCV, PRICES

SERIES_KEY = ["symbol", "asset_type"]

_SERIES_DATE_KEY = [*SERIES_KEY, "date"]
# The minimum factor that counts as a restatement, and the relative tolerance within which a day matches the factor.
_MIN_RESTATEMENT_FACTOR = 1.1
_RESTATEMENT_TOLERANCE = 0.01


def deduplicate_series_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate valid feed bars, keeping the last to arrive for each series and date."""
    return dedupe_keep_last(bars, _SERIES_DATE_KEY, ["arrival", "point_no"]).select(
        *PRICES.names
    )


def restated_histories(
    feed_bars: DataFrame, prices: DataFrame, min_days: int = 5
) -> DataFrame:
    """Return the series whose closes in ``feed_bars`` are a constant ``factor`` times the stored closes.

    ``feed_bars`` is the output of :func:`deduplicate_series_bars`. The factor is the median ratio. It or its
    reciprocal must reach ``_MIN_RESTATEMENT_FACTOR``, and it must match at least ``min_days`` and a majority
    of the compared days. ``first_date`` and ``last_date`` bound the matching days.
    """
    ratio = F.col("close") / F.col("old_close")
    factor = F.col("factor")
    restated_days = F.col("restated_days")
    matching_date = F.when(
        F.abs(ratio / factor - 1) <= _RESTATEMENT_TOLERANCE, F.col("date")
    )
    return (
        feed_bars.join(
            prices.groupBy(*_SERIES_DATE_KEY).agg(
                latest_version_close().alias("old_close")
            ),
            _SERIES_DATE_KEY,
        )
        .filter("old_close > 0 AND close > 0")
        .withColumn("factor", F.median(ratio).over(Window.partitionBy(*SERIES_KEY)))
        .filter(F.greatest(factor, 1 / factor) >= _MIN_RESTATEMENT_FACTOR)
        .groupBy(*SERIES_KEY, factor)
        .agg(
            F.count("*").alias("compared_days"),
            F.count(matching_date).alias("restated_days"),
            F.min(matching_date).alias("first_date"),
            F.max(matching_date).alias("last_date"),
        )
        .filter(
            (restated_days >= min_days) & (2 * restated_days > F.col("compared_days"))
        )
    )


def apply_restatements(
    prices: DataFrame, feed_bars: DataFrame, restatements: DataFrame
) -> DataFrame:
    """Return ``prices`` with the series in ``restatements`` corrected.

    Stored rows with a matching feed bar are updated to its values, and other rows before the series' ``last_date``
    are rescaled. A feed bar is inserted if its symbol and date are not stored under any asset type. No rows are
    deleted.
    """
    restated_bars = lookup_join(
        feed_bars, restatements.select(*SERIES_KEY), SERIES_KEY
    ).select(*PRICES.names)
    new_bar = F.col("new")
    rescaled_columns = {
        name: F.when(
            F.col("date") < F.col("last_date"),
            round_half_even(F.col(name) * F.col("factor"), PRICE_PLACES),
        )
        for name in OHLC
    }
    rescaled = lookup_join(prices, restatements, SERIES_KEY, "left").withColumns(
        {name: F.coalesce(value, name) for name, value in rescaled_columns.items()}
    )
    updated = lookup_join(
        rescaled,
        restated_bars.select(*_SERIES_DATE_KEY, F.struct(*OHLCV).alias("new")),
        _SERIES_DATE_KEY,
        "left",
    )
    updated = updated.withColumns(
        {
            name: F.when(new_bar.isNull(), F.col(name)).otherwise(new_bar[name])
            for name in OHLCV
        }
    )
    inserted = restated_bars.join(
        prices.select(*BAR_KEY).distinct(), BAR_KEY, "left_anti"
    )
    return updated.select(*PRICES.names).unionByName(inserted)
