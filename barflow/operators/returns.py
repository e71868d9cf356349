"""Returns computed from valid bars, and the risk metrics and market statistics derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.ranks import median
from barflow.operators.bars import compact_prices
from barflow.operators.indicators import symbol_date_window, with_rsi
from barflow.operators.quality import is_anomaly
from barflow.operators.signals import rsi_zone, compute_daily_trends
from barflow.operators.skew import lookup_join, with_group_row_number
from barflow.session import materialize
from barflow.sources.schemas import BAR_KEY

# Minimum number of returns required to estimate a symbol's statistics.
MIN_OBSERVATIONS = 60


def is_valid_bar() -> Column:
    """Check whether a deduplicated bar has a non-null close and passes the price anomaly check."""
    return F.col("close").isNotNull() & ~is_anomaly()


def with_returns(daily_bars: DataFrame) -> DataFrame:
    """Add the return since the previous valid bar, however old. Drop invalid bars and each symbol's first valid bar."""
    window = symbol_date_window()
    return (
        daily_bars.filter(is_valid_bar())
        .withColumns(
            {
                "previous_date": F.lag("date").over(window),
                "previous_close": F.lag("close").over(window),
            }
        )
        .filter(F.col("previous_date").isNotNull())
        .withColumn("daily_return", F.col("close") / F.col("previous_close") - 1)
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute bar-to-bar returns for each symbol, using only the latest version of a duplicated bar."""
    returns = with_returns(compact_prices(prices))
    return returns.select(
        *BAR_KEY,
        "asset_type",
        "close",
        "previous_date",
        "previous_close",
        "daily_return",
    )


def rank_top_movers(prices: DataFrame, places: int = 10) -> DataFrame:
    """Rank the top gainers and losers per date and asset type, with their trend. Ties are broken by symbol."""
    daily_return = F.col("daily_return")
    rank_window = Window.partitionBy("date", "asset_type", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        with_returns(compute_daily_trends(prices))
        .filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "date",
            "asset_type",
            "side",
            "place",
            "symbol",
            "daily_return",
            "trend_signal",
        )
    )


def summarize_risk(returns: DataFrame) -> DataFrame:
    """Compute total return, volatility and maximum drawdown per symbol and year.

    The baseline for each year is the close preceding its first return.
    """
    ytd_window = Window.partitionBy("symbol", "calendar_year").orderBy("date")
    return (
        returns.withColumn("calendar_year", F.year("date"))
        .withColumn(
            "peak", F.max(F.greatest("close", "previous_close")).over(ytd_window)
        )
        .groupBy("symbol", "calendar_year")
        .agg(
            F.count("*").alias("observations"),
            (F.max_by("close", "date") / F.min_by("previous_close", "date") - 1).alias(
                "total_return"
            ),
            F.stddev_pop("daily_return").alias("volatility"),
            F.max(1 - F.col("close") / F.col("peak")).alias("max_drawdown"),
        )
    )


def compute_signal_forward_returns(
    prices: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Summarize forward returns by asset type, trend signal, RSI zone and horizon (measured in valid bars)."""
    signal_keys = ["asset_type", "trend_signal", "rsi_zone"]
    forward_return = F.col("gain")
    return_columns = {
        str(n): F.lead("close", n).over(symbol_date_window()) / F.col("close") - 1
        for n in horizons
    }
    # Materialize because range partitioning reads its input twice, and this input is expensive to compute.
    signal_returns = materialize(
        with_rsi(compute_daily_trends(prices))
        .filter(is_valid_bar())
        .withColumns(
            {"rsi_zone": F.coalesce(rsi_zone(), F.lit("none")), **return_columns}
        )
        .select(*signal_keys, *return_columns)
    )
    group_keys = [*signal_keys, "horizon"]
    observations = (
        signal_returns.unpivot(signal_keys, list(return_columns), "horizon", "gain")
        .withColumn("horizon", F.col("horizon").cast("int"))
        .filter(forward_return.isNotNull())
    )
    return (
        with_group_row_number(observations, group_keys, ["gain"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("observations"),
            F.avg((forward_return > 0).cast("int")).alias("up_share"),
            F.avg(forward_return).alias("mean_return"),
            median(forward_return).alias("median_return"),
        )
    )


def compute_market_beta(
    returns: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the daily median return of its asset type."""
    market_keys = ["date", "asset_type"]
    symbol_return = F.col("daily_return")
    market_return = F.col("market_return")
    ranked = with_group_row_number(
        returns.select("symbol", *market_keys, symbol_return),
        market_keys,
        ["daily_return"],
    )
    medians = ranked.groupBy(*market_keys).agg(
        median(symbol_return).alias("market_return")
    )

    covariance = F.covar_pop(symbol_return, market_return)
    beta = F.try_divide(covariance, F.var_pop(market_return))
    return (
        lookup_join(ranked, medians, market_keys)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            (F.avg(symbol_return) - beta * F.avg(market_return)).alias("alpha"),
            beta.alias("beta"),
            F.when(
                F.min(symbol_return) < F.max(symbol_return),
                F.try_divide(beta * covariance, F.var_pop(symbol_return)),
            ).alias("r_squared"),
            (F.min(market_return) < F.max(market_return)).alias("market_moved"),
        )
        .filter((F.col("observations") >= min_observations) & F.col("market_moved"))
        .drop("market_moved")
    )


def estimate_return_quantiles(
    returns: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate return percentiles per asset type and month, with a relative rank error of ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "daily_return", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        returns.groupBy("asset_type", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("observations"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percent", "approx_return"))
        .select("asset_type", "month_start", "percent", "observations", "approx_return")
    )
