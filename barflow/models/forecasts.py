"""Forecast the direction and volatility of a symbol's future returns.

Features use only trailing data and are normalized by the symbol's own recent absolute returns. Models
are trained on examples whose label was known before the cutoff, and score rows on or after it.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.bars import compact_prices
from barflow.operators.indicators import symbol_date_window, with_rsi
from barflow.operators.returns import with_returns
from barflow.operators.signals import compute_daily_trends
from barflow.session import materialize
from barflow.sources.schemas import BAR_KEY, CRYPTO

# An absolute return above this multiple of the symbol's typical one is far more likely a bad price than a real move.
# The absolute returns used in features are capped at this multiple; labels are never capped.
_OUTLIER_FACTOR = 10
# Number of times the volatility regression is refitted with its largest residuals downweighted.
_NUM_REFITS = 3
# Epsilon added to absolute returns before a division or logarithm, since they are zero for a flat series.
_MIN_MOVE = 0.001


def _trailing_mean(value: Column, window_size: int) -> Column:
    return F.avg(value).over(symbol_date_window().rowsBetween(1 - window_size, 0))


def _expanding_mean(value: Column) -> Column:
    return F.avg(value).over(symbol_date_window())


def _with_moves(returns: DataFrame) -> DataFrame:
    """Add ``move``: the absolute return, capped at a multiple of the trailing geometric mean of non-zero moves."""
    abs_return = F.abs("daily_return")
    return returns.withColumn(
        "move",
        F.least(
            abs_return, _OUTLIER_FACTOR * F.exp(_trailing_mean(F.log(abs_return), 20))
        ),
    )


def _split_at_cutoff(examples: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows whose label was known before ``cutoff`` and unlabelled scoring rows on or after it."""
    examples = materialize(examples).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    return examples.filter(F.col("known_on") < cutoff), examples.filter(
        F.col("date") >= cutoff
    ).drop("label", "known_on")


def next_move_probabilities(prices: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``p_up``, the probability that the next return is positive, for each return on or after ``cutoff``.

    The model is a logistic regression.
    """
    window = symbol_date_window()
    daily_return = F.col("daily_return")

    def normalize(move: Column) -> Column:
        return F.tanh(move / (2 * F.col("usual_move")))

    features = [
        normalize(daily_return),
        normalize(F.lag(daily_return, 1).over(window)),
        normalize(F.lag(daily_return, 2).over(window)),
        normalize((F.try_divide("close", "sma_20") - 1) / 3),
        F.col("rsi_14") / 50 - 1,
        _trailing_mean((daily_return == 0).cast("double"), 5),
        _expanding_mean(F.signum(daily_return)),
    ]
    training_df, scoring_df = _split_at_cutoff(
        _with_moves(with_returns(with_rsi(compute_daily_trends(prices))))
        .withColumn("usual_move", _trailing_mean(F.col("move"), 20) + _MIN_MOVE)
        .select(
            *BAR_KEY,
            F.array(
                *[
                    F.coalesce(F.nanvl(feature, F.lit(0.0)), F.lit(0.0))
                    for feature in features
                ]
            ).alias("features"),
            (F.lead(daily_return).over(window) > 0).cast("double").alias("label"),
            F.lead("date").over(window).alias("known_on"),
        ),
        cutoff,
    )
    if training_df.isEmpty():
        return scoring_df.select(*BAR_KEY, F.lit(0.5).alias("p_up"))
    model = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=25, tol=1e-5
    ).fit(training_df)
    return model.transform(scoring_df).select(
        *BAR_KEY, vector_to_array(F.col("probability"))[1].alias("p_up")
    )


def volatility_forecast(
    prices: DataFrame, cutoff: date, horizon: int = 20
) -> DataFrame:
    """Forecast the mean absolute return over the next ``horizon`` bars, for each return on or after ``cutoff``.

    The regression is fitted in log space, relative to the symbol's long-run mean absolute return, so one model covers
    low- and high-volatility series. Iterative reweighting approximates the median, which is robust to rare bad prices.
    """
    window = symbol_date_window()
    move = F.col("move")
    level = F.col("level")

    def smoothed_log(abs_return: Column) -> Column:
        return F.log(abs_return + _MIN_MOVE)

    trailing_features = [
        smoothed_log(_trailing_mean(move, window_size)) - level
        for window_size in (5, 20, 60)
    ]
    training_df, scoring_df = _split_at_cutoff(
        _with_moves(with_returns(compact_prices(prices)))
        .withColumn("level", smoothed_log(_expanding_mean(move)))
        .select(
            *BAR_KEY,
            level,
            F.array(
                *trailing_features, (F.col("asset_type") == CRYPTO).cast("double")
            ).alias("features"),
            (
                smoothed_log(
                    F.avg(F.abs("daily_return")).over(window.rowsBetween(1, horizon))
                )
                - level
            ).alias("label"),
            F.lead("date", horizon).over(window).alias("known_on"),
        ),
        cutoff,
    )
    if training_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(regParam=0.001, solver="normal")
        model = regression.fit(training_df)
        weight = 1 / F.greatest(F.abs(F.col("label") - F.col("prediction")), F.lit(0.1))
        for _ in range(_NUM_REFITS):
            weighted_df = model.transform(training_df).select(
                "features", "label", weight.alias("weight")
            )
            model = regression.setWeightCol("weight").fit(weighted_df)
        predictions = model.transform(scoring_df)
    forecast = F.greatest(F.exp(level + F.col("prediction")) - _MIN_MOVE, F.lit(0.0))
    return predictions.select(*BAR_KEY, forecast.alias("forecast"))
