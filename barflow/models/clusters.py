"""K-means clustering of symbols by trading behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.bars import compact_prices
from barflow.operators.returns import MIN_OBSERVATIONS, with_returns
from barflow.session import materialize

FEATURES = ["typical_move", "up_share", "log_volume"]


def symbol_profiles(
    prices: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute each symbol's median absolute daily return, fraction of up days and mean log volume."""
    daily_return = F.col("daily_return")
    return (
        with_returns(compact_prices(prices))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            F.median(F.abs(daily_return)).alias("typical_move"),
            F.avg((daily_return > 0).cast("int")).alias("up_share"),
            F.avg(F.log1p(F.greatest("volume", F.lit(0.0)))).alias("log_volume"),
        )
        .filter(F.col("observations") >= min_observations)
        .select("symbol", *FEATURES)
    )


def symbol_clusters(
    prices: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each symbol's profile with its k-means ``cluster``, fitted on the standardised features."""
    profiles = materialize(symbol_profiles(prices))
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(
        profiles
    )
    scaled_df = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(assembled_df)
        .transform(assembled_df)
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
    ).fit(scaled_df)
    return model.transform(scaled_df).select("symbol", *FEATURES, "cluster")
