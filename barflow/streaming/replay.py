"""Replay historical data through a stream to backfill its store before it goes live."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.session import new_temp_path, staging


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches of roughly equal size, ascending by the integer ``order_col``.

    Every row is in exactly one batch. Equal values stay in the same batch, and nulls go to the first.
    """
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(F.percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    batch_index = sum(
        (F.when(order_col > bound, 1).otherwise(0) for bound in bounds or []), F.lit(0)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def replay(
    start_stream: Callable[..., StreamingQuery], *inputs: list[DataFrame]
) -> None:
    """Write the next batch of each input and run the stream to completion, repeating until no batches remain.

    ``start_stream`` receives one streaming DataFrame per input. The stream stops after every batch and
    resumes from its checkpoint, which keeps the batches in order however many files each has.
    """
    spark = inputs[0][0].sparkSession
    with staging(spark):
        landing_dirs = [new_temp_path(spark, "inbox") for _ in inputs]
        for batch_dfs in zip(*inputs, strict=True):
            stream_dfs = []
            for batch_df, landing_dir in zip(batch_dfs, landing_dirs, strict=True):
                batch_df.write.parquet(landing_dir, mode="append")
                stream_dfs.append(
                    spark.readStream.schema(batch_df.schema).parquet(landing_dir)
                )
            start_stream(*stream_dfs).awaitTermination()
