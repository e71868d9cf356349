"""Skew-resistant joins, row numbering and sliding windows that stay parallel when one key holds much of the data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barflow.functions.dates import floor_div
from barflow.session import BROADCAST_BYTES, SERIES_ROWS, TASK_BYTES, materialize
from barflow.sources.folders import input_bytes, count_input_shards

# Maximum number of hot keys to list individually; above this, every key is treated as hot.
_MAX_HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may contain hot keys, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks, but not if the step before or
    after the join shares its partitioning, as an aggregation on the same keys does. Adding a hash of the
    keys to the join key gives the join its own shuffles, so it can always be split.
    """
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` and add a broadcast hint only if its size is below the configured threshold.

    Broadcasting avoids shuffling the large side of a join. A larger lookup falls back to a shuffle join.
    """
    lookup = materialize(lookup)
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return (
        F.broadcast(lookup)
        if size_bytes < BROADCAST_BYTES.get(lookup.sparkSession)
        else lookup
    )


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate a task count from the input file size, with at least one task per core; None if one task is enough."""
    spark = rows.sparkSession
    num_tasks = math.ceil(input_bytes(rows) / TASK_BYTES.get(spark))
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by non-skewed ``keys``, scaling the partition count with the input file size.

    AQE never splits the partitions of a window or an aggregation, so with the session's fixed partition count each
    task would hold a fixed fraction of the data. Raising that count does not help: AQE coalesces partitions by
    shuffle size, which is far less than windows need. Sharded input keeps its partitioning and avoids a shuffle.
    """
    if num_shards := count_input_shards(rows, keys[0]):
        return rows.repartition(num_shards, keys[0])
    num_tasks = estimate_task_count(rows)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows


def detect_hot_keys(
    rows: DataFrame, key: str, sizes: DataFrame | None = None
) -> Column | None:
    """Return a predicate matching every ``key`` with too many rows for one task, or None if there are none.

    Runs one pre-aggregated count over the key column, unless ``sizes`` already provides each key's ``count``.
    """
    sizes = rows.groupBy(key).count() if sizes is None else sizes
    hot_key_counts = sizes.filter(F.col("count") > SERIES_ROWS.get(rows.sparkSession))
    hot_hashes = (
        hot_key_counts.orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS + 1)
        .select(F.xxhash64(key))
        .collect()
    )
    if not hot_hashes:
        return None
    if len(hot_hashes) > _MAX_HOT_KEYS:
        return F.lit(True)
    return F.expr(
        f"xxhash64(`{key}`) IN ({', '.join(f'{row[0]}L' for row in hot_hashes)})"
    )


def sort_by_range(
    rows: DataFrame, order: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Sort globally like ``orderBy``, but allow rows with equal sort keys to span several partitions."""
    range_args = (
        [*order, "_origin"] if partitions is None else [partitions, *order, "_origin"]
    )
    partitioned = rows.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *range_args
    )
    return partitioned.drop("_origin").sortWithinPartitions(*order)


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``group_size``, without moving a group to one task.

    The rows are range-partitioned, sorted and counted per partition. A row's position is its row number
    within its own partition plus the group's row count in earlier partitions.
    """
    sorted_rows = materialize(
        sort_by_range(rows, [*keys, *order]).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative_rows = F.sum("_rows").over(group_window.orderBy("_range"))
    offsets = (
        sorted_rows.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            F.struct(*keys, "_range").alias("_piece"),
            (cumulative_rows - F.col("_last")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return (
        sorted_rows.withColumn("_piece", F.struct(*keys, "_range"))
        .join(broadcast_if_small(offsets), "_piece")
        .select(
            *rows.columns,
            (F.col("_serial") + F.col("_offset")).alias("position"),
            "group_size",
        )
    )


def apply_trailing_window(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    window_size: int,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    post_process: Callable[[DataFrame], DataFrame] = lambda df: df,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``position`` and the ``add_columns`` columns, which may read at most a key's last ``window_size`` rows.

    A regular key is one window partition. A hot key is split into blocks, each prefixed with copies of
    the preceding ``window_size - 1`` rows, which gives the same values in parallel. ``post_process`` runs
    on regular and hot keys separately, so that for regular keys it can reuse the window's partitioning.
    See :func:`detect_hot_keys` for ``sizes``.
    """

    def process_regular_keys(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy(*order)
        return post_process(
            add_columns(repartition_by_input_size(df, key), window).withColumn(
                "position", F.row_number().over(window)
            )
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        block_size = max(SERIES_ROWS.get(rows.sparkSession), window_size)
        primary_block = floor_div(F.col("position"), block_size)
        last_block = floor_div(F.col("position") + (window_size - 1), block_size)
        blocks = with_group_row_number(df, [key], order).withColumn(
            "_block", F.explode(F.sequence(primary_block, last_block))
        )
        windowed = add_columns(
            blocks, Window.partitionBy(key, "_block").orderBy("position")
        )
        return post_process(
            windowed.filter(F.col("_block") == primary_block).drop(
                "_block", "group_size"
            )
        )

    is_hot = detect_hot_keys(rows, key, sizes)
    if is_hot is None:
        return process_regular_keys(rows)
    return process_regular_keys(rows.filter(~is_hot)).unionByName(
        process_hot_keys(rows.filter(is_hot))
    )
