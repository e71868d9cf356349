"""Append-only tables of timestamped rows, partitioned so that a few minutes can be read without a full scan.

A micro-batch writes one partition for each *time range* that it covers, named after the first and last minute. Usually
that is one range, plus a short one for each cluster of late rows. Retrying the batch overwrites the same partitions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.functions.dates import floor_div, time_bucket
from barflow.sources import folders
from barflow.sources.schemas import LONG, STRING
from barflow.sources.tables import (
    Table,
    TableSpec,
    partition_by_day,
    partition_by_value,
)
from barflow.streaming.micro_batches import MICRO_BATCH_COLUMN, add_batch_id_field

# First and last minute (inclusive), in minutes since the Unix epoch.
TimeRange = tuple[int, int]

# A time range ends at a UTC day boundary or before an empty 30-minute bucket.
_STEP_MINUTES = 30
_MINUTES_PER_DAY = 24 * 60


def make_journal_spec(name: str, data_schema: StructType, ts_col: str) -> TableSpec:
    """Build the spec of a journal table with ``data_schema`` and the event-time column ``ts_col``."""
    partitions = [
        partition_by_day(ts_col),
        partition_by_value("minutes", STRING),
        partition_by_value(MICRO_BATCH_COLUMN, LONG),
    ]
    return TableSpec(
        name,
        add_batch_id_field(data_schema).add("minutes", STRING),
        partitions,
        [ts_col],
    )


def compute_time_ranges(df: DataFrame, ts_col: str) -> list[TimeRange]:
    """Return the time ranges that cover the timestamps in ``df``, at most 24 per day."""
    minute = time_bucket(ts_col, 60)
    buckets_df = df.groupBy(floor_div(minute, _STEP_MINUTES).alias("step")).agg(
        F.min(minute), F.max(minute)
    )
    time_ranges, prev_bucket = [], None
    for bucket, first, last in sorted(buckets_df.filter(F.isnotnull("step")).collect()):
        extends_range = (
            prev_bucket == bucket - 1 and bucket * _STEP_MINUTES % _MINUTES_PER_DAY
        )
        time_ranges.append((time_ranges.pop()[0] if extends_range else first, last))
        prev_bucket = bucket
    return time_ranges


def _find_time_range(ts_col: str, time_ranges: Sequence[TimeRange]) -> Column:
    ranges_array = F.from_json(F.lit(json.dumps(time_ranges)), "array<array<bigint>>")
    minute = time_bucket(ts_col, 60)
    return F.get(
        F.filter(
            ranges_array,
            lambda time_range: minute.between(time_range[0], time_range[1]),
        ),
        0,
    )


def write_journal(
    table: Table, df: DataFrame, time_ranges: Sequence[TimeRange]
) -> None:
    """Overwrite a batch's journal partitions. Rows must carry the batch ID and fall within ``time_ranges``."""
    time_range = _find_time_range(table.spec.cluster_by[0], time_ranges)
    table.replace_partitions(df.withColumn("minutes", F.array_join(time_range, "_")))


def read_journal(table: Table, time_ranges: Sequence[TimeRange]) -> DataFrame:
    """Read the journal rows that fall within ``time_ranges``, across all batches."""
    epoch_days = {
        day
        for first, last in time_ranges
        for day in range(first // _MINUTES_PER_DAY, last // _MINUTES_PER_DAY + 1)
    }
    overlapping_paths = []
    for day in sorted(
        date(1970, 1, 1) + timedelta(days=epoch_day) for epoch_day in epoch_days
    ):
        for path in folders.glob_paths(
            table.spark, f"{table.path}/day={day}/minutes=*"
        ):
            start, end = map(int, re.split("[=_]", path)[-2:])
            if any(first <= end and start <= last for first, last in time_ranges):
                overlapping_paths.append(path)
    if not overlapping_paths:
        return table.read(paths=[])

    ts_col = table.spec.cluster_by[0]
    start_ts, end_ts = (
        F.timestamp_seconds(F.lit(60 * minute))
        for minute in (time_ranges[0][0], time_ranges[-1][1] + 1)
    )
    predicate = (
        (F.col(ts_col) >= start_ts)
        & (F.col(ts_col) < end_ts)
        & _find_time_range(ts_col, time_ranges).isNotNull()
    )
    return table.read(predicate, overlapping_paths)
