"""Point-in-time queries against the price table.

Joining every request to its symbol's bars would be a many-to-many join. Instead, bars (by ingestion
time) and requests (by request time) are unioned into one timeline per symbol, which is processed in a
single sweep. Bars visible to no request are filtered out, and those visible to all are pre-aggregated
by date. The timeline of a hot symbol is split into blocks, each seeded with the cumulative bar count
per date from the preceding blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.dates import floor_div, utc_day
from barflow.operators.requests import is_route, with_route
from barflow.operators.skew import (
    broadcast_if_small,
    detect_hot_keys,
    lookup_join,
    with_group_row_number,
)
from barflow.session import SERIES_ROWS, materialize

# Sentinel timestamp, in microseconds, for bars that are visible from the start of a timeline or block.
_MIN_TIMESTAMP = -(2**63)
_RESULT_SCHEMA = "request_id bigint, symbol string, days int, bars bigint, first_date date, last_date date"


def _sweep_block(timeline: pa.Table) -> pa.Table:
    """Compute the result of each request in a block. On timestamp ties, bars sort first and so are visible."""
    timeline = timeline.sort_by([("at", "ascending"), ("is_question", "ascending")])
    is_request = timeline["is_question"].to_numpy()
    dates, date_idx = np.unique(timeline["date"].to_numpy(), return_inverse=True)
    bar_idx = date_idx[~is_request]
    from_idx = date_idx[is_request]
    counts = timeline["copies"].to_numpy()[~is_request]
    num_visible = np.cumsum(~is_request)[is_request]

    # The bars visible to a request decompose into one aligned segment of size 2 ** level per set bit of their count.
    # With each segment sorted by date, a vectorized binary search finds the requested range for all requests at once.
    bar_counts = np.zeros(len(num_visible), np.int64)
    first_idx = np.full(len(num_visible), len(dates))
    for level in range(len(bar_idx).bit_length()):
        keys = (np.arange(len(bar_idx)) >> level) * len(dates) + bar_idx
        order = np.argsort(keys)
        keys = np.append(keys[order], np.iinfo(np.int64).max)
        prefix_sums = np.append(0, np.cumsum(counts[order]))
        active = np.flatnonzero(num_visible >> level & 1)
        segment_offset = ((num_visible[active] >> level) - 1) * len(dates)
        start, end = np.searchsorted(
            keys, [segment_offset + from_idx[active], segment_offset + len(dates)]
        )
        bar_counts[active] += prefix_sums[end] - prefix_sums[start]
        first_idx[active] = np.minimum(first_idx[active], keys[start] - segment_offset)
    last_idx = np.maximum.accumulate(np.append(0, bar_idx))[num_visible]

    results = timeline.select(["request_id", "symbol", "days"]).filter(is_request)
    results = results.append_column("bars", pa.array(bar_counts))
    for name, indices in (("first_date", first_idx), ("last_date", last_idx)):
        results = results.append_column(
            name, pa.array(dates.take(indices, mode="clip"), mask=bar_counts == 0)
        )
    return results


def _split_into_blocks(timeline: DataFrame) -> DataFrame:
    """Split long timelines into numbered blocks and carry the cumulative bar counts per date into each block."""
    block_rows = SERIES_ROWS.get(timeline.sparkSession)
    block = F.col("block")
    blocks = with_group_row_number(
        timeline, ["symbol"], ["at", "is_question"]
    ).withColumns(
        {
            "block": floor_div(F.col("position"), block_rows),
            "last_block": floor_div(F.col("group_size"), block_rows),
        }
    )
    block_window = Window.partitionBy("symbol", "date").orderBy(block)
    carryover_counts = (
        blocks.filter(~F.col("is_question") & (block < F.col("last_block")))
        .groupBy("symbol", "date", block, "last_block")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "copies": F.sum("copies").over(block_window),
                "valid_until": F.coalesce(
                    F.lead(block).over(block_window), "last_block"
                ),
            }
        )
        .select(
            "symbol",
            "date",
            "copies",
            F.explode(F.sequence(block + 1, "valid_until")).alias("block"),
        )
        .withColumns({"at": F.lit(_MIN_TIMESTAMP), "is_question": F.lit(False)})
    )
    return blocks.select(*timeline.columns, block).unionByName(
        carryover_counts, allowMissingColumns=True
    )


def get_history_as_of_requests(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the count and date range of the matching bars stored as of each valid price request."""
    requests = materialize(
        with_route(log.filter(is_route("prices")))
        .filter(F.col("days").isNotNull())
        .select("request_id", "symbol", "days", "ts")
        .distinct()
        .withColumns(
            {
                "at": F.unix_micros("ts"),
                "date": F.date_sub(utc_day("ts"), "days"),
                "copies": F.lit(0),
            }
        )
        .drop("ts")
    )
    request_bounds = requests.groupBy("symbol").agg(
        F.min("date").alias("earliest_date"),
        F.min("at").alias("first_asked"),
        F.max("at").alias("last_asked"),
    )
    ingested_at = F.unix_micros("ingested_at")
    bar_events = (
        lookup_join(prices, broadcast_if_small(request_bounds), ["symbol"])
        .withColumn(
            "at",
            F.when(ingested_at > F.col("first_asked"), ingested_at).otherwise(
                _MIN_TIMESTAMP
            ),
        )
        .filter("date >= earliest_date AND at <= last_asked")
        .groupBy("symbol", "date", "at")
        .agg(F.count("*").alias("copies"))
    )
    timeline = materialize(
        requests.unionByName(bar_events, allowMissingColumns=True).withColumn(
            "is_question", F.col("days").isNotNull()
        )
    )

    blocks = timeline.withColumn("block", F.lit(0))
    if (is_hot_key := detect_hot_keys(timeline, "symbol")) is not None:
        blocks = blocks.filter(~is_hot_key).unionByName(
            _split_into_blocks(timeline.filter(is_hot_key))
        )
    return blocks.groupBy("symbol", "block").applyInArrow(_sweep_block, _RESULT_SCHEMA)
