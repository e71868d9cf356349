"""Sliding-window rate limiting over a table of events.

An event is admitted if fewer than ``limit`` events with its key were *admitted* in the preceding
window, start inclusive. Each decision therefore depends on earlier ones, which a windowed count
cannot express. However, very few events need sequential evaluation:

1. Events are counted per key and time slot, each one window long. If a slot and the previous one hold at
   most ``limit`` events together, all of the slot's events are admitted, regardless of earlier history.
2. This splits a key's events into independent *bursts*. Only bursts of more than ``limit`` events are
   replayed, all in parallel, so a hot key is spread over as many tasks as it has bursts.
3. A long burst is sorted and numbered in parallel, and its timestamps are collected into array chunks.
   Only the scan from one admission to the next is sequential. It processes the chunks in bounded batches
   (*legs*), each seeded with the latest preceding admissions, and yields at most ``limit`` rows per window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.dates import MICROS_PER_SECOND, floor_div, time_bucket
from barflow.operators.skew import (
    broadcast_if_small,
    lookup_join,
    with_group_row_number,
)
from barflow.session import (
    BURST_ROWS,
    LEG_ROWS,
    new_temp_path,
    materialize_result,
    write_and_reread,
)

_BURST_KEY = ["key", "burst"]
_EVENT_ORDER = ["micros", "id"]


@dataclass(frozen=True)
class RateLimit:
    """A rate limit of at most ``limit`` admissions per key in any window of ``window_seconds``."""

    limit: int
    window_seconds: int = 60

    def __post_init__(self) -> None:
        if self.limit < 1 or self.window_seconds < 1:
            raise ValueError("a rate limit needs a positive limit and window")

    def admits(self, micros: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the admitted events, given one key's sorted timestamps.

        Each admission releases its quota to the first event that is more than a window later and not yet
        admitted. Each iteration therefore derives the next ``limit`` admissions from the previous ``limit``.
        """
        admitted = np.zeros(len(micros), dtype=bool)
        indices = np.arange(min(self.limit, len(micros)))
        while len(indices):
            admitted[indices] = True
            next_eligible = np.searchsorted(
                micros,
                micros[indices] + self.window_seconds * MICROS_PER_SECOND,
                "right",
            )
            offsets = np.arange(len(indices))
            indices = (
                np.maximum.accumulate(
                    np.maximum(next_eligible - offsets, indices[-1] + 1)
                )
                + offsets
            )
            indices = indices[indices < len(micros)]
        return admitted


def _find_over_limit_slots(events: DataFrame, limit: int) -> DataFrame:
    """Return the slots of all bursts with more than ``limit`` events. A burst is identified by its first slot."""
    slot_window = Window.partitionBy("key").orderBy("slot")
    slot = F.col("slot")
    count = F.col("count")
    continues_burst = (F.lag(slot).over(slot_window) == slot - 1) & (
        F.lag(count).over(slot_window) + count > limit
    )
    return (
        events.groupBy("key", slot)
        .count()
        .withColumn("opens", F.when(continues_burst, None).otherwise(slot))
        .withColumn("burst", F.max("opens").over(slot_window))
        .select(
            "key",
            slot,
            "burst",
            F.sum(count).over(Window.partitionBy(*_BURST_KEY)).alias("burst_rows"),
        )
        .filter(F.col("burst_rows") > limit)
    )


def _find_rejections_in_short_bursts(bursts: DataFrame, rate: RateLimit) -> DataFrame:
    """Return the rejected event ids for bursts that each fit in a single task."""

    def find_rejections(burst: pa.Table) -> pa.Table:
        burst = burst.sort_by([(name, "ascending") for name in _EVENT_ORDER])
        return burst.select(["id"]).filter(~rate.admits(burst["micros"].to_numpy()))

    return bursts.groupBy(*_BURST_KEY).applyInArrow(
        find_rejections, bursts.select("id").schema
    )


def _compute_admissions_from_chunks(chunks: DataFrame, rate: RateLimit) -> DataFrame:
    """Return each admission's ``position`` and timestamp, given chunks of ``times`` and their start ``position``."""

    def find_admissions(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("position")
        times = batch["times"].combine_chunks()
        micros = times.flatten().to_numpy()
        offsets = times.offsets.to_numpy()
        admitted_idx = np.flatnonzero(rate.admits(micros))
        chunk_idx = np.searchsorted(offsets, admitted_idx, "right") - 1
        admissions = {
            "position": batch["position"].to_numpy()[chunk_idx]
            + admitted_idx
            - offsets[chunk_idx],
            "micros": micros[admitted_idx],
        }
        return pa.table(
            {name: batch[name].take(chunk_idx) for name in _BURST_KEY} | admissions
        )

    schema = chunks.select(
        *_BURST_KEY, "position", F.col("times")[0].alias("micros")
    ).schema
    return chunks.groupBy(*_BURST_KEY).applyInArrow(find_admissions, schema)


def _find_rejections_in_long_bursts(bursts: DataFrame, rate: RateLimit) -> DataFrame:
    """Return the rejected event ids for bursts of any length. Legs of different bursts run in parallel."""
    spark = bursts.sparkSession
    position = F.col("position")
    temp_dir = new_temp_path(spark, "long-bursts")
    ranked = with_group_row_number(bursts, _BURST_KEY, _EVENT_ORDER)
    chunks = (
        ranked.withColumn("leg", floor_div(position - 1, LEG_ROWS.get(spark)))
        .groupBy(*_BURST_KEY, "leg", floor_div(position, BURST_ROWS.get(spark)))
        .agg(
            F.min(position).alias("position"),
            F.sort_array(F.collect_list("micros")).alias("times"),
        )
        .select(*_BURST_KEY, "position", "times", "leg")
    )
    chunks = write_and_reread(chunks, f"{temp_dir}/packs", "leg")

    recency_rank = F.row_number().over(
        Window.partitionBy(*_BURST_KEY).orderBy(position.desc())
    )
    carryover = chunks.drop("leg").limit(0)
    for leg in range(chunks.agg(F.max("leg")).first()[0] + 1):
        leg_chunks = (
            chunks.filter(F.col("leg") == leg).drop("leg").unionByName(carryover)
        )
        admitted = write_and_reread(
            _compute_admissions_from_chunks(leg_chunks, rate),
            f"{temp_dir}/admitted/leg={leg}",
        )
        last_admitted = admitted.withColumn("age", recency_rank).filter(
            F.col("age") <= rate.limit
        )
        carryover = last_admitted.select(
            *_BURST_KEY, position, F.array("micros").alias("times")
        )
    return ranked.join(
        spark.read.parquet(f"{temp_dir}/admitted"),
        [*_BURST_KEY, "position"],
        "left_anti",
    ).select("id")


def find_rejected_ids(
    events: DataFrame, rate: RateLimit, key_col: str, ts_col: str, id_col: str
) -> DataFrame:
    """Return the distinct ``id_col`` values rejected by the rate limit.

    Events are ordered by ``ts_col`` and then by id. Rows with the same id are duplicates and count once.
    Events with a null key or timestamp are not rate limited.
    """
    slotted_events = events.select(
        F.col(key_col).alias("key"),
        time_bucket(ts_col, rate.window_seconds).alias("slot"),
        F.unix_micros(ts_col).alias("micros"),
        F.col(id_col).alias("id"),
    )
    over_limit_slots = broadcast_if_small(
        _find_over_limit_slots(slotted_events, rate.limit)
    ).dropna()

    def get_burst_events(slots: DataFrame) -> DataFrame:
        return (
            lookup_join(slotted_events, slots, ["key", "slot"])
            .select(*_BURST_KEY, *_EVENT_ORDER)
            .distinct()
        )

    is_long = F.col("burst_rows") > BURST_ROWS.get(events.sparkSession)
    rejected = _find_rejections_in_short_bursts(
        get_burst_events(over_limit_slots.filter(~is_long)), rate
    )
    if not over_limit_slots.filter(is_long).isEmpty():
        long_bursts = get_burst_events(over_limit_slots.filter(is_long))
        rejected = rejected.union(
            materialize_result(
                events.sparkSession,
                lambda: _find_rejections_in_long_bursts(long_bursts, rate),
            )
        )
    return rejected.toDF(id_col)


def with_admission_flag(
    events: DataFrame, rejected: DataFrame, flag_col: str = "admitted"
) -> DataFrame:
    """Add a flag that is false for the ids in ``rejected`` and true for all other events."""
    return events.join(
        rejected.withColumn(flag_col, F.lit(False)), rejected.columns, "left"
    ).fillna({flag_col: True})


def throttle(
    events: DataFrame,
    rate: RateLimit,
    key_col: str,
    ts_col: str,
    id_col: str,
    applies: Column | None = None,
) -> DataFrame:
    """Deduplicate events and add ``admitted``. Events not matching ``applies`` are admitted and use no quota."""
    in_scope = events if applies is None else events.filter(applies)
    flagged = with_admission_flag(
        events.dropDuplicates([id_col]),
        find_rejected_ids(in_scope, rate, key_col, ts_col, id_col),
    )
    return flagged.select(*events.columns, "admitted")
