"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks. For a source with share ``w``, block ``j`` (zero-based) is released at
slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with
the earliest deadline. No deadline is missed, so after any ``t`` slots a source's block count differs from ``w * t``
by less than one.

Weights are integers, so the schedule repeats with a period equal to their sum, which may be as long as the corpus.
The blocks of one period are ranked by deadline, and the rank assigned to each slot is computed bit by bit from
distributed running sums. Every block of the corpus then gets its slot through a join. Only built-in Spark functions
are used.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.frames import null_to_empty, settle, unpack_row, pack_row
from barflow.operators.skew import (
    broadcast_if_small,
    lookup_join,
    with_group_row_number,
    sort_by_range,
)
from barflow.session import Setting, materialize

# Maximum number of blocks with adjacent deadlines that are scheduled within a single task.
RANGE_BLOCKS = Setting("spark.barflow.llm.rangeBlocks", 1 << 14)
# Maximum sum and number of weights in a mapping, which is intended for hand-written ratios. A DataFrame has no limit.
MAX_PERIOD = 100_000

# Integer weights by source, as a mapping or as a DataFrame with one ``weight`` per ``source``. The weight for None is
# shared by null and unlisted sources.
Weights = Mapping[str | None, int] | DataFrame


def compute_tempered_weights(
    documents: DataFrame, exponent: float = 0.5, block_documents: int = 1
) -> DataFrame:
    """Return each ``source`` with its target block count as ``weight``, downsampling large sources and upsampling none.

    A source of at most the mean size is used in full. A source of ``k`` times the mean gets ``k ** exponent`` times
    the mean, rounded up to a whole block. Null is treated as its own source.
    """
    sizes = materialize(
        documents.groupBy(F.col("source").cast("string").alias("source")).count()
    )
    size = F.col("count")
    mean = F.lit(sizes.agg(F.avg("count")).first()[0] or 1.0)
    target = F.when(size <= mean, size).otherwise(
        F.least(size, mean * (size / mean) ** exponent)
    )
    return sizes.select("source", F.ceil(target / block_documents).alias("weight"))


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    if isinstance(weights, DataFrame):
        if not weights.filter("weight < 0").isEmpty():
            raise ValueError("weights must not be negative")
        return weights.select(
            F.col("source").cast("string"), F.col("weight").cast("bigint")
        )
    if (
        min(weights.values(), default=0) < 0
        or max(sum(weights.values()), len(weights)) > MAX_PERIOD
    ):
        raise ValueError(
            f"weights must not be negative, and need a table if their number or sum exceeds {MAX_PERIOD}"
        )
    weights_json = json.dumps(
        [{"source": source, "weight": weight} for source, weight in weights.items()]
    )
    weights_array = F.from_json(
        F.lit(weights_json), "array<struct<source string, weight bigint>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(weights_array))


def _rank_blocks(streams: DataFrame, period: int) -> DataFrame:
    """Compute ``release``, ``deadline`` and ``rank`` for each ``turn`` in one period, breaking ties by ``stream``."""
    step = RANGE_BLOCKS.get(streams.sparkSession)
    last_turn = F.col("weight") - 1
    turns = (
        streams.withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_turn, F.lit(step)))
        )
        .repartition(
            streams.sparkSession.sparkContext.defaultParallelism, "stream", "first"
        )
        .withColumn(
            "turn",
            F.explode(
                F.sequence("first", F.least(F.col("first") + (step - 1), last_turn))
            ),
        )
    )
    release = F.expr(f"turn * {period:d}BD DIV weight").alias("release")
    deadline = F.expr(f"((turn + 1) * {period:d}BD + weight - 1) DIV weight").alias(
        "deadline"
    )
    ranked = with_group_row_number(
        turns.select("stream", "turn", release, deadline), [], ["deadline", "stream"]
    )
    return ranked.select(
        "stream", "turn", "release", "deadline", (F.col("position") - 1).alias("rank")
    )


def _assign_rank_bit(events: DataFrame, bit: int, spans_pieces: bool) -> DataFrame:
    """Compute the given ``bit`` of every slot's ``rank``. Each row of ``events`` is a slot or a block release.

    Blocks and slots are grouped by their higher bits. A block never waits for one with a later rank, so the group's
    lower half takes every slot at which one of its blocks is pending, and the remaining slots go to the upper half.
    Those are the slots at which the running balance (lower-half releases minus slots) reaches a new minimum.
    """
    is_lower_half = F.getbit("rank", F.lit(bit)) == 0
    change = F.when(F.col("is_slot"), -1).otherwise(is_lower_half.cast("int"))
    through_current = (Window.unboundedPreceding, 0)
    before_current = (Window.unboundedPreceding, -1)
    piece_window = Window.partitionBy("piece", "group").orderBy("time", "is_slot")
    balance = F.sum("change").over(piece_window.rowsBetween(*through_current))
    changes = events.withColumns(
        {"group": F.shiftright("rank", bit + 1), "change": change}
    )

    if spans_pieces:
        prior_pieces = (
            Window.partitionBy("group").orderBy("piece").rowsBetween(*before_current)
        )
        prior_min = F.least(
            F.min(F.col("opening") + F.col("low")).over(prior_pieces), F.lit(0)
        )
        carryover = (
            changes.withColumn("balance", balance)
            .groupBy("piece", "group")
            .agg(F.sum("change").alias("change"), F.min("balance").alias("low"))
            .withColumn(
                "opening", F.coalesce(F.sum("change").over(prior_pieces), F.lit(0))
            )
            .select("piece", "group", (F.col("opening") - prior_min).alias("change"))
        )
        # A row with a null time sorts first in each piece and carries over the blocks pending from earlier pieces.
        changes = changes.unionByName(carryover, allowMissingColumns=True)

    is_new_min = F.col("balance") < F.least(
        F.min("balance").over(piece_window.rowsBetween(*before_current)), F.lit(0)
    )
    rank = F.col("rank") + F.when(is_new_min, 1 << bit).otherwise(0)
    updated = changes.withColumn("balance", balance).select(
        "piece", "time", "is_slot", rank.alias("rank")
    )
    return updated.filter(F.isnotnull("time")) if spans_pieces else updated


def _build_schedule(streams: DataFrame, period: int) -> DataFrame:
    """Compute the ``release``, ``deadline`` and ``slot`` of each ``turn`` of a ``stream`` in one period."""
    spark = streams.sparkSession
    blocks = _rank_blocks(streams, period)
    releases = blocks.select(
        F.col("release").alias("time"), F.lit(False).alias("is_slot"), "rank"
    )
    events = releases.union(spark.range(period).select("id", F.lit(True), F.lit(0)))
    bits = max(period - 1, 0).bit_length()
    low_bits = min(bits, RANGE_BLOCKS.get(spark).bit_length() - 1)

    # Range-partition groups that are too large for one task by time. Smaller groups need no shuffle between bits.
    if bits > low_bits:
        events = materialize(
            sort_by_range(events, ["time", "is_slot"]).withColumn(
                "piece", F.spark_partition_id()
            )
        )
    for bit in reversed(range(low_bits, bits)):
        events = materialize(_assign_rank_bit(events, bit, spans_pieces=True))
    events = events.withColumn("piece", F.shiftright("rank", low_bits)).repartition(
        "piece"
    )
    for bit in reversed(range(low_bits)):
        events = _assign_rank_bit(events, bit, spans_pieces=False)
    return blocks.join(
        events.filter("is_slot").select("rank", F.col("time").alias("slot")), "rank"
    ).drop("rank")


def schedule_sources(
    documents: DataFrame, weights: Weights, block_documents: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each document a slot in the weighted interleaving of all sources.

    Adds the source's ``target_share``, the document's ``block`` within that source, the block's ``release``,
    ``deadline`` and ``slot``, and ``in_mix``. The mix ends at the first slot whose source is exhausted; up to that
    point slots are contiguous and the target shares hold. Later blocks keep their slots but are not ``in_mix``.

    Each ``source`` is shuffled by the hash of ``doc_id`` and ``seed``, and its last block may be partial. Duplicate
    rows count separately. A listed source without documents is ignored, and documents with no weight get no slot.
    """
    spark = documents.sparkSession
    # A stream is a non-null join key for a source. The stream shared by null and unlisted sources sorts first.
    stream_weights = _build_weight_table(spark, weights).withColumn(
        "stream", null_to_empty(F.concat(F.lit("+"), "source"))
    )
    shuffle_key = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    keyed = documents.select(pack_row(), F.col("source").cast("string"), shuffle_key)
    with_stream = lookup_join(
        keyed,
        broadcast_if_small(stream_weights.select("source", "stream")),
        ["source"],
        "left",
    )
    shuffled = with_group_row_number(
        with_stream.select("row", null_to_empty("stream").alias("stream"), "draw"),
        ["stream"],
        ["draw"],
    )

    # A stream's block count is also the index of its first missing block.
    block_counts = shuffled.groupBy("stream").agg(
        F.ceil(F.count("*") / block_documents).alias("lacking")
    )
    active_streams = materialize(
        block_counts.join(
            stream_weights.filter("weight > 0").select("stream", "weight"), "stream"
        )
    )
    period = active_streams.agg(F.sum("weight")).first()[0] or 0
    schedule = settle(spark, lambda: _build_schedule(active_streams, period))

    def join_schedule(blocks: DataFrame) -> DataFrame:
        turns = blocks.withColumn("turn", F.try_mod("block", "weight"))
        return lookup_join(turns, schedule, ["stream", "turn"], "left")

    def to_absolute(column_name: str) -> Column:
        return F.expr("block DIV weight") * period + F.col(column_name)

    end_slot = (
        join_schedule(active_streams.withColumnRenamed("lacking", "block"))
        .agg(F.min(to_absolute("slot")))
        .first()[0]
        or 0
    )
    blocks = shuffled.withColumn(
        "block", F.expr(f"(position - 1) DIV {block_documents:d}")
    )
    scheduled = join_schedule(
        lookup_join(blocks, broadcast_if_small(active_streams), ["stream"], "left")
    )
    return unpack_row(
        scheduled,
        target_share=F.coalesce("weight", F.lit(0)) / max(period, 1),
        block=F.col("block"),
        release=to_absolute("release"),
        deadline=to_absolute("deadline"),
        slot=to_absolute("slot"),
        in_mix=F.coalesce(to_absolute("slot") < end_slot, F.lit(False)),
    )


def mix_sources(
    documents: DataFrame, weights: Weights, block_documents: int = 1, seed: int = 0
) -> DataFrame:
    """Return the documents that :func:`schedule_sources` includes in the mix, unchanged and ordered by slot."""
    scheduled = schedule_sources(
        documents.select("doc_id", "source", pack_row()), weights, block_documents, seed
    )
    return unpack_row(scheduled.filter("in_mix").orderBy("slot", "doc_id"))
