"""Tests that source mixing keeps every source within one block of its target share at every slot."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from barflow.llm import mixing, queries
from tests.helpers import (
    NO_COALESCE_CONF,
    collect_in_order,
    get_physical_plan,
    rows,
    settings,
    table,
)
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    conflicting_columns_preserved,
    uses_python_udf,
    add_conflicting_columns,
)


def create_documents_by_source(spark, sizes):
    sources = Counter(sizes).elements()
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "source": source} for doc_id, source in enumerate(sources)],
    )


def compute_reference_schedule(
    weights: dict[str, int], block_counts: dict[str, int]
) -> list[str]:
    """Return the earliest-deadline-first source order, stopping when the next source has no blocks left."""
    shares = {name: Fraction(weights[name], sum(weights.values())) for name in weights}
    used_blocks = Counter()
    order = []
    while True:
        released = [
            name
            for name in shares
            if math.floor(used_blocks[name] / shares[name]) <= len(order)
        ]
        next_source = min(
            released,
            key=lambda name: (math.ceil((used_blocks[name] + 1) / shares[name]), name),
        )
        if used_blocks[next_source] == block_counts[next_source]:
            return order
        used_blocks[next_source] += 1
        order.append(next_source)


def assert_fair_schedule(scheduled_df) -> list[str]:
    """Assert that a schedule meets its release times, deadlines and target shares, and return each slot's source."""
    slots = rows(
        scheduled_df.filter("in_mix")
        .select("slot", "source", "target_share", "release", "deadline")
        .distinct()
    )
    assert [slot for slot, *_ in slots] == list(range(len(slots)))
    shares = {source: share for _, source, share, *_ in slots}
    used_blocks = Counter()
    for slot, source, _, release, deadline in slots:
        used_blocks[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(used_blocks[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )
    return [source for _, source, *_ in slots]


@pytest.mark.parametrize("block_documents", [1, 4])
def test_high_weight_source_respects_release_times(spark, block_documents):
    weights = {"heavy": 11, **dict.fromkeys("abcdef", 1), "g": 3}
    sizes = {"heavy": 900, **dict.fromkeys("abcdef", 41), "g": 110}
    with settings(spark, NO_COALESCE_CONF):
        scheduled_df = mixing.schedule_sources(
            create_documents_by_source(spark, sizes), weights, block_documents
        )
    block_counts = {
        name: math.ceil(size / block_documents) for name, size in sizes.items()
    }
    assert assert_fair_schedule(scheduled_df) == compute_reference_schedule(
        weights, block_counts
    )
    assert scheduled_df.count() == sum(sizes.values()) and not uses_python_udf(
        scheduled_df
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_randomly_weighted_sources_follow_earliest_deadline_first(spark, seed):
    rng = random.Random(seed)
    weights = {f"source {n}": rng.choice([1, 1, 2, 3, 7, 40]) for n in range(25)}
    sizes = {
        name: 2 * weight + rng.randrange(weight + 1) for name, weight in weights.items()
    }
    assert assert_fair_schedule(
        mixing.schedule_sources(create_documents_by_source(spark, sizes), weights)
    ) == compute_reference_schedule(weights, sizes)


def test_period_split_across_tasks_follows_earliest_deadline_first(spark, as_if_huge):
    rng = random.Random(3)
    weights = {"heavy": 401} | {
        f"source {n}": rng.choice([1, 2, 3, 7, 19, 40]) for n in range(30)
    }
    sizes = {
        name: weight + rng.randrange(weight + 1) for name, weight in weights.items()
    }
    weights_df = table(spark, "source string, weight bigint", weights.items())
    with settings(spark, {**NO_COALESCE_CONF, mixing.RANGE_BLOCKS.key: 16}):
        assert assert_fair_schedule(
            mixing.schedule_sources(
                create_documents_by_source(spark, sizes), weights_df
            )
        ) == compute_reference_schedule(weights, sizes)


def test_pending_blocks_carry_over_to_later_pieces_without_join(spark):
    releases = [(0, 0, False, rank) for rank in range(4)]
    slots = [(piece, time, True, 0) for time, piece in enumerate([0, 1, 1, 2])]
    events_df = table(
        spark, "piece int, time long, is_slot boolean, rank long", releases + slots
    )
    assigned_df = mixing._assign_rank_bit(events_df, 1, spans_pieces=True)
    assert rows(assigned_df) == [
        *releases,
        (0, 0, True, 0),
        (1, 1, True, 0),
        (1, 2, True, 2),
        (2, 3, True, 2),
    ]
    assert "Join" not in get_physical_plan(assigned_df)


def test_many_small_sources_keep_their_shares_and_are_fully_used(spark):
    sizes = {f"source {n}": 3 if n < 7000 else 4 for n in range(11_000)}
    documents_df = create_documents_by_source(spark, sizes)
    total = sum(sizes.values())
    scheduled_df = mixing.schedule_sources(
        documents_df, mixing.compute_tempered_weights(documents_df)
    )
    mixed_rows = rows(
        scheduled_df.filter("in_mix"),
        "slot",
        "release",
        "deadline",
        "source",
        "target_share",
    )
    assert len(mixed_rows) == total
    for index, (slot, release, deadline, source, share) in enumerate(mixed_rows):
        assert release <= slot == index < deadline and share == sizes[source] / total


def test_sample_mix_is_fair_and_includes_all_documents(spark, data_dir):
    assert len(assert_fair_schedule(queries.source_mix(spark, data_dir))) == 1000


def test_downsamples_large_sources_and_keeps_small_ones(spark):
    documents_df = create_documents_by_source(
        spark, {"large": 400, "small": 92, None: 4, "tiny": 3, "tinier": 1}
    )
    weights_df = mixing.compute_tempered_weights(documents_df)
    assert dict(rows(weights_df)) == {
        "large": 200,
        "small": 92,
        None: 4,
        "tiny": 3,
        "tinier": 1,
    }
    source_counts = Counter(
        source
        for (source,) in rows(mixing.mix_sources(documents_df, weights_df), "source")
    )
    assert source_counts == {"large": 202, "small": 92, None: 4, "tiny": 3, "tinier": 1}


def test_unlisted_sources_share_null_source_weight(spark):
    documents_df = create_documents_by_source(
        spark, {"large": 400, "small": 92, None: 4, "tiny": 3, "tinier": 1}
    )
    weights = {"large": 50, "small": 23, None: 2}
    source_counts = Counter(
        source
        for (source,) in rows(mixing.mix_sources(documents_df, weights), "source")
    )
    # After four periods, the large source gets two more slots before the exhausted small source is due.
    assert source_counts == {"large": 202, "small": 92, None: 4, "tiny": 3, "tinier": 1}


def test_keeps_duplicate_rows_and_excludes_unweighted_or_empty_sources(spark):
    records = (
        [{"doc_id": 1, "source": "a"}] * 3
        + [{"source": "b"}] * 2
        + [{"doc_id": 2, "source": "c"}, {"doc_id": 3}]
    )
    documents_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, records), "slot"
    )
    weights = {"a": 1, "b": 1, "absent": 5}
    excluded_df = mixing.schedule_sources(documents_df, weights).filter("NOT in_mix")
    assert rows(excluded_df, "doc_id", "slot") == [(2, None), (3, None)]
    mixed_df = mixing.mix_sources(documents_df, weights)
    assert collect_in_order(mixed_df.select("source", "slot")) == [
        (source, "slot") for source in "ababa"
    ]
    assert mixed_df.columns == documents_df.columns and conflicting_columns_preserved(
        mixed_df
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = create_documents_by_source(spark, {})
    assert mixing.mix_sources(
        documents_df, mixing.compute_tempered_weights(documents_df)
    ).isEmpty()


@pytest.mark.parametrize("weight", [-1, mixing.MAX_PERIOD + 1])
def test_rejects_out_of_range_weights(spark, weight):
    with pytest.raises(ValueError, match="weights"):
        mixing.schedule_sources(create_documents_by_source(spark, {}), {"a": weight})
