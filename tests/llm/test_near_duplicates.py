"""Tests for HyperMinHash estimates and the near-duplicate grouping built on them."""

import random

import numpy as np
import pytest

from barflow.llm import hyperminhash, linking, queries
from barflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from barflow.session import TASK_LINKS
from tests.helpers import rows, settings, table
from tests.llm import brute_force
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    conflicting_columns_preserved,
    sample,
    add_conflicting_columns,
    words,
)


def make_sketch_pair(
    seed: int, num_shared: int, num_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sketches of two random sets with ``num_shared`` common elements and ``num_unique`` more in each."""
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + 2 * num_unique, dtype=np.uint64
    )
    return hyperminhash.build_sketch(
        np.sort(hashes[: num_shared + num_unique])
    ), hyperminhash.build_sketch(np.sort(hashes[num_unique:]))


@pytest.mark.parametrize("scale", [1, 10, 100, 3000])
def test_pairs_at_threshold_share_lsh_band_and_have_unbiased_estimates(scale):
    config = SimilarityConfig()
    size = 7 * scale
    estimates = []
    for seed in range(300):
        left, right = make_sketch_pair(seed, 6 * scale, scale)
        assert (
            (left == right)[: config.bands * config.band_registers]
            .reshape(config.bands, -1)
            .all(axis=1)
            .any()
        )
        estimates.extend(
            hyperminhash.estimate_jaccard(left, size, right[None], np.array([size]))
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.006)
    assert min(estimates) > 0.75 - config.margin


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    collision_counts = [
        np.count_nonzero(np.equal(*make_sketch_pair(seed, 0, 3000)))
        for seed in range(3000)
    ]
    assert np.mean(collision_counts) == pytest.approx(
        hyperminhash.expected_collisions(3000, np.array([3000]))[0], rel=0.25
    )


def test_sample_groups_match_brute_force(spark, data_dir):
    expected = brute_force.near_duplicates(
        sample(data_dir, "documents", "doc_id", "text")
    )
    assert rows(queries.near_duplicate_groups(spark, data_dir)) == expected
    assert sum(not is_kept for *_, is_kept in expected) > 50


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    base_words = words(1, 140)
    at_threshold = [" ".join(base_words[start : start + 74]) for start in (0, 10, 20)]
    below_threshold = " ".join(base_words[31:105])
    short_texts = ["Hello  WORLD", "hello\nworld", "hello world again", "É", "é"]
    texts = [
        *at_threshold,
        below_threshold,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(words(2, 100_000)),
    ]

    actual = rows(
        find_near_duplicates(
            add_conflicting_columns(create_documents_df(spark, texts), "kept")
        )
    )
    assert actual == brute_force.near_duplicates(list(enumerate(texts)))
    assert [component for _, _, component, _ in actual[:9]] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


def test_large_buckets_split_across_tiles_match_brute_force(spark):
    rng = random.Random(3)
    original_words = words(4, 120)
    base_words = words(5, 400)
    edited_copies = [
        [word if rng.random() > 0.025 else f"edit{n}" for word in original_words]
        for n in range(150)
    ]
    sliding_windows = [base_words[start : start + 100] for start in range(0, 300, 6)]
    texts = [" ".join(text) for text in edited_copies + sliding_windows]
    with settings(spark, {linking.TILE_LOAD.key: 8, TASK_LINKS.key: 400}):
        actual = rows(find_near_duplicates(create_documents_df(spark, texts)))
    assert actual == brute_force.near_duplicates(list(enumerate(texts)))
    assert 5 < sum(is_kept for *_, is_kept in actual) < 100


def test_shared_long_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = [" ".join(words(6, 84) + words(100 + n, 20)) for n in range(3000)]
    monkeypatch.setattr(linking, "_tile_pairs", None)
    with settings(spark, {linking.TILE_LOAD.key: 100}):
        result_df = find_near_duplicates(
            create_documents_df(
                spark, [*texts, *(f"{text} and more" for text in texts[:50])]
            )
        )
    assert rows(result_df.filter("NOT kept"), "doc_id", "component_id") == [
        (3000 + n, n) for n in range(50)
    ]


def test_large_clique_is_split_and_needs_linear_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher():
        def match_all(_, candidates):
            assert len(candidates) < 200
            comparisons.add(len(candidates))
            return candidates

        return match_all

    members_df = spark.range(20_000).selectExpr("id AS node", "0 AS group", "1 AS load")
    with settings(spark, {linking.TILE_LOAD.key: 100}):
        components_df = linking.find_matching_components(members_df, make_matcher)
    assert rows(components_df.groupBy("component").count(), "count") == [(20_000,)]
    assert comparisons.value < 30_000


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c = (" ".join(words(seed, 30)) for seed in range(3))
    documents_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, a), (1, a), (2, a), (None, a), (2, b), (None, c), (None, c), (3, None)],
    )
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents_df, "kept")
    )
    assert rows(deduplicated_df.filter("kept = 'kept'"), "doc_id", "text") == [
        (None, c),
        (1, a),
        (2, b),
        (3, None),
    ]
    assert conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_rejects_bands_exceeding_sketch_size():
    with pytest.raises(ValueError, match="registers"):
        SimilarityConfig(bands=64)
