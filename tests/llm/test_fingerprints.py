"""Tests comparing fingerprint estimates with exact values computed from full shingle sets."""

import pytest
from pyspark.sql import functions as F

from barflow.llm.fingerprints import (
    format_fingerprint,
    containment,
    fingerprint,
    merge,
    jaccard_similarity,
    with_containment,
)
from tests.helpers import collect_in_order, table, values
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    conflicting_columns_preserved,
    generate_random_text,
    add_conflicting_columns,
)


def shingles(text: str) -> set[bytes]:
    data = text.encode()
    return {data[start : start + 16] for start in range(len(data) - 15)}


def compare_fingerprints(spark, pairs, *columns, scale=32):
    pairs_df = table(spark, "left string, right string", pairs)
    return collect_in_order(
        pairs_df.withColumns(
            {side: fingerprint(side, scale) for side in pairs_df.columns}
        ).select(*columns)
    )


def test_estimates_are_exact_without_sampling_and_close_with_sampling(spark):
    long_text = generate_random_text(1, 40_000)
    pairs = [
        (long_text[60_000:70_000], long_text),
        (long_text[:9000] + generate_random_text(2, 1500), long_text),
        (long_text[:150_000], long_text[50_000:]),
    ]
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs]
    expected = [(len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in shingle_sets]
    estimates = containment("left", "right"), jaccard_similarity("left", "right")
    assert compare_fingerprints(spark, pairs, *estimates, scale=1) == expected
    assert compare_fingerprints(spark, pairs, *estimates) == [
        pytest.approx(pair, abs=0.05) for pair in expected
    ]
    assert compare_fingerprints(spark, pairs[:1], containment("left", "right")) == [
        (1,)
    ]


def test_merged_fingerprints_match_full_text_at_same_or_coarser_scale(spark):
    for text in (generate_random_text(3, 2000), generate_random_text(4, 5)):
        overlapping_parts = [(text[: len(text) // 3 + 15], text[len(text) // 3 :])]
        for scale in (32, 256):
            expected = compare_fingerprints(spark, [(text,)], "left", scale=scale)
            assert (
                compare_fingerprints(
                    spark, overlapping_parts, merge("left", "right", scale)
                )
                == expected
            )


def test_edge_case_texts_match_themselves_but_not_other_texts(spark):
    columns = (
        jaccard_similarity("left", "right"),
        format_fingerprint("left") == format_fingerprint("right"),
        F.size("left") > 0,
    )
    assert compare_fingerprints(
        spark, zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), *columns
    ) == [(1, True, bool(text)) for text in EDGE_CASE_TEXTS]
    assert compare_fingerprints(
        spark, [("two", text) for text in EDGE_CASE_TEXTS], *columns
    ) == [(0, False, True)] * len(EDGE_CASE_TEXTS)
    assert compare_fingerprints(spark, [], *columns) == []


def test_computes_containment_against_merged_collection_fingerprint(spark):
    first_text, second_text, unseen_text = (
        generate_random_text(seed, 3000) for seed in range(3)
    )
    records = [
        (None, first_text[:2000]),
        *[(1, f"{first_text} {second_text} {unseen_text}")] * 2,
        (2, unseen_text),
        (3, None),
    ]
    documents_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, records), "containment"
    )
    result_df = with_containment(
        documents_df,
        create_documents_df(spark, [first_text, first_text, second_text, None]),
    )
    assert values(result_df, "containment", "doc_id") == pytest.approx(
        [1, 2 / 3, 2 / 3, 0, 1], abs=0.04
    )
    assert conflicting_columns_preserved(result_df)
    assert values(
        with_containment(documents_df, create_documents_df(spark, [])),
        "containment",
        "doc_id",
    ) == [0, 0, 0, 0, 1]
    assert with_containment(create_documents_df(spark, []), documents_df).isEmpty()
