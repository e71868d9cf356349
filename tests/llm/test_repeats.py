"""Tests for suffix sorting and for repeated-substring detection, checked against a brute-force window count."""

import hashlib
import os
import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from barflow.llm import queries, repeats
from barflow.llm.suffix_sort import sort_strings
from tests.helpers import rows, settings, table, values
from tests.llm import brute_force
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    conflicting_columns_preserved,
    generate_random_text,
    sample,
    add_conflicting_columns,
)


def collect_repeated_spans(spark, texts, min_length):
    result_rows = (
        repeats.find_repeats(
            create_documents_df(spark, texts).repartition(4), min_length
        )
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.spans] for row in result_rows]


@hypothesis_settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 1, 255]), max_size=20).map(bytes), min_size=1
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_array(strings):
    order, lcp = sort_strings(strings)
    result = [strings[index] for index in order]
    assert result == sorted(strings)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *result], result)
    ]


def test_sample_repeat_removal_matches_brute_force(spark, data_dir):
    documents = sample(data_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        documents, brute_force.find_repeated_spans([text for _, text in documents], 400)
    ):
        num_bytes = len(text.encode())
        remaining_bytes = b"".join(brute_force.outside(text, spans))
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert rows(queries.removed_repeats(spark, data_dir)) == expected


def test_find_repeats_handles_min_length_overlaps_and_document_boundaries(spark):
    long_enough = generate_random_text(1, 99)[:400]
    too_short = generate_random_text(2, 99)[:399]
    split_text = generate_random_text(3, 99)
    long_text = generate_random_text(4, 40_000)
    texts = [f"1{long_enough}2", f"33{long_enough}", f"4{too_short}5", f"6{too_short}7"]
    texts += [split_text, split_text[:250], split_text[250:]]
    texts += [
        "y" * 400,
        "z" * 401,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[65_000:67_000],
    ]
    spans = collect_repeated_spans(spark, texts, 400)
    assert spans[:9] == [[(1, 401)], [(2, 402)], [], [], [], [], [], [], [(0, 401)]]
    assert spans == brute_force.find_repeated_spans(texts, 400)


def test_find_repeats_compares_suffixes_across_bucket_boundaries(spark, as_if_huge):
    rng = random.Random(5)

    def generate_noise(length):
        return "".join(rng.choices("ab\0", k=length))

    # The shared passage is shorter than the window, so each match depends on the context on both sides of it.
    passage = generate_random_text(6, 20)[:26]
    texts = [
        generate_noise(rng.randrange(30)) + passage + generate_noise(rng.randrange(30))
        for _ in range(200)
    ]
    texts += [texts[0]] * 100
    with settings(spark, {repeats.BUCKET_SUFFIXES.key: 100}):
        assert collect_repeated_spans(
            spark, texts, 32
        ) == brute_force.find_repeated_spans(texts, 32)


def test_remove_repeats_respects_utf8_boundaries_and_drops_fully_duplicated_documents(
    spark,
):
    passage = generate_random_text(7, 10)
    duplicate_text = generate_random_text(8, 10)
    # These multi-byte characters differ only in the byte furthest from the passage.
    records = [
        (1, f"aé{passage}éb"),
        (None, f"cĩ{passage}èd"),
        *[(2, duplicate_text)] * 2,
        (3, None),
        (4, ""),
        (1, "short"),
    ]
    deduplicated_df = repeats.remove_repeats(
        add_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, records), "spans"), 32
    )
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "cd"),
        (1, "ab"),
        (1, "short"),
        (3, None),
        (4, ""),
    ]
    assert conflicting_columns_preserved(deduplicated_df) and set(
        values(deduplicated_df, "spans")
    ) == {"spans"}


def test_find_repeats_handles_empty_input(spark):
    assert repeats.find_repeats(create_documents_df(spark, [])).isEmpty()


def test_find_repeats_rejects_window_too_short_for_anchor(spark):
    with pytest.raises(ValueError, match="at least 16"):
        repeats.find_repeats(create_documents_df(spark, []), 15)


def test_texts_without_repeats_returns_remaining_text_and_sha256(spark, tmp_path):
    passage = generate_random_text(1, 120)
    texts = [f"<{passage}>", f"[{passage}]", "its own", None]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(
        queries.texts_without_repeats(spark, str(tmp_path)),
        "doc_id",
        "text",
        "kept_sha256",
    )
    expected_texts = ["<>", "[]", "its own", ""]
    assert actual == [
        (doc_id, text, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in enumerate(expected_texts)
    ]
