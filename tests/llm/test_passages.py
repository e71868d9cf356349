"""Tests comparing word-aligned repeated passages with a brute-force count. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from barflow.llm import queries
from barflow.llm.passages import find_passages
from barflow.llm.repeats import find_repeats
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.helpers import EDGE_CASE_TEXTS, create_documents_df


def compute_expected_repeated_runs(texts, min_bytes, min_words):
    encoded_texts = [(text or "").encode() for text in texts]
    word_spans = [
        [word.span() for word in re.finditer(rb"\S+", text)] for text in encoded_texts
    ]
    windows = [
        [
            (first[0], last[1])
            for first, last in zip(doc_spans, doc_spans[min_words - 1 :])
        ]
        for doc_spans in word_spans
    ]
    counts = Counter(
        text[start:end]
        for text, doc_windows in zip(encoded_texts, windows)
        for start, end in doc_windows
    )
    for text, doc_windows, repeated_spans in zip(
        encoded_texts, windows, brute_force.find_repeated_spans(texts, min_bytes)
    ):
        mask = bytearray(len(text))
        for start, end in [
            *repeated_spans,
            *(window for window in doc_windows if counts[text[slice(*window)]] > 1),
        ]:
            mask[start:end] = b"x" * (end - start)
        yield [run.span() for run in re.finditer(b"x+", mask)]


@pytest.mark.parametrize(("length", "words"), [(64, 12), (400, 51)])
def test_finds_all_repeated_passages_inside_and_outside_byte_spans(
    spark, length, words
):
    rng = random.Random(words)
    vocabulary = ["a", "é", "to", "of\n", "the", "word", "passage", "unquestionably"]
    shared_words = rng.choices(vocabulary, k=30 * words)

    def make_excerpt():
        start = rng.randrange(len(shared_words))
        return shared_words[start : start + rng.randrange(3 * words)] + rng.choices(
            vocabulary, k=words
        )

    texts = [" ".join(make_excerpt() + make_excerpt()) for _ in range(30)]
    texts += [*texts[:5], "x " * words, "y " * (words + 1), *EDGE_CASE_TEXTS]
    actual = (
        find_passages(find_repeats(create_documents_df(spark, texts), length), words)
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(run) for run in row.repeated] for row in actual] == list(
        compute_expected_repeated_runs(texts, length, words)
    )


def test_passage_over_fifty_short_words_is_counted_but_not_removed(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("a", 51), ("b", 50)]
    )
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold}",
        f"four {below_threshold}",
        f"five {below_threshold}",
        None,
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(
        queries.texts_without_repeats(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_repeated",
    )
    assert actual == [
        (0, 0, len(at_threshold)),
        (1, 0, len(at_threshold)),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]
