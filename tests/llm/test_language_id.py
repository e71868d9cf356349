"""Tests for language identification on held-out documents and synthetic words."""

import numpy as np
import pytest

from barflow.llm import queries
from barflow.llm.language_id import identify_languages, train_language_model
from tests.helpers import rows, table, values
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    conflicting_columns_preserved,
    sample,
    add_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def lessons(spark):
    """Return training data for two synthetic languages with disjoint alphabets, plus one loanword in the second."""
    first_text = " ".join(words(1, 300, "abcd"))
    second_text = " ".join(words(2, 300, "wxyzé")) + " ab"
    records = [
        (1, first_text, "one"),
        (1, first_text, "one"),
        (2, second_text, "two"),
        (3, "q"),
        (4, None, "no"),
    ]
    return table(spark, DOCUMENTS_SCHEMA, records)


def test_identifies_language_of_held_out_sample_documents(spark, data_dir):
    labels = dict(sample(data_dir, "documents", "doc_id", "lang"))
    predictions = rows(queries.predicted_languages(spark, data_dir))
    assert len(predictions) == len(labels) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.99


def test_known_words_take_precedence_and_unknown_words_back_off_to_unigrams(
    spark, lessons
):
    cases = {
        "AB!": "two",
        "ba": "one",
        "qqÉqq": "two",
        "abc " * 10 + "wx " * 100_000: "two",
        None: "und",
        "": "und",
        "12 ² _ ́ 😀": "und",
    }
    documents_df = add_conflicting_columns(create_documents_df(spark, cases), "score")
    predictions_df = identify_languages(
        documents_df, train_language_model(add_conflicting_columns(lessons))
    )
    assert values(predictions_df, "lang_pred", "doc_id") == list(cases.values())
    assert values(predictions_df, "score", "doc_id")[3:] == [
        1,
        0,
        0,
        0,
    ] and conflicting_columns_preserved(predictions_df)


def test_small_model_predicts_language_for_any_text_with_letters(spark, lessons):
    model = train_language_model(lessons, max_entries=20)
    assert len(model.entries) == 20
    predictions = rows(
        identify_languages(create_documents_df(spark, ["dcba", "zyxw", "東京"]), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == [
        "one",
        "two",
        "one",
    ] and predictions[2][2] == 0.5


def test_rare_word_is_scored_by_its_own_frequency(spark):
    # Synthetic languages: "ab" is a word in the first, but its n-grams are far more frequent in the second.
    records = [(1, "x " * 1_999_999 + "ab", "one"), (2, "abab", "two")]
    predictions_df = identify_languages(
        create_documents_df(spark, ["ab"]),
        train_language_model(table(spark, DOCUMENTS_SCHEMA, records)),
    )
    # The rarest feature occurs once among the first language's 4,000,001 bigrams.
    assert rows(predictions_df, "lang_pred", "score") == [
        ("one", pytest.approx(1 / (1 + 2_000_000 / 40_000_010)))
    ]


def test_results_are_independent_of_broadcast_vocabulary_size(
    spark, lessons, as_if_huge
):
    mixed_texts = [
        " ".join(words(1, n, "abcd") + words(2, n, "wxyzé") + words(n, 3, "abyz"))
        for n in range(9)
    ]
    documents_df = create_documents_df(spark, ["ab", "ab", "ab-ab, ba", *mixed_texts])
    partial_broadcast_df, full_broadcast_df = (
        identify_languages(documents_df, train_language_model(lessons, max_entries=n))
        for n in (3, 10_000)
    )
    assert rows(partial_broadcast_df) == rows(full_broadcast_df)


def test_empty_model_predicts_undetermined(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert rows(
        identify_languages(create_documents_df(spark, ["word"]), model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
