"""Tests for rule-based quality filtering and the quality classifier."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import factorisation, queries
from barflow.llm.quality_classifier import (
    FeatureExtractor,
    classify_quality,
    drop_low_quality,
    train_quality_model,
)
from barflow.llm.quality_rules import Rule, apply_rules
from tests.helpers import get_physical_plan, rows, table, values
from tests.llm import brute_force
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    conflicting_columns_preserved,
    generate_random_text,
    uses_python_udf,
    sample,
    add_conflicting_columns,
    words,
)

COUNT_COLUMNS = [
    f"counts.{name}"
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_sample_counts_match_brute_force_and_verdicts_match_labels(spark, data_dir):
    verdicts = rows(queries.rule_verdicts(spark, data_dir))
    counts = [
        brute_force.compute_text_counts(text)
        for _, text in sample(data_dir, "documents", "doc_id", "text")
    ]
    assert [row[1:7] for row in verdicts] == [
        (*c, c[0] < 20 or 100 * c[4] > 30 * c[0]) for c in counts
    ]
    labels = dict(sample(data_dir, "labels", "doc_id", "quality"))
    assert (
        np.mean(
            [
                row[7] == labels[row[0]]
                for row in verdicts
                if row[0] in labels and row[1] >= 20
            ]
        )
        > 0.99
    )


def test_edge_case_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\r\na\na\n \n \n",
        "a b " * 30_000,
        generate_random_text(1, 60_000),
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "a\x0b"], k=rng.randrange(60)))
        for _ in range(100)
    ]
    result_df = apply_rules(
        add_conflicting_columns(create_documents_df(spark, texts), "counts", "kept")
    )
    assert rows(result_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *brute_force.compute_text_counts(text)) for n, text in enumerate(texts)
    ]
    assert conflicting_columns_preserved(result_df.drop("text"))


def test_rejected_documents_list_violated_rules(spark):
    # Synthetic low-quality texts, one kind per rule.
    valid_text = generate_random_text(1, 100)
    cases = {
        valid_text: [],
        None: ["words"],
        generate_random_text(1, 19): ["words"],
        generate_random_text(1, 20): [],
        f"{generate_random_text(1, 85)} {generate_random_text(1, 15)}": [],
        f"{generate_random_text(1, 84)} {generate_random_text(1, 16)}": [
            "repeat_word_share"
        ],
        f"{valid_text} {'x' * 2000}": ["mean_word_length"],
        f"{valid_text} {'#' * 30}": ["symbols_per_word"],
        valid_text.upper(): ["capital_share"],
        " ".join(words(1, 100)): ["stop_word_share"],
        " ".join(f"{word} {word}" for word in valid_text.split()): ["stutter_share"],
        valid_text + "\nhome" * 5: ["duplicate_line_share"],
        valid_text.replace(" ", "\n"): ["words_per_line"],
    }
    verdicts = rows(
        apply_rules(create_documents_df(spark, cases)), "doc_id", "broken_rules", "kept"
    )
    assert verdicts == [
        (doc_id, violations, not violations)
        for doc_id, violations in enumerate(cases.values())
    ]


def test_apply_rules_accepts_custom_rules(spark):
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, [(None, "a b"), (1, "a b c"), (1, "a b c")]
    )
    assert values(
        apply_rules(documents_df, [Rule("words", most=2)]), "kept", "doc_id"
    ) == [True, False, False]
    assert values(apply_rules(documents_df, []), "kept") == [True] * 3
    assert apply_rules(documents_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("beauty")


def test_rules_tokenize_once_without_shuffle_or_python_udf(spark, data_dir):
    verdicts_df = queries.rule_verdicts(spark, data_dir)
    assert [
        get_physical_plan(verdicts_df).count(node)
        for node in ("Exchange", "Generate", "split(")
    ] == [0, 0, 1]
    assert not uses_python_udf(verdicts_df)


def test_factorisation_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(0, 0.5, shape) for shape in (1, 6, (6, 3))]
    model = factorisation.FactorisationMachine(*parameters)
    features = rng.normal(size=6)
    pairwise_sum = sum(
        model.factors[i] @ model.factors[j] * features[i] * features[j]
        for i, j in combinations(range(6), 2)
    )
    probability = model.probability(np.arange(6), features)
    assert np.log(probability / (1 - probability)) == pytest.approx(
        model.bias[0] + model.weights @ features + pairwise_sum
    )

    for parameter, gradient in zip(
        parameters, model.gradients(features[None], np.ones(1), penalty=0)
    ):
        parameter.flat[-1] += 1e-6
        loss_delta = np.log(probability / model.probability(np.arange(6), features))
        assert loss_delta / 1e-6 == pytest.approx(gradient.flat[-1], rel=1e-3)
        parameter.flat[-1] -= 1e-6


def test_classifier_predicts_held_out_sample_labels(spark, data_dir):
    labels = dict(sample(data_dir, "labels", "doc_id", "quality"))
    scored_rows = rows(queries.quality_scores(spark, data_dir))
    assert len(scored_rows) == 1000 and all(
        0 <= score <= 1 and prediction == (score >= 0.7)
        for *_, score, prediction in scored_rows
    )
    is_correct = [
        prediction == labels[doc_id]
        for doc_id, held_out, _, prediction in scored_rows
        if held_out and doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97


def test_model_learns_word_metadata_interactions_without_label_leakage(spark):
    # Synthetic XOR data: each source is high quality for one topic, so neither words nor source is predictive alone.
    records = [
        (n, f"{['cats', 'dogs'][n % 2]} {words(n, 1)[0]}", None, "ab"[n // 2 % 2])
        for n in range(400)
    ]
    documents_df = table(spark, DOCUMENTS_SCHEMA, records)
    ground_truth = [(n, (n + n // 2) % 2) for n in range(400)]
    labels_df = table(spark, LABELS_SCHEMA, ground_truth[:300])
    model = train_quality_model(
        documents_df, labels_df, FeatureExtractor(metadata=["source"]), max_examples=250
    )
    assert (
        rows(classify_quality(documents_df, model), "doc_id", "predicted")
        == ground_truth
    )

    baseline_model, is_held_out = queries.fit_quality_model(documents_df, labels_df)
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_model, _ = queries.fit_quality_model(
        documents_df, labels_df.withColumn("quality", flipped_label)
    )
    np.testing.assert_array_equal(
        baseline_model.machine.factors, flipped_model.machine.factors
    )


def test_classifier_scores_edge_cases_and_rejects_blank_texts(spark):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, generate_random_text(1, 60_000)]),
        (3, "one"),
        (None, "one"),
    ]
    documents_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, records), "score"
    )
    model = train_quality_model(
        documents_df,
        table(
            spark, LABELS_SCHEMA, [(0, 1), (3, 1), (3, 1), (4, None), (None, 0), (6, 0)]
        ),
    )
    scores = values(classify_quality(documents_df, model), "score", "doc_id")
    assert scores[1:4] == [0, 0, 0] and scores[0] == scores[4] == scores[5] > 0.7
    assert all(0 <= score <= 1 for score in scores)
    filtered_df = drop_low_quality(documents_df, model)
    assert filtered_df.count() == sum(
        score >= 0.7 for score in scores
    ) and conflicting_columns_preserved(filtered_df)


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(
        create_documents_df(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert values(
        classify_quality(create_documents_df(spark, ["a", "b c"]), model), "score"
    ) == [0.5, 0.5]
    assert classify_quality(create_documents_df(spark, []), model).isEmpty()
