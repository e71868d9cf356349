"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from barflow.llm.queries import read_table
from barflow.session import write_and_reread
from tests.helpers import rows, table, values
from tests.llm import brute_force
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    sample,
    add_conflicting_columns,
    words,
)


def stage_by_stage(spark, documents_df, data_dir, output_dir):
    results = [documents_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            write_and_reread(
                stage(spark, results[-1], data_dir), f"{output_dir}/{name}"
            )
        )
    assert all(result.dtypes == documents_df.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_produces_expected_output(spark, data_dir, tmp_path):
    skewed_source = F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.col("source"))
    documents_df = read_table(spark, data_dir, "documents").withColumn(
        "source", skewed_source
    )
    *stage_dfs, pieces_df = stage_by_stage(spark, documents_df, data_dir, tmp_path)
    filtered, deduplicated, trimmed, mixed = (
        dict(rows(df, "doc_id", "text")) for df in stage_dfs
    )

    labels = sample(data_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered) != quality for doc_id, quality in labels
    ) < 0.01 * len(labels)
    assert list(deduplicated) == [
        doc_id
        for doc_id, *_, is_kept in brute_force.near_duplicates(list(filtered.items()))
        if is_kept
    ]

    spans = brute_force.find_repeated_spans(
        list(deduplicated.values()), corpus_pipeline.PASSAGE_BYTES
    )
    remaining_segments = map(brute_force.outside, deduplicated.values(), spans)
    expected_texts = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in remaining_segments
    ]
    assert (
        trimmed
        == {
            doc_id: text
            for doc_id, text in zip(deduplicated, expected_texts)
            if text.strip()
        }
        != deduplicated
    )
    assert values(stage_dfs[2], "n_chars", "doc_id") == list(map(len, trimmed.values()))

    counts_before, counts_after = (
        Counter(values(df, "source")) for df in stage_dfs[2:]
    )
    assert (
        mixed.items() < trimmed.items()
        and list(counts_before - counts_after) == ["hot"]
        and counts_after["hot"] < counts_before["hot"] / 2
    )
    assert values(pieces_df.filter("start = 0"), "doc_id") == list(mixed)


def test_removes_repeated_51_word_passage_regardless_of_word_length(spark, data_dir):
    def make_passage(seed: int, num_words: int, max_word_length: int) -> str:
        return " ".join(word[:max_word_length] for word in words(seed, num_words))

    removable_passages = [
        make_passage(1, 51, 1),
        make_passage(2, 51, 3),
        make_passage(3, 70, 2),
        f"{generate_random_text(4, 60)} {make_passage(5, 60, 1)} {generate_random_text(6, 9)}",
    ]
    passages = [*removable_passages, make_passage(7, 50, 3)] * 2 + [
        make_passage(8, 51, 1)
    ]
    # Wrap each passage in a marker unique to its text. Only byte-window matches also remove the adjacent spaces.
    texts = [
        f"{marker} {text} {marker}" for marker, text in zip("ABCDEFGHIJK", passages)
    ]
    self_repeating_text = f"X {make_passage(9, 51, 2)} Y {make_passage(9, 51, 2)}"
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_df(spark, [*texts, self_repeating_text]), data_dir
    )
    expected_second_copies = ["F  F", "G  G", "H  H", "II"]
    assert values(result_df, "text", "doc_id") == [
        "A  A",
        "B  B",
        "C  C",
        "DD",
        texts[4],
        *expected_second_copies,
        *texts[9:],
        "X  Y ",
    ]


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    clean_texts = [generate_random_text(seed, 200) for seed in range(3)]
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, clean_texts[0]),
        (10, clean_texts[0]),
        (None, clean_texts[1]),
        (11, clean_texts[2], "en", "a"),
    ]
    table(
        spark,
        "doc_id bigint, quality int",
        [*((n, 0) for n in range(7)), (10, 1), (11, 1)],
    ).write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, records), "score", "kept", "spans", "slot", "ids"
    )
    *_, pieces_df = stage_by_stage(spark, documents_df, str(tmp_path), tmp_path)
    assert values(pieces_df.filter("start = 0"), "doc_id") == [None, 10, 11]


def test_empty_corpus_returns_no_pieces(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
