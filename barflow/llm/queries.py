"""Predefined queries over a directory of corpus tables. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (
    chat,
    html_extraction,
    language_id,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeats,
)
from barflow.llm.fingerprints import fingerprint
from barflow.llm.frames import utf8
from barflow.llm.passages import find_passages
from barflow.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    train_quality_model,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame
) -> tuple[QualityModel, Column]:
    """Train a quality model and return it with a predicate for the 25% of documents whose labels were held out."""
    is_held_out = _in_fold(2, 4)
    return train_quality_model(documents, labels.filter(~is_held_out)), is_held_out


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents with the default tokenizer, returning each piece with its token ids and their checksum."""
    pieces = packing.pack_documents(
        documents, packing.get_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents flagged ``held_out`` are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    predictions = language_id.identify_languages(
        documents, language_id.train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a data mix that downweights large sources."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(
        documents, mixing.compute_tempered_weights(documents)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails the base rules, and whether it passes all prose rules."""
    count_cols = [
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.measure for rule in quality_rules.BASE_RULES])
    )
    results = quality_rules.apply_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "broken_rules"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model, is_held_out = fit_quality_model(
        documents, read_table(spark, data_dir, "labels")
    )
    return classify_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def _total_span_bytes(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _load_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats.find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _build_removal_report(found: DataFrame, *extras: Column) -> DataFrame:
    return found.select(
        "doc_id",
        F.length(utf8()).cast("bigint").alias("n_bytes"),
        _total_span_bytes("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(repeats.remove_spans("text", "spans"), 256).alias("kept_sha256"),
        *extras,
    )


def removed_repeats(spark: SparkSession, data_dir: str, *extras: Column) -> DataFrame:
    """Return each document's repeated byte count, a SHA-256 digest of the remaining bytes, and any ``extras``."""
    return _build_removal_report(_load_with_repeats(spark, data_dir), *extras)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`removed_repeats` plus the remaining ``text``, omitting characters split by a span boundary.

    ``n_repeated`` counts the removed bytes plus those of repeated passages of over 50 words too short to be removed.
    """
    spans_df = find_passages(_load_with_repeats(spark, data_dir))
    remaining_text = repeats.remove_spans("text", "spans", whole_characters=True).cast(
        "string"
    )
    return _build_removal_report(
        spans_df,
        remaining_text.alias("text"),
        _total_span_bytes("repeated").alias("n_repeated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint for storage and later comparison."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation with the chat template and return the spans that contribute to the training loss."""
    messages = chat.turns_to_messages(read_table(spark, data_dir, "conversations"))
    return chat.format_reply_trees(messages).select(
        "conv_id", "n_turns", "formatted", "loss_spans"
    )
