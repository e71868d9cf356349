"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables. All but
the last preserve their input columns. Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import mixing, near_duplicates, quality_classifier, queries, repeats
from barflow.llm.frames import settle
from barflow.session import create_session_builder, staging

# A repeated passage is removed once it reaches either threshold: this many bytes, or this many words of any length.
PASSAGE_BYTES = 256
PASSAGE_WORDS = 51


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table, including null and blank texts."""
    model, _ = queries.fit_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return quality_classifier.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and recompute ``n_chars``. Documents left empty are dropped."""
    deduped_df = repeats.remove_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling any that exceed their target. Null is treated as its own source."""
    return mixing.mix_sources(docs, mixing.compute_tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their IDs and positions in the packed sequences."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    spark = create_session_builder("corpus-pipeline").getOrCreate()
    with staging(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
