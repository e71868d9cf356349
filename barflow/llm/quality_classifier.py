"""Document quality classifier: a factorisation machine over hashed words, structural features and metadata.

The model is trained on a bounded sample of labelled documents, and then scores any number of documents in one pass.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm import factorisation
from barflow.llm.frames import unpack_row, utf8, pack_row
from barflow.llm.tasks import (
    map_rows,
    make_row_udf,
    sorted_distinct,
    hash_windows,
    hash_words,
)

THRESHOLD = 0.7

# Character classes whose frequencies are used as features: uppercase letters, digits, punctuation, symbols, newlines.
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_{|}~",
    "\n",
)
_BYTE_KIND_MATRIX = np.array(
    [[chr(byte) in kind for byte in range(256)] for kind in _BYTE_KINDS], float
)
_NUM_STRUCTURAL_FEATURES = len(_BYTE_KINDS) + 6


def _extract_structural_features(text: bytes, word_hashes: np.ndarray) -> np.ndarray:
    """Compute structural features, each between 0 and about 1. The text must contain at least one word."""
    lines = [line for line in text.splitlines() if line.strip()]
    ngrams = hash_windows(word_hashes, 4)
    ratios = [
        *(
            _BYTE_KIND_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        1 - len(sorted_distinct(word_hashes)) / len(word_hashes),
        1 - len(sorted_distinct(ngrams)) / len(ngrams),
        1 - len(set(lines)) / len(lines),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(word_hashes),
        len(word_hashes) / len(text),
    ]
    return np.append(np.sqrt(ratios), math.log10(len(word_hashes)) / 5)


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts a document to a sparse feature vector.

    The document's size bucket and the values of the ``metadata`` columns are hashed as categorical features, with
    null as its own category. Without ``metadata`` columns, the score depends only on the text.
    """

    metadata: Sequence[str] = ()
    word_buckets: int = 4096
    metadata_buckets: int = 256

    def __len__(self) -> int:
        return self.word_buckets + self.metadata_buckets + _NUM_STRUCTURAL_FEATURES

    def inputs(self) -> list[Column]:
        """Return the input columns for :meth:`vector`."""
        size_bucket = F.floor(F.log2(F.octet_length(utf8()) + 1))
        categories = [
            F.xxhash64(F.lit(field), value)
            for field, value in enumerate([size_bucket, *self.metadata])
        ]
        return [utf8().alias("text"), F.array(*categories).alias("categories")]

    def vector(
        self, text: bytes, categories: list[int]
    ) -> factorisation.SparseVector | None:
        """Return the document's feature vector, or None if it has no words."""
        word_hashes = hash_words(text.lower().split())
        if not len(word_hashes):
            return None
        word_indices, counts = np.unique(
            (word_hashes % self.word_buckets).astype(np.int32), return_counts=True
        )
        metadata_indices = sorted(
            {
                self.word_buckets + category % self.metadata_buckets
                for category in categories
            }
        )
        indices = [
            word_indices,
            metadata_indices,
            range(len(self) - _NUM_STRUCTURAL_FEATURES, len(self)),
        ]
        values = [
            np.sqrt(counts / len(word_hashes)),
            np.ones(len(metadata_indices)),
            _extract_structural_features(text, word_hashes),
        ]
        return np.concatenate(indices, dtype=np.int32), np.concatenate(
            values, dtype=np.float32
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and its feature extractor. The model size is independent of the corpus."""

    features: FeatureExtractor
    machine: factorisation.FactorisationMachine


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    features: FeatureExtractor = FeatureExtractor(),
    rank: int = 8,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train on at most ``max_examples`` documents to predict ``quality`` (0 or 1), given by ``doc_id`` in ``labels``.

    The ids with the smallest hashes are sampled. Null ids, null labels and texts without words are ignored.
    Multiple labels for an id are averaged, and only one text is used per id. With no training examples, every
    text with words scores 0.5.
    """
    sample = (
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg(F.avg("quality").cast("double").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )

    def vectorize(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, categories, label in rows:
            if vector := features.vector(text, categories):
                yield doc_id, label, *(part.tobytes() for part in vector)

    labelled = documents.select("doc_id", *features.inputs()).join(
        F.broadcast(sample), "doc_id"
    )
    examples = (
        map_rows(
            labelled,
            vectorize,
            "doc_id bigint, label double, features binary, values binary",
        )
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct("features", "values")).alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = [
        (
            np.frombuffer(vector["features"], np.int32),
            np.frombuffer(vector["values"], np.float32),
        )
        for vector in examples["vector"].to_pylist()
    ]
    return QualityModel(
        features,
        factorisation.fit(vectors, examples["label"].to_numpy(), len(features), rank),
    )


def quality_score(model: QualityModel) -> Column:
    """Return the probability that a document's full text is high quality. A null or blank text scores 0."""

    def score(text: bytes, categories: list[int]) -> float:
        vector = model.features.vector(text, categories)
        return model.machine.probability(*vector) if vector else 0.0

    def score_quality() -> Callable:
        return score

    return make_row_udf(score_quality, "double")(F.struct(*model.features.inputs()))


def classify_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` from :func:`quality_score`, and ``predicted``: 1 if the score is at least ``threshold``, else 0."""
    scored = documents.select(pack_row(), quality_score(model).alias("score"))
    return unpack_row(
        scored,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, unchanged."""
    return documents.filter(quality_score(model) >= threshold)
