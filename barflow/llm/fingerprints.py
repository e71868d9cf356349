"""FracMinHash document fingerprints, which keep every shingle hash below a fixed fraction of the hash range.

Shingles are therefore sampled consistently across texts. A fingerprint grows with its text, so a short text can be
detected inside a long one, and fingerprints can be merged by set union. Each is stored as a sorted array of hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.frames import join_results, document_key, unpack_row, utf8
from barflow.llm.tasks import make_row_udf, sorted_distinct, hash_windows
from barflow.operators.skew import lookup_join

SHINGLE_BYTES = 16
# On average, one in SCALE shingles is sampled.
SCALE = 32

_HASH_RANGE = 2**63 - 1
_SHINGLE_BATCH_SIZE = 1 << 16


def fingerprints(
    *texts: Column | str, scale: int = SCALE, shingle_bytes: int = SHINGLE_BYTES
) -> Column:
    """Return, for each text, the sorted hashes of its UTF-8 shingles in the lowest ``1 / scale`` of the hash range.

    A text shorter than ``shingle_bytes`` is a single shingle. If no hash is below the threshold, the minimum is kept
    so that short texts remain distinguishable. Only null or empty text has an empty fingerprint.
    """

    def sample_hashes(hashes: np.ndarray) -> np.ndarray:
        return sorted_distinct(
            hashes[hashes <= max(_HASH_RANGE // scale, hashes.min(initial=_HASH_RANGE))]
        )

    def compute_sketch(data: bytes) -> np.ndarray:
        values = np.frombuffer(data, np.uint8)
        starts = range(0, max(1, len(values) - shingle_bytes + 1), _SHINGLE_BATCH_SIZE)
        chunks = (
            values[start : start + _SHINGLE_BATCH_SIZE + shingle_bytes - 1].astype(
                np.uint64
            )
            for start in starts
        )
        chunk_sketches = [
            sample_hashes(hash_windows(chunk, shingle_bytes) >> 1) for chunk in chunks
        ]
        return sample_hashes(np.concatenate(chunk_sketches)).view(np.int64)

    def scaled_sketches() -> Callable:
        return lambda *row: [compute_sketch(data) for data in row]

    return make_row_udf(scaled_sketches, "array<array<bigint>>")(
        F.struct(*map(utf8, texts))
    )


def fingerprint(
    text: Column | str, scale: int = SCALE, shingle_bytes: int = SHINGLE_BYTES
) -> Column:
    """Return the fingerprint of a single text; see :func:`fingerprints`."""
    return fingerprints(text, scale=scale, shingle_bytes=shingle_bytes)[0]


def merge(left: Column | str, right: Column | str, scale: int = SCALE) -> Column:
    """Return the union of two fingerprints, downsampled if ``scale`` is larger than the one they were built with."""
    hashes = F.sort_array(F.array_union(left, right))
    return F.filter(hashes, lambda value, i: (i == 0) | (value <= _HASH_RANGE // scale))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the shingles of ``query`` found in ``reference``. Returns 1 if ``query`` is empty."""
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query)),
        F.lit(1.0),
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their fingerprints. Returns 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(hashes: Column | str) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes."""
    return F.concat_ws(" ", F.transform(hashes, lambda value: F.hex(value)))


def with_containment(
    documents_df: DataFrame, reference_df: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Add ``containment``: the estimated fraction of a document's shingles found anywhere in ``reference_df``.

    The merged reference fingerprint stays a DataFrame of hashes, so both inputs can be arbitrarily large. Null or
    empty text always has containment 1; any other text has containment 0 against an empty reference corpus.
    """
    hashes = F.explode(fingerprint("text", scale)).alias("hash")
    known_hashes_df = (
        reference_df.select(hashes).distinct().withColumn("is_known", F.lit(True))
    )
    joined_df = lookup_join(
        documents_df.select(document_key(), "text").select("key", hashes),
        known_hashes_df,
        ["hash"],
        "left",
    )
    containment_df = joined_df.groupBy("key").agg(
        (F.count("is_known") / F.count("*")).alias("share")
    )
    return unpack_row(
        join_results(documents_df, containment_df),
        containment=F.coalesce("share", F.lit(1.0)),
    )
