"""Detect repeated passages by word count, including those too short for a byte window.

A *passage* runs from the start of one word to the end of a later one. Like a window in :mod:`barflow.llm.repeats`, it
has a content-defined anchor, shared with about a dozen neighbouring passages. Passages are enumerated only for anchors
whose leading words occur more than once, at least once outside the known spans. They are compared by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.frames import (
    join_results,
    evaluate_once,
    document_key,
    settle,
    unpack_row,
    utf8,
)
from barflow.llm.repeats import merged_spans, find_word_boundaries
from barflow.llm.tasks import map_rows
from barflow.operators.skew import lookup_join
from barflow.session import materialize

# A word is ranked by the eight bytes from its start, which span at most this many words.
_RANKED_WORDS = 5

_ANCHORS_SCHEMA = "key binary, hashes array<bigint>, uncovered array<boolean>"
_DIGESTS_SCHEMA = (
    "key binary, digest array<binary>, start array<bigint>, end array<bigint>"
)


@dataclass(frozen=True)
class _PassageHasher:
    """Computes anchors and digests for passages with the given number of ``words``."""

    words: int

    def anchored(
        self, text: bytes
    ) -> tuple[list[int], list[int], list[tuple[int, int, int]]]:
        """Return passage start and end offsets, and each anchor's leading-word hash and range of passages."""
        boundaries = find_word_boundaries(text)
        starts, ends = boundaries[::2], boundaries[1::2].tolist()
        num_passages = len(starts) - self.words + 1
        lookahead = max(0, self.words - _RANKED_WORDS) // 2
        if num_passages < 1:
            return [], [], []
        prefixes = np.ndarray(len(text), "<u8", text + bytes(7), 0, (1,))[
            starts[: num_passages + lookahead]
        ]
        minimizers = prefixes * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32 | np.arange(
            len(prefixes), dtype=np.uint64
        )
        for _ in range(lookahead):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])

        run_starts, starts = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ], starts.tolist()
        anchor_indices = minimizers[run_starts].astype(np.uint32).tolist()
        last_word_offset = self.words - lookahead - 1
        hashes = [
            xxhash.xxh3_64_intdigest(text[starts[i] : ends[i + last_word_offset]]) >> 1
            for i in anchor_indices
        ]
        return (
            starts,
            ends[self.words - 1 :],
            list(zip(hashes, run_starts, [*run_starts[1:], num_passages])),
        )

    def anchors(self, texts: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each text's anchor hashes, and whether each anchor's passages extend outside the known spans."""
        for key, text, span_starts, span_ends in texts:
            starts, ends, anchors = self.anchored(text)
            if anchors:
                hashes, run_starts, run_stops = zip(*anchors)
                span_indices = np.searchsorted(
                    span_starts, [starts[first] for first in run_starts], "right"
                )
                uncovered = np.append(0, span_ends)[span_indices] < [
                    ends[stop - 1] for stop in run_stops
                ]
                yield key, list(hashes), uncovered.tolist()

    def digests(self, texts: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the passage digests, starts and ends for each anchor whose hash is among its text's candidates."""
        for key, text, hashes in texts:
            starts, ends, anchors = self.anchored(text)
            candidate_hashes = set(hashes)
            for anchor_hash, first, stop in anchors:
                if anchor_hash in candidate_hashes:
                    offsets = starts[first:stop], ends[first:stop]
                    yield key, [
                        xxhash.xxh3_128_digest(text[start:end])
                        for start, end in zip(*offsets)
                    ], *offsets


def _find_passages_by_key(documents: DataFrame, hasher: _PassageHasher) -> DataFrame:
    texts = documents.select(
        document_key(), utf8().alias("text"), "spans.start", "spans.end"
    )

    def find_candidate_hashes() -> DataFrame:
        anchor_arrays = materialize(map_rows(texts, hasher.anchors, _ANCHORS_SCHEMA))
        anchors = anchor_arrays.select(
            "key",
            F.inline(F.arrays_zip("hashes", "uncovered")).alias("hash", "uncovered"),
        )
        hash_flags = anchors.groupBy("hash").agg(
            ((F.count("*") > 1) & F.bool_or("uncovered")).alias("is_wanted")
        )
        candidate_anchors = lookup_join(
            anchors, hash_flags.filter("is_wanted"), ["hash"]
        )
        return candidate_anchors.groupBy("key").agg(
            F.collect_set("hash").alias("hashes")
        )

    candidate_texts = texts.select("key", "text").join(
        settle(texts.sparkSession, find_candidate_hashes), "key"
    )
    digest_arrays = materialize(
        map_rows(candidate_texts, hasher.digests, _DIGESTS_SCHEMA)
    )
    occurrences = digest_arrays.select(
        "key", F.inline(F.arrays_zip("digest", "start", "end"))
    )
    repeated = lookup_join(
        occurrences,
        occurrences.groupBy("digest").count().filter("count > 1"),
        ["digest"],
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return repeated.groupBy("key").agg(
        evaluate_once(sorted_spans, merged_spans).alias("passages")
    )


def find_passages(documents: DataFrame, words: int = 51) -> DataFrame:
    """Add ``repeated`` to the result of ``find_repeats``: the merged byte ranges of ``spans`` and repeated passages.

    A passage of ``words`` whole words is repeated if it also occurs anywhere else, regardless of its byte length.
    """
    if words < 1:
        raise ValueError("a passage has at least one word")
    passages_by_key = settle(
        documents.sparkSession,
        lambda: _find_passages_by_key(documents, _PassageHasher(words)),
    )
    all_spans = F.concat("row.spans", F.coalesce("passages", F.array()))
    # Sorting starts and ends independently covers the same bytes and leaves no span nested inside another.
    sorted_spans = F.arrays_zip(
        *[F.sort_array(all_spans[field]).alias(field) for field in ("start", "end")]
    )
    return unpack_row(
        join_results(documents, passages_by_key),
        repeated=evaluate_once(sorted_spans, merged_spans),
    )
