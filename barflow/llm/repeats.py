"""Exact substring deduplication using a distributed, sparse suffix array.

A *window* is any ``length`` consecutive bytes of a text. It is repeated if the same bytes occur at another position.

1. Each window selects an *anchor* (a minimizer): the position with the smallest hash near its start. The choice
   depends only on the window's bytes, so equal windows select the same offset, and about a hundred adjacent windows
   share one anchor. Only suffixes that start at an anchor and have a duplicated prefix are sorted.
2. Suffixes are range-partitioned into buckets by their leading tokens, using sampled bounds, so that a *run* of
   suffixes with the same prefix is contiguous. Each bucket sorts its suffixes, and separately the bytes preceding
   them, with multikey quicksort. The longest common prefixes (LCP) in both orders identify equal windows.
3. The first and last run of a bucket may continue into adjacent buckets. Their distinct members are compared across
   bucket boundaries in another pass. While a run is too large for one task, anchors are moved closer to the start
   of the window, until a run is a single window. This handles skew even when a passage occurs in every text.

Hashes are used only to select and partition suffixes. Everything removed has been compared byte by byte.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.frames import (
    join_results,
    evaluate_once,
    document_key,
    settle,
    unpack_row,
    utf8,
)
from barflow.llm.suffix_sort import sort_strings
from barflow.llm.tasks import map_rows
from barflow.operators.skew import lookup_join
from barflow.session import Setting, materialize

# Target number of suffixes sorted per task. Each takes roughly 3 kB of memory.
BUCKET_SUFFIXES = Setting("spark.barflow.llm.bucketSuffixes", 40_000)

# Number of bytes hashed to rank a position, and number of windows of a long text processed per batch.
_RANKED_BYTES = 8
_WINDOW_BATCH_SIZE = 1 << 16
# Inclusive range of UTF-8 continuation bytes.
_UTF8_CONTINUATION_RANGE = b"\x80", b"\xbf"
# Translation table that maps whitespace bytes to 0 and all other bytes to 1.
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))

# A suffix, the preceding bytes covered by its windows, and the text offsets (one or more) where those bytes start.
_SUFFIXES_SCHEMA = "key binary, origins array<bigint>, before binary, suffix binary"
# Each row holds either the start offsets of repeated windows or a piece of text to compare across a bucket boundary.
_MATCHES_SCHEMA = "key binary, origins array<bigint>, piece binary, run binary"
_PASSAGES_SCHEMA = "key binary, origins array<bigint>, passage binary"


def _has_equal_neighbour(same_as_previous: np.ndarray) -> np.ndarray:
    return same_as_previous | np.append(same_as_previous[1:], False)


@dataclass(frozen=True)
class _SuffixSortPass:
    """One suffix sorting pass over windows of ``length`` bytes, with anchors at most ``reach`` bytes into a window."""

    length: int
    reach: int
    keeps_runs_whole: bool = False

    @property
    def leading(self) -> int:
        """Length of the prefix of a suffix that is contained in every window of its anchor."""
        return self.length - self.reach

    def anchors(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, anchor, end)`` for each anchor, where ``start`` and ``end`` bound its windows."""
        num_windows = len(text) - self.length + 1
        for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
            num_positions = (
                min(_WINDOW_BATCH_SIZE, num_windows - batch_start) + self.reach
            )
            ranks = np.ndarray(
                num_positions, "<u8", text, batch_start, (1,)
            ) * np.uint64(0x9E3779B97F4A7C15)
            minima = ranks >> 32 << 32 | np.arange(
                batch_start, batch_start + num_positions, dtype=np.uint64
            )
            width = 1
            while width <= self.reach:
                step = min(width, self.reach + 1 - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step

            bounds = np.concatenate(
                [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
            )
            anchor_positions = minima[bounds[:-1]].astype(np.uint32)
            bounds += batch_start
            yield from zip(
                bounds[:-1].tolist(),
                anchor_positions.tolist(),
                (bounds[1:] + self.length - 1).tolist(),
            )

    def leading_hashes(self, texts: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the prefix hashes of each text's suffixes, listing each hash at most twice."""
        for key, text in texts:
            counts = Counter(
                xxhash.xxh3_64_intdigest(text[pos : pos + self.leading])
                for _, pos, _ in self.anchors(text)
            )
            hashes = [*counts, *(value for value, count in counts.items() if count > 1)]
            yield key, np.array(hashes, np.uint64).view(np.int64)

    def suffixes(self, pieces: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the distinct suffixes of each piece of text, filtered to its prefix hashes if it has any."""
        for key, origins, piece, hashes in pieces:
            hash_filter = hashes and {value % 2**64 for value in hashes}
            starts_by_suffix = defaultdict(list)
            for start, anchor, end in self.anchors(piece):
                if (
                    not hash_filter
                    or xxhash.xxh3_64_intdigest(piece[anchor : anchor + self.leading])
                    in hash_filter
                ):
                    starts_by_suffix[piece[start:anchor], piece[anchor:end]] += [
                        origin + start for origin in origins
                    ]
            yield from (
                (key, starts, before, suffix)
                for (before, suffix), starts in starts_by_suffix.items()
            )

    def into_buckets(self, suffixes: DataFrame, num_buckets: int) -> DataFrame:
        """Range-partition suffixes by ``run``: their first token followed by a hash of their prefix.

        Spark samples these short keys to pick the range bounds. A tiebreaker lets a large run span several buckets.
        """
        prefix_hash = F.unhex(F.hex(F.xxhash64(F.substring("suffix", 1, self.leading))))
        tiebreaker = (
            F.lit(0) if self.keeps_runs_whole else F.monotonically_increasing_id()
        )
        partition_keys = {
            "run": F.concat(F.substring("suffix", 1, 8), prefix_hash),
            "tie": tiebreaker,
        }
        keyed = suffixes.withColumns(partition_keys)
        return (
            keyed.repartitionByRange(num_buckets, *partition_keys)
            if num_buckets > 1
            else keyed.coalesce(1)
        ).drop("tie")

    def repeated_offsets(
        self, before: Sequence[bytes], suffix_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each sorted suffix, return how far before its anchor the last and first repeated windows start, or -1.

        Two windows starting ``offset`` bytes before their anchors are equal if the reversed preceding bytes share a
        prefix of length ``offset`` and the suffixes share the rest. Each condition holds within a contiguous interval
        of the corresponding sort order.
        """
        before_order, before_lcp = sort_strings([text[::-1] for text in before])
        min_offsets, max_offsets = np.full((2, len(before)), -1)
        for offset in range(self.reach + 1):
            same_after = suffix_lcp >= self.length - offset
            same_before = before_lcp >= offset
            is_candidate = (
                _has_equal_neighbour(same_before)
                & _has_equal_neighbour(same_after)[before_order]
            )
            candidates = before_order[is_candidate]
            group_ids = (
                np.cumsum(~same_before)[is_candidate] * (len(before) + 1)
                + np.cumsum(~same_after)[candidates]
            )
            order = np.argsort(group_ids, kind="stable")
            repeated = candidates[order][
                _has_equal_neighbour(np.diff(group_ids[order], prepend=-1) == 0)
            ]
            min_offsets[repeated[max_offsets[repeated] < 0]] = offset
            max_offsets[repeated] = offset
        return min_offsets, max_offsets

    def covering(self, origins: Sequence[int], first: int, last: int) -> list[int]:
        """Return a reduced set of window starts with the same coverage as ``first`` to ``last`` after each origin.

        Two windows that start less than ``length`` apart, as those of one anchor do, cover all windows between them.
        """
        starts = sorted(
            {origin + offset for origin in origins for offset in (first, last)}
        )
        groups = (
            list(group)
            for _, group in groupby(starts, lambda start: start // self.length)
        )
        return [start for group in groups for start in {group[0], group[-1]}]

    def sort_bucket(self, rows: Iterator[tuple], cuts_runs: bool) -> Iterator[tuple]:
        """Yield the repeats within one bucket, and the pieces that must also be compared across its boundaries."""
        if not (bucket := list(rows)):
            return
        order, lcp = sort_strings([suffix for _, _, _, suffix, _ in bucket])
        bucket = [bucket[i] for i in order.tolist()]
        min_offsets, max_offsets = self.repeated_offsets(
            [before for _, _, before, _, _ in bucket], lcp
        )
        for (key, origins, before, suffix, _), min_offset, max_offset in zip(
            bucket, min_offsets.tolist(), max_offsets.tolist()
        ):
            if len(origins) > 1:
                yield key, self.covering(
                    origins, 0, len(before) + len(suffix) - self.length
                ), None, None
            elif max_offset >= 0:
                yield key, self.covering(
                    origins, len(before) - max_offset, len(before) - min_offset
                ), None, None

        if cuts_runs:
            runs = [run for *_, run in bucket]
            boundary_runs = min(runs), max(runs)
            pieces = {
                (before + suffix, run): location
                for *location, before, suffix, run in bucket
                if run in boundary_runs
            }
            yield from ((*location, *piece) for piece, location in pieces.items())


def _find_candidate_texts(texts: DataFrame, first_pass: _SuffixSortPass) -> DataFrame:
    """Return the texts with suffixes whose prefix hash occurs more than once in the corpus, along with those hashes."""

    def find_repeated_hashes() -> DataFrame:
        hashes_by_key = materialize(
            map_rows(
                texts, first_pass.leading_hashes, "key binary, hashes array<bigint>"
            )
        )
        hashes = hashes_by_key.select("key", F.explode("hashes").alias("hash"))
        repeated = hashes.groupBy("hash").count().filter("count > 1").select("hash")
        return (
            lookup_join(hashes, repeated, ["hash"])
            .groupBy("key")
            .agg(F.collect_set("hash").alias("hashes"))
        )

    candidates = texts.join(settle(texts.sparkSession, find_repeated_hashes), "key")
    return candidates.select(
        "key", F.array(F.lit(0)).alias("origins"), "piece", "hashes"
    )


def find_word_boundaries(text: bytes) -> np.ndarray:
    """Return the start and end offsets of each word, interleaved in one flat array."""
    in_word = np.frombuffer((b" " + text + b" ").translate(_IS_WORD_BYTE), bool)
    return np.flatnonzero(in_word[1:] != in_word[:-1])


def _find_short_passages(
    documents: DataFrame, length: int, passage_words: int
) -> DataFrame:
    """Return ``origins`` and ``size`` for repeated passages of ``passage_words`` words and under ``length`` bytes."""

    def list_passages(texts: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in texts:
            boundaries = find_word_boundaries(text)
            ends = boundaries[2 * passage_words - 1 :: 2]
            starts = boundaries[: 2 * len(ends) : 2]
            is_short, starts_by_passage = ends - starts < length, defaultdict(list)
            for start, end in zip(starts[is_short].tolist(), ends[is_short].tolist()):
                starts_by_passage[text[start:end]].append(start)
            yield from (
                (key, origins, passage)
                for passage, origins in starts_by_passage.items()
            )

    passages = materialize(
        map_rows(
            documents.select(document_key(), utf8().alias("text")),
            list_passages,
            _PASSAGES_SCHEMA,
        )
    )
    repeated = (
        passages.groupBy("passage")
        .agg(F.sum(F.size("origins")).alias("count"))
        .filter("count > 1")
    )
    return lookup_join(passages, repeated, ["passage"]).select(
        "key", "origins", F.length("passage").alias("size")
    )


def _tile_passages(passages: DataFrame, tile_size: int) -> DataFrame:
    """Return the ``origins`` of ``tile_size``-byte windows that exactly cover passages of at least that ``size``."""
    last_offset = F.col("size") - tile_size
    offsets = F.array_append(
        F.sequence(F.lit(0), last_offset, F.lit(tile_size)), last_offset
    )
    origins = F.transform(
        "origins", lambda origin: F.transform(offsets, lambda offset: origin + offset)
    )
    return passages.select("key", F.flatten(origins).alias("origins"))


def merged_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, with no span nested inside another."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1)["end"] < span["start"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _find_spans_by_key(
    documents: DataFrame, length: int, passage_words: int | None
) -> DataFrame:
    bucket_size = BUCKET_SUFFIXES.get(documents.sparkSession)
    texts = documents.filter(F.octet_length("text") >= length).select(
        document_key(), utf8().alias("piece")
    )
    sort_pass = _SuffixSortPass(length, reach=length // 2)
    pieces = _find_candidate_texts(texts, sort_pass)
    match_dfs = []
    while True:
        suffixes = materialize(map_rows(pieces, sort_pass.suffixes, _SUFFIXES_SCHEMA))
        num_buckets = max(1, math.ceil(suffixes.count() / bucket_size))
        cuts_runs = num_buckets > 1 and not sort_pass.keeps_runs_whole
        sort_bucket = partial(sort_pass.sort_bucket, cuts_runs=cuts_runs)
        match_dfs.append(
            materialize(
                map_rows(
                    sort_pass.into_buckets(suffixes, num_buckets),
                    sort_bucket,
                    _MATCHES_SCHEMA,
                )
            )
        )
        if not cuts_runs:
            break
        boundary_pieces = match_dfs[-1].filter("piece IS NOT NULL")
        all_runs_fit = (
            boundary_pieces.groupBy("run").count().agg(F.max("count")).first()[0]
            <= bucket_size
        )
        sort_pass = (
            replace(sort_pass, keeps_runs_whole=True)
            if all_runs_fit
            else replace(sort_pass, reach=sort_pass.reach // 8)
        )
        pieces = boundary_pieces.select(
            "key", "origins", "piece", F.lit(None).cast("array<bigint>").alias("hashes")
        )

    repeated, tile_size = (
        reduce(DataFrame.union, match_dfs).filter("piece IS NULL"),
        length,
    )
    if passage_words and 2 * passage_words - 1 < length:
        long_passages, tile_size = (
            repeated.select("key", "origins", F.lit(length).alias("size")),
            2 * passage_words - 1,
        )
        repeated = _tile_passages(
            long_passages.union(_find_short_passages(documents, length, passage_words)),
            tile_size,
        )
    starts = F.sort_array(F.flatten(F.collect_set("origins")))
    windows = F.transform(
        starts,
        lambda start: F.struct(start.alias("start"), (start + tile_size).alias("end")),
    )
    return repeated.groupBy("key").agg(
        evaluate_once(windows, merged_spans).alias("spans")
    )


def _with_spans(
    documents: DataFrame, length: int, passage_words: int | None = None
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its repeated ``spans``."""
    if length < 2 * _RANKED_BYTES:
        raise ValueError(f"length must be at least {2 * _RANKED_BYTES} bytes")
    spans_by_key = settle(
        documents.sparkSession,
        lambda: _find_spans_by_key(documents, length, passage_words),
    )
    return join_results(documents, spans_by_key).select(
        "row", F.coalesce("spans", F.array()).alias("spans")
    )


def find_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges ``[start, end)`` covered by repeated windows.

    A window of ``length`` bytes is repeated if it also occurs at another position in any text, even an overlapping
    one. Every occurrence is marked, including the first, so duplicate rows are covered entirely.
    Windows never cross document boundaries. A null text, or one shorter than a window, has no spans.
    """
    return unpack_row(_with_spans(documents, length), spans=F.col("spans"))


def remove_spans(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``. With ``whole_characters``, also drop partial characters."""

    def concat_segments(data: Column, removed_spans: Column) -> Column:
        def align_to_character(position: Column, direction: int) -> Column:
            candidates = [
                position + direction * step
                for step in range(4 if whole_characters else 0)
            ]
            starts = [
                F.when(
                    ~F.substring(data, pos + 1, 1).between(
                        *map(F.lit, _UTF8_CONTINUATION_RANGE)
                    ),
                    pos,
                )
                for pos in candidates
            ]
            return F.coalesce(*starts, position)

        def extract_segment(start: Column, end: Column) -> Column:
            start = align_to_character(start, 1)
            end = align_to_character(end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        ends = F.array_append(removed_spans["start"].cast("array<int>"), F.length(data))
        return F.concat_ws(
            "",
            F.zip_with(
                F.array_prepend(removed_spans["end"].cast("array<int>"), 0),
                ends,
                extract_segment,
            ),
        )

    return evaluate_once(
        utf8(text),
        lambda data: evaluate_once(
            spans, lambda removed_spans: concat_segments(data, removed_spans)
        ),
    ).cast("binary")


def remove_repeats(
    documents: DataFrame, length: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``.

    If ``passage_words`` is given, repeated passages of that many whole words are also removed, regardless of byte
    length. Documents left with only whitespace are dropped. Documents without spans are returned unchanged, even if
    their text is null or blank.
    """
    has_no_spans = F.size("spans") == 0
    remaining_text = remove_spans("row.text", "spans", whole_characters=True).cast(
        "string"
    )
    retained_df = _with_spans(documents, length, passage_words).filter(
        has_no_spans | remaining_text.rlike(r"\S")
    )
    return unpack_row(
        retained_df,
        text=F.when(has_no_spans, F.col("row.text")).otherwise(remaining_text),
    )
