"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def near_duplicates(
    documents: Sequence[tuple[int, str | None]],
) -> list[tuple[int, int, int, bool]]:
    """Return each document's ID, shingle count, component ID and keep flag, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in documents}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if (
            4 * min(len(shingle_sets[a]), len(shingle_sets[b]))
            >= 3 * max(len(shingle_sets[a]), len(shingle_sets[b]))
            > 0
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= 75 * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    )


def find_repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte spans covered by windows that occur more than once across all texts."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + window_size])
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    result = []
    for data in encoded:
        covered = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if counts[hash(data[start : start + window_size])] > 1:
                covered[start : start + window_size] = b"x" * window_size
        result.append([match.span() for match in re.finditer(b"x+", covered)])
    return result


def outside(text: str | None, spans: Sequence[tuple[int, int]]) -> list[bytes]:
    """Return the byte segments of ``text`` that lie outside ``spans``."""
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def compute_text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count the words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
