"""In-memory sorting for a single bucket of suffixes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from barflow.llm.tasks import is_run_start


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix, using Bentley and Sedgewick's three-way radix quicksort.

    Each partition is split into rows less than, equal to and greater than a pivot token, and only the equal rows
    advance to their next token. All partitions are split in one step, so the loop runs once per recursion level.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(tokens))
    positions = order.copy()
    partition_ids = np.zeros_like(order)
    depth = np.zeros_like(order)
    while len(positions):
        starts = np.flatnonzero(is_run_start(partition_ids))
        sizes = np.diff(starts, append=len(positions))
        token = tokens[order[positions], depth]
        pivot = np.repeat(token[starts + rng.integers(sizes)], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(starts)), sizes)
            + (token >= pivot)
            + (token > pivot)
        )

        permutation = np.argsort(partition_ids, kind="stable")
        order[positions] = order[positions[permutation]]
        partition_ids = partition_ids[permutation]
        depth = (depth + (token == pivot))[permutation]
        is_unsorted = (np.bincount(partition_ids)[partition_ids] > 1) & (
            depth < tokens.shape[1]
        )
        positions = positions[is_unsorted]
        partition_ids = partition_ids[is_unsorted]
        depth = depth[is_unsorted]
    return order


def sort_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort short strings, and the longest common prefix (LCP) array for that order.

    Each LCP entry is the number of leading bytes a string shares with its predecessor.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = (lengths.max() // 8 + 2) * 8
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    # Each token is eight bytes. The last one stores the length to distinguish padding from real zero bytes.
    tokens = padded.view(">u8").astype(np.uint64)
    tokens[:, -1] = lengths
    order = multikey_quicksort(tokens)

    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return order, np.concatenate([[0], lcp])
