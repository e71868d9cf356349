"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a hash select one of 256 buckets. Each bucket stores its minimum hash as a small floating-point number:
the leading zero count and the ten bits after the first set bit. Empty buckets are densified by copying the first
non-empty bucket in a fixed per-bucket random order, so that LSH bands match as often for small sets as for large ones.

Each register has 16 bits: densified flag (1), leading zero count (5) and mantissa (10).
"""

from __future__ import annotations

import numpy as np

from barflow.llm.tasks import is_run_start, mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

_MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15
_DONOR_RANK = (
    (mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)) >> 48)
    .astype(np.uint16)
    .reshape(BUCKETS, -1)
)
# A hash with z leading zeros, read as a fraction, lies between edges z and z + 1.
_BIN_EDGES = 0.5 ** np.arange(_MAX_LEADING_ZEROS + 2)


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build the sketch registers for a set, given as a non-empty array of 64-bit hashes in ascending order."""
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.intp)
    is_bucket_min = is_run_start(buckets)
    filled = buckets[is_bucket_min]
    fraction, exponent = np.frexp(
        (hashes[is_bucket_min] << BUCKET_BITS >> 11 | 1) / 2.0**53
    )
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    encoded = np.minimum(-exponent, _MAX_LEADING_ZEROS) << _MANTISSA_BITS | mantissa

    registers = np.full(BUCKETS, _DENSIFIED_FLAG, REGISTER_DTYPE)
    registers[filled] = encoded
    empty = registers == _DENSIFIED_FLAG
    registers[empty] = (
        encoded[_DONOR_RANK[empty].take(filled, axis=1).argmin(axis=1)]
        | _DENSIFIED_FLAG
    )
    return registers


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching non-empty registers between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed with rate ``size / BUCKETS``. Two minima collide
    if they fall into the same mantissa step, and the step size halves with each leading zero.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    combined_rates = rate + other_rates
    bin_probabilities = np.diff(np.exp(-np.outer(combined_rates, _BIN_EDGES)), axis=1)
    return (
        BUCKETS
        * rate
        * other_rates
        / combined_rates
        * (bin_probabilities @ _BIN_EDGES[1:])
        / (1 << _MANTISSA_BITS)
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of several others, correcting for random collisions."""
    filled = registers < _DENSIFIED_FLAG
    matches = np.count_nonzero((other_registers == registers) & filled, axis=1)
    union_counts = np.count_nonzero(
        (other_registers < _DENSIFIED_FLAG) | filled, axis=1
    )
    return (matches - expected_collisions(size, other_sizes)) / union_counts
