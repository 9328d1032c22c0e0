"""HyperMinHash sketches (Yu and Weber, 2017): MinHash values in floating-point encoding.

The first 8 bits of a hash select one of 256 buckets. Each bucket's minimum hash is compressed into
a 16-bit register that stores only the leading-zero count and the 10 bits after the leading one.
"""

from __future__ import annotations

import numpy as np

from showtally.llm.batches import RaggedArray
from showtally.llm.words import mix64

NUM_BUCKETS = 256
MANTISSA_BITS = 10

# Maximum probability that two sets exactly at the similarity threshold share no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_VALUE_BITS = 48


def compute_registers(hash_sets: RaggedArray) -> np.ndarray:
    """Return one row of registers per sorted set of hashes, with 0 for an empty bucket."""
    buckets = RaggedArray(hash_sets.values >> np.uint64(56), hash_sets.offsets)
    min_hashes = hash_sets.where(buckets.changes())
    values = (min_hashes.values >> np.uint64(56 - _VALUE_BITS)) & np.uint64(
        2**_VALUE_BITS - 1
    )
    fractions, bit_lengths = np.frexp(np.maximum(values, 1).astype(np.float64))
    leading_zeros = _VALUE_BITS - bit_lengths
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(hash_sets.lengths), NUM_BUCKETS), np.uint16)
    indices = min_hashes.owners(), min_hashes.values >> np.uint64(56)
    registers[indices] = (leading_zeros + 1) << MANTISSA_BITS | mantissas
    return registers


def choose_band_width(threshold: float) -> int:
    """Return the largest band width, in registers, that satisfies ``MAX_FALSE_NEGATIVE_RATE``."""
    valid_widths = (
        w
        for w in range(1, 33)
        if (1 - threshold**w) ** (NUM_BUCKETS // w) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH key per sketch and band of ``width`` registers. Keys differ across bands."""
    num_bands = NUM_BUCKETS // width
    banded = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), width, num_bands
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for position in range(width):
        keys = mix64(keys ^ banded[:, position])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe order.

    This gives small sets the same per-bucket collision probability as large sets of equal
    similarity, instead of matching just because both buckets are empty (Shrivastava, 2017).
    """
    probe_order = np.argsort(
        mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64)).reshape(NUM_BUCKETS, -1)
    ).T
    tagged = registers.astype(np.uint32) | np.arange(NUM_BUCKETS, dtype=np.uint32) << 16
    densified = tagged.copy()
    sketch_idx, bucket_idx = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in probe_order:
        if not len(sketch_idx):
            break
        densified[sketch_idx, bucket_idx] = fill_values = tagged[
            sketch_idx, source_buckets[bucket_idx]
        ]
        still_empty = fill_values.astype(np.uint16) == 0
        sketch_idx = sketch_idx[still_empty]
        bucket_idx = bucket_idx[still_empty]
    return densified


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a given bucket, for each set size."""
    upper_bounds = 0.5 ** np.arange(_VALUE_BITS + 1) / NUM_BUCKETS
    return np.diff(np.exp(np.outer(set_sizes, np.log1p(-upper_bounds))), axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    leading_zero_probs: np.ndarray,
    query: int,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's estimated Jaccard similarity to the query, and the buckets used.

    The second array counts the buckets that are non-empty in either sketch. Different minimum
    hashes can produce equal registers, so the expected number of such collisions is subtracted.
    """
    query_registers = registers[query]
    candidate_registers = registers[candidates]
    buckets_used = np.count_nonzero(candidate_registers | query_registers, axis=1)
    matches = buckets_used - np.count_nonzero(
        candidate_registers != query_registers, axis=1
    )
    expected_collisions = (
        leading_zero_probs[candidates]
        @ leading_zero_probs[query]
        * NUM_BUCKETS
        / 2**MANTISSA_BITS
    )
    return (matches - expected_collisions) / np.maximum(buckets_used, 1), buckets_used
