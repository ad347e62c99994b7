"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (VLDB 2021).

Register ``i`` stores ``1 - log_b(x)``, rounded down and clipped to 16 bits, where ``x`` is the minimum of the
exponential values sampled for ``i`` across the set's elements. Sketches are merged by taking the register-wise maximum.
The probability that corresponding registers are equal approximates the sets' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from loadledger.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)

REGISTER_TYPE = "<u2"

_BASE = 1.001
_RATE = 20
# Fixed-point scale for arrival times, so that their sums do not depend on how draws are batched.
_TICKS = 2.0**44
_JACCARD_GRID = (np.arange(100) + 0.5) / 100


def sketch_sets(
    hashes: np.ndarray, set_sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set from concatenated 64-bit element ``hashes``. Empty sets produce zeros.

    Each element's values are generated in ascending order from exponential spacings and assigned to random registers.
    Sampling stops once the element cannot lower any register's minimum, so large sets cost about one draw per element.
    """
    min_times = np.full((len(set_sizes), n_registers), np.iinfo(np.int64).max)
    set_ids = lengths_to_segment_ids(set_sizes)
    n_drawn = np.zeros(len(hashes), int)
    last_times = np.zeros(len(hashes), int)
    draws_per_round = -(-2 * n_registers // np.maximum(set_sizes, 1))
    while len(hashes):
        draw_counts = draws_per_round[set_ids]
        offsets = lengths_to_offsets(draw_counts)
        random_bits = mix64(
            np.repeat(hashes, draw_counts)
            + ranges(n_drawn, draw_counts).view(np.uint64)
            * np.uint64(0x9E3779B97F4A7C15)
        )
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2.0**40
        elapsed = lengths_to_offsets((np.log(uniform) * -_TICKS).astype(np.int64))
        arrival_times = elapsed[1:] + np.repeat(
            last_times - elapsed[offsets[:-1]], draw_counts
        )
        register_ids = ((random_bits.view(np.int64) & 0xFFFFFF) * n_registers) >> 24
        np.minimum.at(
            min_times.ravel(),
            np.repeat(set_ids * n_registers, draw_counts) + register_ids,
            arrival_times,
        )
        last_times = arrival_times[offsets[1:] - 1]
        is_active = last_times < min_times.max(axis=1)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        n_drawn = (n_drawn + draw_counts)[is_active]
        last_times = last_times[is_active]
    register_values = np.floor(
        1 - np.log(min_times / (_TICKS * n_registers * _RATE)) / np.log(_BASE)
    )
    return register_values.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of each pair of sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for each pair of sketches of non-empty sets, to within 0.005.

    The joint likelihood uses the counts of greater, smaller and equal registers, and the sizes of both sets.
    """
    n_greater = (left > right).sum(axis=1)[:, None]
    n_smaller = (left < right).sum(axis=1)[:, None]
    n_equal = left.shape[1] - n_greater - n_smaller
    left_fraction = (left_sizes / (left_sizes + right_sizes))[:, None]
    candidates = _JACCARD_GRID * np.minimum(
        left_fraction / (1 - left_fraction), (1 - left_fraction) / left_fraction
    )

    def compute_prob_greater(size_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(
            -(size_fraction - (1 - size_fraction) * candidates) * (_BASE - 1) / _BASE
        ) / np.log(_BASE)

    p_greater = compute_prob_greater(left_fraction)
    p_smaller = compute_prob_greater(1 - left_fraction)
    log_likelihood = (
        n_greater * np.log(p_greater)
        + n_smaller * np.log(p_smaller)
        + n_equal * np.log1p(-p_greater - p_smaller)
    )
    return candidates[np.arange(len(left)), log_likelihood.argmax(axis=1)]
