"""Compute longest previous factors (LPF) for a bounded set of suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _suffix_order(suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    n_suffixes, width = suffixes.shape
    suffix_column = pa.Array.from_buffers(
        pa.binary(width), n_suffixes, [None, pa.py_buffer(suffixes)]
    )
    sort_keys = [("suffix", "ascending"), ("position", "ascending")]
    return pc.sort_indices(
        pa.record_batch({"suffix": suffix_column, "position": positions}), sort_keys
    ).to_numpy()


def _lcp_array(sorted_suffixes: np.ndarray) -> np.ndarray:
    """Return the length in bytes of the longest common prefix (LCP) of each pair of adjacent suffixes."""
    is_mismatch = np.ones(
        (len(sorted_suffixes) - 1, sorted_suffixes.shape[1] + 1), bool
    )
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=is_mismatch[:, :-1])
    is_mismatch[:, :-1] |= sorted_suffixes[1:] == 0
    return is_mismatch.argmax(axis=1)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's match length with the nearest preceding suffix in sort order that has a smaller position.

    All searches advance together by pointer jumping, each tracking the minimum LCP over the range it has skipped.
    """
    pointers = np.arange(len(positions)) - 1
    match_lengths = np.concatenate([[0], lcp])
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix at a smaller position, or 0 if below ``min_length``.

    ``suffixes`` has one zero-padded row of bytes per suffix; zero bytes never match. The best earlier match is always
    the previous or next smaller position in suffix order, so only those two are checked.
    """
    lpf = np.zeros(len(suffixes), int)
    if len(suffixes) > 1:
        order = _suffix_order(suffixes, positions)
        lcp = _lcp_array(suffixes[order])
        positions = positions[order]
        prev_lengths = _match_with_previous_smaller(positions, lcp, min_length)
        next_lengths = _match_with_previous_smaller(
            positions[::-1], lcp[::-1], min_length
        )[::-1]
        lpf[order] = np.maximum(prev_lengths, next_lengths)
    return lpf
