"""Exact inner-product search in score windows, by branch and bound on vertically decomposed vectors.

Implements BOND (de Vries, Mamoulis, Nes and Kersten, 2002). A block stores each dimension as a column. Columns are
scanned in descending order of absolute query weight, so the unread dimensions can contribute less and less. Column
minima and maxima bound that contribution, and a row is pruned from the candidate bitmap once it cannot reach the top k
of any window.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Below this candidate density, gathering individual values is cheaper than scanning whole columns.
_SPARSE_FRACTION = 1 / 16
_LAST_STEP_DIMENSIONS = 4


def _fastest_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents integers up to ``max_sum`` exactly."""
    return (
        np.float32 if max_sum < 2**24 else np.float64 if max_sum < 2**52 else np.int64
    )


class ColumnBlock:
    """Columnar integer ``vectors``, searchable by any row of ``queries``. ``values_read`` counts the values scanned."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray):
        self._extremes = np.stack([vectors.min(axis=0), vectors.max(axis=0)])
        max_sum = (
            np.abs(queries) @ np.abs(self._extremes).max(axis=0).astype(float)
        ).max()
        self._columns = np.ascontiguousarray(vectors.T, _fastest_exact_dtype(max_sum))
        # Early bounds are too loose to prune, so each step reads half of the remaining dimensions.
        remaining_dims = [len(self._columns)]
        while remaining_dims[-1] > _LAST_STEP_DIMENSIONS:
            remaining_dims.append(remaining_dims[-1] // 2)
        self._steps = list(
            pairwise(
                remaining_dims[0] - remaining for remaining in [*remaining_dims, 0]
            )
        )
        self.values_read = 0

    def _read(self, dimensions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.values_read += len(dimensions) * len(rows)
        is_full_scan = len(rows) == self._columns.shape[1]
        return (
            self._columns[dimensions]
            if is_full_scan
            else self._columns[np.ix_(dimensions, rows)]
        )

    def best_in_windows(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        windows: Sequence[tuple[int, int]],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` rows of the ``candidates`` bitmap, with their scores, for each inclusive score window.

        Results are sorted by descending score, with ties going to the lower row index.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        weights = query[order].astype(self._columns.dtype)
        contribution_bounds = np.sort(self._extremes[:, order] * query[order], axis=0)
        rows, partial_scores = np.arange(len(candidates)), np.zeros(
            len(candidates), weights.dtype
        )
        for start, stop in self._steps:
            if np.count_nonzero(candidates) < _SPARSE_FRACTION * self._columns.shape[1]:
                rows, partial_scores, candidates = (
                    rows[candidates],
                    partial_scores[candidates],
                    candidates[candidates],
                )
            partial_scores += weights[start:stop] @ self._read(order[start:stop], rows)
            tail_min, tail_max = contribution_bounds[:, stop:].sum(axis=1).tolist()
            narrowed_windows = []
            is_feasible = np.zeros_like(candidates)
            for low, high in windows:
                # Raise the lower bound to the k-th highest worst-case score of rows guaranteed to be in the window.
                guaranteed = partial_scores[
                    candidates
                    & (partial_scores >= low - tail_min)
                    & (partial_scores <= high - tail_max)
                ]
                if len(guaranteed) >= k:
                    low = int(np.partition(guaranteed, -k)[-k]) + tail_min
                narrowed_windows.append((low, high))
                is_feasible |= (partial_scores >= low - tail_max) & (
                    partial_scores <= high - tail_min
                )
            windows, candidates = narrowed_windows, candidates & is_feasible

        ranked = np.flatnonzero(candidates)[
            np.argsort(-partial_scores[candidates], kind="stable")
        ]
        rows, scores = rows[ranked], partial_scores[ranked].astype(np.int64)
        top_k_per_window = (
            np.flatnonzero((scores >= low) & (scores <= high))[:k]
            for low, high in windows
        )
        return [(rows[top_k], scores[top_k]) for top_k in top_k_per_window]
