"""Find each point's nearest codebook entry with few exact distances, using LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the difference between a point's and an entry's distances to any pivot is a lower bound on
the distance between them. Entries are evaluated in ascending order of that bound, until the next bound exceeds the
best distance found. Bounds are floats with a margin for rounding error; the final comparison uses exact integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DISTANCE_TYPE = "<f4"

# Several times the relative error of a bound, which is the difference of two single-precision distances.
_MARGIN = 2.0**-20
_PIVOT_RADIUS_FACTOR = 8


class NearestEntries(NamedTuple):
    """Each point's nearest entry and squared distance to it, and the total number of exact distance evaluations."""

    entries: np.ndarray
    errors: np.ndarray
    evaluations: int


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("...d,...d->...", differences, differences)


def choose_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Choose ``n_pivots`` pivots far outside ``points``, each in the direction least parallel to the previous ones.

    A pivot only measures the separation of two points along its own direction, so opposite pivots would be redundant.
    """
    centroid = points.mean(axis=0)
    offsets = np.vstack([np.eye(points.shape[1]), points - centroid])
    norms = np.linalg.norm(offsets, axis=1)
    directions = offsets[norms > 0] / norms[norms > 0, None]
    selected = [0]
    while len(selected) < n_pivots:
        selected.append(
            np.abs(directions @ directions[selected].T).max(axis=1).argmin()
        )
    return centroid + _PIVOT_RADIUS_FACTOR * norms.max() * directions[selected]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    return np.sqrt(_squared_distances(points[..., None, :], pivots)).astype(
        DISTANCE_TYPE
    )


def nearest_entries(
    points: np.ndarray,
    to_pivots: np.ndarray,
    entries: np.ndarray,
    from_pivots: np.ndarray,
) -> NearestEntries:
    """Assign ``points`` to their nearest ``entries``, given the :func:`pivot_distances` of both.

    Ties go to the lower index.
    """
    lower_bounds = np.zeros((len(points), len(entries)), DISTANCE_TYPE)
    for point_distances, entry_distances in zip(
        to_pivots.T, np.ascontiguousarray(from_pivots.T)
    ):
        np.maximum(
            lower_bounds,
            np.abs(point_distances[:, None] - entry_distances),
            out=lower_bounds,
        )
    margins = _MARGIN * (to_pivots.max(axis=1) + from_pivots.max())

    nearest = np.zeros(len(points), np.int64)
    errors = np.full(len(points), np.iinfo(np.int64).max)
    active = np.arange(len(points))
    candidates = lower_bounds.argmin(axis=1)
    evaluations = 0
    while len(active):
        candidate_errors = _squared_distances(points[active], entries[candidates])
        best_errors = errors[active]
        is_better = (candidate_errors < best_errors) | (
            (candidate_errors == best_errors) & (candidates < nearest[active])
        )
        nearest[active[is_better]], errors[active[is_better]] = (
            candidates[is_better],
            candidate_errors[is_better],
        )
        evaluations += len(active)

        lower_bounds[active, candidates] = np.inf
        candidates = lower_bounds[active].argmin(axis=1)
        can_improve = lower_bounds[active, candidates] - margins[active] <= np.sqrt(
            errors[active]
        )
        active = active[can_improve]
        candidates = candidates[can_improve]
    return NearestEntries(nearest, errors, evaluations)
