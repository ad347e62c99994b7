"""Estimate each series' expected demand with a least-squares fit of trend, weekday and seasonality."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from loadledger.operators.outliers import is_inlier
from loadledger.operators.series import apply_per_series

YEAR_DAYS = 365.25


def seasonal_terms(days: np.ndarray) -> np.ndarray:
    """Build the design matrix: seven weekday indicators, a linear trend, and annual and semi-annual Fourier terms."""
    angle = 2 * np.pi * days / YEAR_DAYS
    fourier_terms = [
        trig_fn(harmonic * angle) for harmonic in (1, 2) for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack(
        [np.eye(7)[days % 7], (days - days.mean()) / YEAR_DAYS, *fourier_terms]
    )


def _fit_baseline(
    days: np.ndarray, values: np.ndarray, min_days: int
) -> list[np.ndarray]:
    train_mask = is_inlier(values)
    if train_mask.sum() < min_days:
        return [days[:0], values[:0], train_mask[:0], values[:0]]
    terms = seasonal_terms(days)
    weights = np.linalg.lstsq(terms[train_mask], values[train_mask], rcond=None)[0]
    is_known_weekday = np.isin(days % 7, days[train_mask] % 7)
    return [
        days,
        values,
        train_mask,
        np.where(is_known_weekday, terms @ weights, np.nan),
    ]


def seasonal_baseline(
    series: DataFrame, key: str = "respondent", min_days: int = 365
) -> DataFrame:
    """Return every finite value with the ``expected`` value from its series' model.

    Outliers are scored but excluded from training (``trained`` is false). A series with fewer than ``min_days``
    inliers is too short to estimate seasonality and produces no rows.
    """
    schema = "period date, value double, trained boolean, expected double"
    return apply_per_series(
        series, key, partial(_fit_baseline, min_days=min_days), schema
    )
