"""Distinguish reporting faults from real changes in demand.

A real deviation, such as one caused by a cold spell, also appears in correlated peer series. A fault does not. The
other common fault is a flatline: a feed that is stuck on one value. Each has its own score, and analyst reviews, where
available, are used to fit the thresholds at which a day is flagged as a fault.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.models.baseline import seasonal_terms
from loadledger.models.packing import pack_series, unpack_series
from loadledger.models.similarity import VECTOR_COLUMNS, nearest_peers, unit_vector
from loadledger.operators.outliers import MAD_TO_SIGMA
from loadledger.operators.rows import stack
from loadledger.operators.series import apply_per_series
from loadledger.runtime import checkpointed

_MIN_VALUES = 28
_LEVEL_WINDOW = 29
# Relative deviations above this are ignored when selecting peers and computing their median.
_PLAUSIBLE_DEVIATION = 0.5
# Floor on the robust standard deviation, so that noise in a nearly constant series is not flagged as a fault.
_MIN_SPREAD = 0.01
# Candidate thresholds form a log-spaced grid from 1 to 256 with this many steps per doubling.
_STEPS_PER_DOUBLING = 4
_THRESHOLD_STEPS = 8 * _STEPS_PER_DOUBLING + 1
# Regularisation: the extra reviews a threshold must classify correctly to justify doubling or halving its default.
_REVIEWS_PER_DOUBLING = 2


class FaultThresholds(NamedTuple):
    """The absolute ``score`` and the ``stuck_score`` at or above which a day is flagged as a fault."""

    score: float = 6.0
    stuck_score: float = 8.0


def _local_level(log_values: np.ndarray) -> np.ndarray:
    return (
        pd.Series(log_values)
        .rolling(_LEVEL_WINDOW, center=True, min_periods=1)
        .median()
        .to_numpy()
    )


def _estimate_expected_values(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fit weekday and seasonal effects by least squares on log values, then add a rolling median of the residuals.

    Falls back to the overall median if the series is too short to fit.
    """
    is_positive = values > 0
    if is_positive.sum() < _MIN_VALUES:
        return np.full(len(days), np.median(values) or np.nan)
    terms = seasonal_terms(days)
    log_values = np.log(values[is_positive])
    abs_residuals = np.abs(log_values - _local_level(log_values))
    inlier_mask = abs_residuals <= np.quantile(abs_residuals, 0.98)
    centred = log_values - np.median(log_values)
    seasonal = (
        terms
        @ np.linalg.lstsq(
            terms[is_positive][inlier_mask], centred[inlier_mask], rcond=1e-2
        )[0]
    )
    return np.exp(
        seasonal
        + np.interp(
            days, days[is_positive], _local_level(log_values - seasonal[is_positive])
        )
    )


def _fit_series(days: np.ndarray, values: np.ndarray) -> list[list]:
    """Return one row for a series: its values, expected values, relative deviations and vector for peer search."""
    expected = _estimate_expected_values(days, values)
    deviations = values / expected - 1
    rounded_deviations = deviations.round(9)
    is_plausible = np.abs(rounded_deviations) <= _PLAUSIBLE_DEVIATION
    vector = unit_vector(days[is_plausible], rounded_deviations[is_plausible])
    series_columns = [
        [pack_series(days, values)],
        [expected],
        [pack_series(days, deviations)],
    ]
    return [*series_columns, *(column or [None] for column in vector)]


def _stuck_scores(values: np.ndarray) -> np.ndarray:
    """Score each consecutive repeat by the negative log-probability of a run that long in this series."""
    is_repeat = np.diff(values, prepend=np.nan) == 0
    run_ids = np.cumsum(~is_repeat) - 1
    repeats_per_run = np.bincount(run_ids, is_repeat)
    repeat_probability = (np.count_nonzero(repeats_per_run) + 1) / (
        len(repeats_per_run) + 1
    )
    return np.log(1 / repeat_probability) * repeats_per_run[run_ids] * is_repeat


def _score_series(group: pa.Table, key: str) -> pa.Table:
    """Score one series from its own fitted row and the deviations of its peers."""
    group = group.sort_by("is_peer")
    (days, values), expected = (
        unpack_series(group["values"][0].as_py()),
        group["expected"][:1].to_numpy()[0],
    )
    peer_deviations = np.full((len(group), len(days)), np.nan)
    for row, (peer_days, deviations) in zip(
        peer_deviations, map(unpack_series, group["swings"][1:].to_pylist())
    ):
        _, target_indices, peer_indices = np.intersect1d(
            days, peer_days, assume_unique=True, return_indices=True
        )
        row[target_indices] = deviations[peer_indices]
    peer_deviations = np.sort(
        np.where(
            np.abs(peer_deviations) <= _PLAUSIBLE_DEVIATION, peer_deviations, np.nan
        ),
        axis=0,
    )
    num_peers = np.isfinite(peer_deviations).sum(axis=0)
    peer_median = np.take_along_axis(
        peer_deviations, np.stack([(num_peers - 1) // 2, num_peers // 2]), axis=0
    ).mean(axis=0)

    residuals = values / expected - 1 - np.nan_to_num(peer_median)
    score = residuals / np.maximum(
        MAD_TO_SIGMA * np.median(np.abs(residuals)), _MIN_SPREAD
    )
    metrics = {
        "value": values,
        "expected": expected,
        "peer_swing": peer_median,
        "score": score,
    }
    metrics["stuck_score"] = _stuck_scores(values)
    key_columns = {
        key: pa.repeat(group[key][0], len(days)),
        "period": pa.array(days, pa.date32()),
    }
    return pa.table(
        key_columns
        | {name: pa.array(metric, from_pandas=True) for name, metric in metrics.items()}
    )


def flag_faults(scores: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Add ``is_fault``, which is true where either score reaches its threshold."""
    is_fault = (F.abs("score") >= thresholds.score) | (
        F.col("stuck_score") >= thresholds.stuck_score
    )
    return scores.withColumn("is_fault", is_fault)


def anomaly_scores(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Score every finite value for deviation not explained by its peers, and for stuck readings.

    ``expected`` is estimated from the series' own weekday, season and level. ``peer_swing`` is the median relative
    deviation of its peers that day, and ``score`` is the residual in robust standard deviations. A series too short to
    fit is compared with its median; if that is 0, the deviation is undefined and ``score`` is null. ``stuck_score``
    grows with the length of a run of equal values, and faster for series that rarely repeat. ``is_fault`` uses the
    default :class:`FaultThresholds`.
    """
    fitted_schema = (
        f"values binary, expected array<double>, swings binary, {VECTOR_COLUMNS}"
    )
    fitted = checkpointed(apply_per_series(series, key, _fit_series, fitted_schema))
    # A series is a candidate only inside its own blocks, so no peer can become a hot join key.
    peers = nearest_peers(fitted.dropna(subset="vector"), key).select(key, "peer")
    deviations = fitted.select(F.col(key).alias("peer"), "swings")
    peer_rows = peers.join(deviations.hint("merge"), "peer").select(
        key, "swings", F.lit(True).alias("is_peer")
    )
    target_rows = fitted.select(
        key, "values", "expected", F.lit(False).alias("is_peer")
    )
    metrics_schema = "value double, expected double, peer_swing double, score double, stuck_score double"
    scores = (
        stack(target_rows, peer_rows)
        .dropna(subset=key)
        .groupBy(key)
        .applyInArrow(
            lambda group: _score_series(group, key),
            f"{key} string, period date, {metrics_schema}",
        )
    )
    return flag_faults(scores, FaultThresholds())


def fit_thresholds(
    scores: DataFrame, reviews: DataFrame, key: str = "respondent"
) -> FaultThresholds:
    """Find the thresholds that misclassify the fewest ``reviews`` whose ``verdict`` is ``fault`` or ``real``.

    Reviewed days are binned into a fixed 2D histogram of both scores, and only that is collected to the driver. With
    few or no reviews, the thresholds stay near their defaults.
    """
    raw_bins = (
        F.floor(_STEPS_PER_DOUBLING * F.log2(F.abs(name)))
        for name in FaultThresholds._fields
    )
    bins = [
        F.least(F.greatest(raw_bin, F.lit(-1)), F.lit(_THRESHOLD_STEPS - 1)) + 1
        for raw_bin in raw_bins
    ]
    net_faults = F.count_if(F.col("verdict") == "fault") - F.count_if(
        F.col("verdict") == "real"
    )
    histogram = np.zeros((_THRESHOLD_STEPS + 1, _THRESHOLD_STEPS + 1))
    for *bin_indices, net_count in (
        scores.join(reviews, [key, "period"]).groupBy(*bins).agg(net_faults).collect()
    ):
        histogram[*bin_indices] = net_count

    grid = 2 ** (np.arange(_THRESHOLD_STEPS) / _STEPS_PER_DOUBLING)
    # Up to a constant, the error count is fault verdicts minus real verdicts among the days below both thresholds.
    loss = histogram.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    loss += _REVIEWS_PER_DOUBLING * np.add.outer(
        *(np.abs(np.log2(grid / default)) for default in FaultThresholds())
    )
    return FaultThresholds(
        *grid[list(np.unravel_index(loss.argmin(), loss.shape))].tolist()
    )


def reviewed_anomaly_scores(
    series: DataFrame, reviews: DataFrame, key: str = "respondent"
) -> DataFrame:
    """Return :func:`anomaly_scores` with thresholds fitted to ``reviews``. About one key in five is ``held_out``."""
    scores = checkpointed(anomaly_scores(series, key))
    held_out = F.crc32(F.col(key).cast("binary")) % 5 == 0
    return flag_faults(
        scores, fit_thresholds(scores, reviews.filter(~held_out), key)
    ).withColumn("held_out", held_out)
