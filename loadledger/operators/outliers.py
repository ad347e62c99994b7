"""Detect outliers and level shifts that a single z-score pass misses."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.operators.series import finite_values, apply_per_series
from loadledger.schemas import OUTLIER_SIGMAS

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826
# Relative tolerance for treating costs as tied; smaller differences are floating-point error.
_COST_PRECISION = 1e-12


def zscores(values: np.ndarray) -> np.ndarray:
    """Return z-scores using the sample standard deviation, or zeros if there are fewer than two distinct values."""
    if len(values) == 0 or values.min() == values.max():
        return np.zeros(len(values))
    return (values - values.mean()) / values.std(ddof=1)


def is_inlier(values: np.ndarray, sigmas: float = OUTLIER_SIGMAS) -> np.ndarray:
    """Return a boolean mask of the values that a single z-score pass does not flag as outliers."""
    return ~(np.abs(zscores(values)) > sigmas)


def series_norms(series: DataFrame) -> DataFrame:
    """Return the ``mean`` and sample standard ``deviation`` per respondent with at least two distinct finite values."""
    has_variance = F.min("value") < F.max("value")
    aggregates = F.avg("value").alias("mean"), F.when(
        has_variance, F.stddev_samp("value")
    ).alias("deviation")
    return finite_values(series).groupBy("respondent").agg(*aggregates).dropna()


def outlier_alerts(
    snapshot_sums: DataFrame, baselines: DataFrame, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Return the respondent-days whose sum in any snapshot is an outlier relative to :func:`series_norms`.

    Each alert records the first such snapshot, and is ``still_open`` if the sum is an outlier in the latest one too.
    """
    is_outlier = F.abs("zscore") > sigmas
    outlier_date = F.when(is_outlier, F.col("snapshot_date"))
    return (
        snapshot_sums.join(baselines, "respondent")
        .withColumn("zscore", F.try_divide(F.col("value") - F.col("mean"), "deviation"))
        .groupBy("respondent", "period")
        .agg(
            F.min(outlier_date).alias("raised_on"),
            F.min_by("value", outlier_date).alias("value"),
            F.min_by("zscore", outlier_date).alias("zscore"),
            F.max_by(is_outlier, "snapshot_date").alias("still_open"),
        )
        .dropna(subset="raised_on")
    )


def robust_outliers(
    series: DataFrame, key: str = "respondent", sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Detect outliers by median and median absolute deviation, which works on short series and is robust to spikes."""
    key_window = Window.partitionBy(key)
    deviation = F.col("value") - F.col("center")
    return (
        finite_values(series)
        .select(
            key,
            "period",
            "value",
            F.percentile("value", 0.5).over(key_window).alias("center"),
        )
        .withColumn(
            "spread",
            MAD_TO_SIGMA * F.percentile(F.abs(deviation), 0.5).over(key_window),
        )
        .withColumn("score", F.try_divide(deviation, "spread"))
        .filter(F.abs("score") > sigmas)
    )


def _sigma_clip(
    days: np.ndarray, values: np.ndarray, sigmas: float
) -> list[np.ndarray]:
    clip_rounds = np.zeros(len(values), dtype=np.int32)
    scores = np.zeros(len(values))
    for iteration in range(1, len(values) + 1):
        remaining = clip_rounds == 0
        scores[remaining] = zscores(values[remaining])
        is_outlier = remaining & (np.abs(scores) > sigmas)
        if not is_outlier.any():
            break
        clip_rounds[is_outlier] = iteration
    return [column[clip_rounds > 0] for column in (days, values, clip_rounds, scores)]


def iterative_sigma_clip(
    series: DataFrame, key: str = "respondent", sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Sigma-clip each series until no outliers remain, and return one row per removed value."""
    schema = "period date, value double, clip_round int, zscore double"
    return apply_per_series(series, key, partial(_sigma_clip, sigmas=sigmas), schema)


def _find_best_split(values: np.ndarray, min_days: int) -> int | None:
    """Return the split index that minimizes squared error, or ``None`` if no split reduces it by more than half."""
    if len(values) < 2 * min_days or values.min() == values.max():
        return None
    centered = values - values.mean()
    left_sizes = np.arange(min_days, len(values) - min_days + 1)
    # After centering, the left and right sums are opposites, so one cumulative sum gives the gain of every split.
    gains = (
        np.cumsum(centered)[left_sizes - 1] ** 2
        * len(values)
        / (left_sizes * (len(values) - left_sizes))
    )
    if not gains.max() > 0.5 * (centered @ centered) * (1 + _COST_PRECISION):
        return None
    return int(left_sizes[np.argmax(gains >= gains.max() * (1 - _COST_PRECISION))])


def _segment(days: np.ndarray, values: np.ndarray, min_days: int) -> list[np.ndarray]:
    inlier_mask = is_inlier(values)
    days = days[inlier_mask]
    values = values[inlier_mask]
    boundaries = [0, len(values)]
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        if split := _find_best_split(values[start:end], min_days):
            boundaries.append(start + split)
            pending += [(start, start + split), (start + split, end)]
    boundaries = np.sort(boundaries)
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    return [
        days[starts],
        days[boundaries[1:] - 1],
        counts,
        np.add.reduceat(values, starts) / counts,
    ]


def level_segments(
    series: DataFrame, key: str = "respondent", min_days: int = 28
) -> DataFrame:
    """Split each series at sustained level shifts using binary segmentation, excluding outliers."""
    schema = "segment_start date, segment_end date, days bigint, mean_demand double"
    return apply_per_series(series, key, partial(_segment, min_days=min_days), schema)
