"""Clean daily series: add missing dates, mask outliers and interpolate.

Every step uses a window partitioned by series, so any chain of steps needs only one shuffle and each
series is processed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import finite_or_null, sum_or_zero
from loadledger.functions.dates import month_start
from loadledger.operators.series import (
    series_window,
    repartition_by_series,
    date_bounds,
    full_series_window,
)
from loadledger.schemas import OUTLIER_SIGMAS


def date_spine(series: DataFrame, *keys: str) -> DataFrame:
    """Generate one row per calendar day from each series' first period to its last."""
    return date_bounds(series, *keys).select(
        *keys, F.explode(F.sequence("min_date", "max_date")).alias("period")
    )


def complete_calendar(series: DataFrame, *keys: str) -> DataFrame:
    """Add a row for each missing day in a series' date range, with nulls in all but the keys and period.

    Each row is exploded to cover the missing days after it, which avoids a join with a date spine. The
    query fails if a series has a duplicate period.
    """
    next_period = F.col("_following")
    duplicate_error = F.raise_error(
        F.concat_ws(" ", F.lit("A series repeats a period:"), *keys, "period")
    )
    last_day = F.when(next_period == F.col("period"), duplicate_error).otherwise(
        F.coalesce(next_period - 1, "period")
    )
    is_original = F.col("_day") == F.col("period")
    data_columns = [c for c in series.columns if c not in (*keys, "period")]
    return (
        repartition_by_series(series, *keys)
        .withColumn("_following", F.lead("period").over(series_window(*keys)))
        .withColumn("_day", F.explode(F.sequence("period", last_day)))
        .select(
            *keys,
            F.col("_day").alias("period"),
            *(F.when(is_original, F.col(c)).alias(c) for c in data_columns),
        )
    )


def flag_missing(series: DataFrame) -> DataFrame:
    """Replace non-finite values with null, and flag rows with a null value as ``is_missing``."""
    return series.withColumn("value", finite_or_null("value")).withColumn(
        "is_missing", F.isnull("value")
    )


def with_zscore(
    series: DataFrame, *keys: str, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Add each value's ``zscore`` within its series, and set ``is_outlier`` where ``abs(zscore) > sigmas``.

    The mean and sample standard deviation use all finite values, including the one being scored. A series
    with fewer than two distinct values gets null z-scores.
    """
    window = full_series_window(*keys)
    value = F.col("value")
    has_variance = F.min(value).over(window) < F.max(value).over(window)
    zscore = F.when(
        has_variance,
        F.try_divide(
            value - F.avg(value).over(window), F.stddev_samp(value).over(window)
        ),
    )
    return (
        repartition_by_series(series, *keys)
        .withColumn("value", finite_or_null("value"))
        .withColumn("zscore", F.nanvl(zscore, F.lit(None)))
        .withColumn("is_outlier", F.coalesce(F.abs("zscore") > sigmas, F.lit(False)))
    )


def mask_outliers(
    series: DataFrame, *keys: str, sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Replace outliers with null in a single pass, keeping all rows and adding ``value_raw`` and ``is_outlier``."""
    masked_columns = {
        "value_raw": F.col("value"),
        "value": F.when(~F.col("is_outlier"), F.col("value")),
    }
    return (
        with_zscore(series, *keys, sigmas=sigmas)
        .withColumns(masked_columns)
        .drop("zscore")
    )


def with_interpolation_columns(
    series: DataFrame, *keys: str, of: str = "value"
) -> DataFrame:
    """Add forward-filled and linearly interpolated values for the column named by ``of``.

    ``last_known`` is the last non-null value on or before the row. ``line`` interpolates by date between
    that value and the next non-null value after the row; it is null unless both exist.
    """
    window = series_window(*keys)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    # ``lead`` with IGNORE NULLS runs in linear time, while an unbounded following frame would be quadratic.
    endpoint_columns = {
        "last_known": F.last(of, ignorenulls=True).over(running_window),
        "_from": F.last("_known_on", ignorenulls=True).over(running_window),
        "_next": F.expr(f"lead({of}) IGNORE NULLS").over(window),
        "_until": F.expr("lead(_known_on) IGNORE NULLS").over(window),
    }
    slope = (F.col("_next") - F.col("last_known")) / F.datediff("_until", "_from")
    return (
        repartition_by_series(series, *keys)
        .withColumn("_known_on", F.when(F.col(of).isNotNull(), F.col("period")))
        .withColumns(endpoint_columns)
        .withColumn("line", F.col("last_known") + slope * F.datediff("period", "_from"))
        .drop("_known_on", "_from", "_next", "_until")
    )


def interpolate(series: DataFrame, *keys: str) -> DataFrame:
    """Fill nulls by linear interpolation. Trailing nulls are forward-filled; leading nulls stay null.

    ``action`` records which of the three cases applied, and is null for rows that already had a value.
    """
    action = (
        F.when(F.col("value").isNotNull(), None)
        .when(F.col("line").isNotNull(), "interpolated")
        .when(F.col("last_known").isNotNull(), "carried_forward")
        .otherwise("left_null")
    )
    filled_columns = {
        "value": F.coalesce("value", "line", "last_known"),
        "action": action,
    }
    return (
        with_interpolation_columns(series, *keys)
        .withColumns(filled_columns)
        .drop("line", "last_known")
    )


def clean_series(
    series: DataFrame, key: str = "respondent", sigmas: float = OUTLIER_SIGMAS
) -> DataFrame:
    """Return each series with one row per day, with missing days and outliers flagged and interpolated."""
    masked = mask_outliers(series.select(key, "period", "value"), key, sigmas=sigmas)
    return interpolate(complete_calendar(masked, key), key).select(
        key,
        "period",
        "value",
        "value_raw",
        F.isnull("value_raw").alias("is_missing"),
        F.coalesce("is_outlier", F.lit(False)).alias("is_outlier"),
        "action",
    )


def cleaning_log(cleaned: DataFrame, key: str = "respondent") -> DataFrame:
    """Return one row per day flagged by :func:`clean_series`, with the ``issue`` and the ``action`` taken."""
    issue = F.when(F.col("is_missing"), "missing").otherwise("outlier").alias("issue")
    return cleaned.dropna(subset="action").select(
        key, "period", issue, "action", "value_raw", "value"
    )


def cleaning_effect_by_month(cleaned: DataFrame) -> DataFrame:
    """Compare monthly demand before and after :func:`clean_series`, with counts of missing and outlier days."""
    return cleaned.groupBy(month_start()).agg(
        sum_or_zero("value_raw").alias("raw_total"),
        sum_or_zero("value").alias("clean_total"),
        F.count_if("is_missing").alias("missing_days"),
        F.count_if("is_outlier").alias("outlier_days"),
    )
