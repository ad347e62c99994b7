"""Aggregate observations into daily sums of confirmed demand.

Snapshots overlap, and a later snapshot supersedes a day's value rather than adding to it. Rows are therefore
summed within each snapshot before the latest snapshot's sum is selected. Both steps use partial aggregation
before the shuffle, which prevents a dominant respondent or timezone from causing task skew.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import array_literal, is_finite
from loadledger.functions.dates import day_of_month_bit, month_start, week_start
from loadledger.runtime import broadcast_if_small
from loadledger.schemas import CONFIRMED, KINDS, LOOKBACK_DAYS

# Absolute tolerance for comparing two sums for the same day.
SUM_TOLERANCE = 0.001


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Return the observations with a non-null period and a finite value."""
    return observations.filter(F.col("period").isNotNull() & is_finite("value"))


def confirmed(observations: DataFrame) -> DataFrame:
    """Return the valid observations of confirmed demand. The type must match exactly."""
    return filter_valid_observations(observations).filter(F.col("type") == CONFIRMED)


def filter_confirmed_days(snapshots: DataFrame) -> DataFrame:
    """Return valid rows of all types for the days that have confirmed demand in the same snapshot."""
    join_keys = ["snapshot_date", "period"]
    confirmed_days = broadcast_if_small(
        confirmed(snapshots).select(*join_keys).distinct()
    )
    return filter_valid_observations(snapshots).join(
        confirmed_days, join_keys, "left_semi"
    )


def daily_sums(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Sum confirmed demand by snapshot, period and ``keys``. Rows with a null in any of ``keys`` are dropped."""
    valid_rows = confirmed(snapshots).dropna(subset=list(keys))
    return valid_rows.groupBy("snapshot_date", *keys, "period").agg(
        F.sum("value").alias("value")
    )


def daily_sums_by_kind(snapshots: DataFrame) -> DataFrame:
    """Compute :func:`daily_sums` by timezone and by respondent in a single scan, keyed by ``kind, name``."""
    return (
        confirmed(snapshots)
        .unpivot(["snapshot_date", "period", "value"], list(KINDS), "kind", "name")
        .dropna(subset="name")
        .groupBy("snapshot_date", "kind", "name", "period")
        .agg(F.sum("value").alias("value"), F.count("*").alias("row_count"))
    )


def _group_by_name_and_period(sums: DataFrame, *keys: str) -> GroupedData:
    """Repartition daily sums by ``keys`` and group them by ``keys`` and period.

    Rows per key are bounded by the date range, so they fit in one task, and later per-key steps need no shuffle.
    """
    return sums.repartition(*keys).groupBy(*keys, "period")


def latest(sums: DataFrame, *keys: str) -> DataFrame:
    """Return the latest snapshot's ``value`` and ``snapshot_date`` per ``keys`` and period."""
    return _group_by_name_and_period(sums, *keys).agg(
        F.max_by("value", "snapshot_date").alias("value"),
        F.max("snapshot_date").alias("snapshot_date"),
    )


def current_series(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Return the latest published daily confirmed demand, grouped by ``keys``."""
    return latest(daily_sums(snapshots, *keys), *keys)


def current_series_by_kind(snapshots: DataFrame) -> DataFrame:
    """Return the latest published daily confirmed demand per timezone and per respondent."""
    return latest(daily_sums_by_kind(snapshots), "kind", "name")


def weekly_demand(snapshots: DataFrame) -> DataFrame:
    """Sum the latest published confirmed demand per week, with distinct counts of days and respondents."""
    return (
        current_series(snapshots, "respondent")
        .groupBy(week_start(), "respondent")
        .agg(
            F.sum("value").alias("total"),
            F.bit_or(day_of_month_bit("period")).alias("day_bits"),
        )
        .groupBy("week_start")
        .agg(
            F.sum("total").alias("total"),
            F.bit_count(F.bit_or("day_bits")).cast("bigint").alias("days"),
            F.count("*").alias("respondents"),
        )
    )


def series_as_of(
    snapshots: DataFrame, as_of_dates: Iterable[date], key: str = "respondent"
) -> DataFrame:
    """Return the point-in-time series for each of ``as_of_dates``, so that past reports can be reproduced.

    A sum is valid from its snapshot until a later snapshot supersedes it, and is emitted for each as-of
    date in that interval. The snapshots are scanned once regardless of the number of dates.
    """
    dates = sorted(set(as_of_dates))
    eligible_snapshots = snapshots.filter(
        F.col("snapshot_date") <= max(dates, default=None)
    )
    restated_on = F.lead("snapshot_date").over(
        Window.partitionBy(key, "period").orderBy("snapshot_date")
    )
    effective_dates = F.filter(
        array_literal(dates, "date"),
        lambda as_of: (as_of >= F.col("snapshot_date"))
        & F.coalesce(as_of < F.col("restated_on"), F.lit(True)),
    )
    return (
        daily_sums(eligible_snapshots, key)
        .withColumn("restated_on", restated_on)
        .select(
            F.explode(effective_dates).alias("as_of"),
            key,
            "period",
            "value",
            "snapshot_date",
        )
    )


def first_vs_latest(snapshots: DataFrame, key: str = "respondent") -> DataFrame:
    """Compare first published and latest demand per ``key`` and month to measure the impact of revisions."""
    return (
        _group_by_name_and_period(daily_sums(snapshots, key), key)
        .agg(
            F.min_by("value", "snapshot_date").alias("first"),
            F.max_by("value", "snapshot_date").alias("latest"),
        )
        .groupBy(key, month_start())
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.abs(F.col("latest") - F.col("first")) > SUM_TOLERANCE).alias(
                "revised_days"
            ),
            F.sum("first").alias("first_total"),
            F.sum("latest").alias("latest_total"),
        )
        .withColumn("latest_ratio", F.try_divide("latest_total", "first_total"))
    )


def publication_delay(
    snapshots: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize each respondent's delay, in days, between a period and its first published confirmed demand."""
    delay = F.col("delay")
    return (
        confirmed(snapshots)
        .dropna(subset="respondent")
        .groupBy("respondent", "period")
        .agg(F.min(F.datediff("snapshot_date", "period")).alias("delay"))
        .groupBy("respondent")
        .agg(
            F.count("*").alias("days"),
            F.count_if(delay <= 0).alias("same_day"),
            F.count_if(delay > lookback_days).alias("beyond_window"),
            F.avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
