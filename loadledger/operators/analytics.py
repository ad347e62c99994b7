"""Descriptive statistics for daily series. Only finite values are used, and missing values are not imputed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.dates import month_start
from loadledger.operators.report import daily_totals
from loadledger.operators.series import (
    series_window,
    repartition_by_series,
    finite_values,
    full_series_window,
)


def _earliest_peak_date() -> Column:
    return F.min(F.struct(-F.col("value"), "period"))["period"]


def rolling_demand(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Compute rolling statistics over the trailing 7 and 28 calendar days, and the day-over-day change."""
    numbered = finite_values(series).withColumn("day", F.unix_date("period"))
    window = Window.partitionBy(key).orderBy("day")
    window_7d = window.rangeBetween(-6, 0)
    window_28d = window.rangeBetween(-27, 0)
    has_previous_day = F.lag("day").over(window) == F.col("day") - 1
    return numbered.select(
        key,
        "period",
        "value",
        F.avg("value").over(window_7d).alias("mean_7d"),
        F.avg("value").over(window_28d).alias("mean_28d"),
        F.max("value").over(window_28d).alias("peak_28d"),
        F.count("*").over(window_28d).alias("days_28d"),
        F.when(has_previous_day, F.col("value") - F.lag("value").over(window)).alias(
            "day_change"
        ),
    )


def year_over_year(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Compare each month's mean daily demand with the same month of the prior year."""
    month_number = F.year("month_start") * 12 + F.month("month_start")
    yoy_window = Window.partitionBy(key).orderBy("month_number").rangeBetween(-12, -12)
    prior_columns = {
        "prior_days": F.max("days").over(yoy_window),
        "prior_mean": F.max("mean_demand").over(yoy_window),
    }
    return (
        finite_values(series)
        .groupBy(key, month_start())
        .agg(F.count("*").alias("days"), F.avg("value").alias("mean_demand"))
        .withColumn("month_number", month_number)
        .withColumns(prior_columns)
        .withColumn("growth_ratio", F.try_divide("mean_demand", "prior_mean"))
        .drop("month_number")
    )


def monthly_key_figures(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Compute the total, mean, peak and load factor (mean / peak) per series and month."""
    return (
        finite_values(series)
        .groupBy(key, month_start())
        .agg(
            F.sum("value").alias("total_demand"),
            F.avg("value").alias("avg_daily_demand"),
            F.max("value").alias("peak_demand"),
            _earliest_peak_date().alias("peak_date"),
        )
        .withColumn(
            "load_factor",
            F.when(
                F.col("peak_demand") > 0,
                F.col("avg_daily_demand") / F.col("peak_demand"),
            ),
        )
    )


def coincident_peak(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Return each month's day of highest total demand, with every series' value and share on that day."""
    # One row per calendar month, so it is safe to broadcast.
    monthly_peaks = (
        daily_totals(series)
        .groupBy(month_start())
        .agg(
            _earliest_peak_date().alias("peak_date"),
            F.max("value").alias("system_peak"),
        )
    )
    return (
        finite_values(series)
        .select(key, "period", "value", month_start())
        .join(F.broadcast(monthly_peaks), "month_start")
        .groupBy("month_start", key, "peak_date", "system_peak")
        .agg(
            F.sum(F.when(F.col("period") == F.col("peak_date"), F.col("value"))).alias(
                "value"
            )
        )
        .withColumn("share_pct", F.try_divide(100 * F.col("value"), "system_peak"))
    )


def weekly_decomposition(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Decompose each series into a centered seven-day ``trend`` and a ``weekday_factor``, and seasonally adjust it."""
    return with_weekday_factor(
        finite_values(series).select(key, "period", "value"), key
    )


def with_weekday_factor(series: DataFrame, key: str) -> DataFrame:
    """Add ``trend``, ``weekday_factor`` and ``adjusted``. Rows with a null value also get their weekday's factor.

    The trend requires values on all seven days. The factor is the median value-to-trend ratio where the trend
    is positive.
    """
    window = series_window(key)
    # Seven rows form a full week if the first and last are six days apart. Any null value makes the sum null.
    week_values = [F.lead("value", offset).over(window) for offset in range(-3, 4)]
    is_full_week = (
        F.datediff(F.lead("period", 3).over(window), F.lag("period", 3).over(window))
        == 6
    )
    ratio = F.when(F.col("trend") > 0, F.col("value") / F.col("trend"))
    # Compute all seven medians over the full series window, because partitioning by weekday would add a sort.
    weekday = F.weekday("period")
    factors = [
        F.percentile(F.when(weekday == day, ratio), 0.5).over(full_series_window(key))
        for day in range(7)
    ]
    return (
        repartition_by_series(series, key)
        .withColumn("trend", F.when(is_full_week, sum(week_values) / len(week_values)))
        .withColumn("weekday_factor", F.get(F.array(*factors), weekday))
        .withColumn("adjusted", F.try_divide("value", "weekday_factor"))
    )
