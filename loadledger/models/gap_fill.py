"""Impute missing values using each series' weekly seasonality instead of plain linear interpolation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import finite_or_null
from loadledger.operators.analytics import with_weekday_factor
from loadledger.operators.cleaning import complete_calendar, with_interpolation_columns
from loadledger.operators.series import series_window, finite_values

# Inclusive day-of-month range that is masked for evaluation.
MASKED_DAYS = (10, 14)
# The level at the edge of a gap is the median over this many days on either side.
_EDGE_DAYS = 2


def _median(values: Column) -> Column:
    """Return the median of an array that is sorted with nulls last."""
    count = F.size(F.array_compact(values))
    return (
        F.get(values, F.floor((count - 1) / 2).cast("int"))
        + F.get(values, F.floor(count / 2).cast("int"))
    ) / 2


def fill_gaps(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Return one imputed row for each day that lacks a finite value but has values before and after it.

    ``estimate`` is computed by removing the weekday effect, interpolating between robust level estimates
    at the edges of the gap, and reapplying the weekday effect. ``linear`` is the plain linear
    interpolation. Other columns of ``series`` pass through without affecting the estimates.
    """
    window = series_window(key)
    dense_series = complete_calendar(
        series.withColumn("value", finite_or_null("value")), key
    )
    factor = F.when(F.col("weekday_factor") > 0, F.col("weekday_factor")).otherwise(1.0)
    nearby = [
        F.lead("adjusted", offset).over(window)
        for offset in range(-_EDGE_DAYS, _EDGE_DAYS + 1)
    ]
    is_gap_edge = F.col("value").isNotNull() & (
        nearby[_EDGE_DAYS - 1].isNull() | nearby[_EDGE_DAYS + 1].isNull()
    )
    levels = (
        with_weekday_factor(dense_series, key)
        .withColumn("adjusted", F.col("value") / factor)
        .withColumn(
            "level",
            F.when(is_gap_edge, _median(F.sort_array(F.array(*nearby), asc=False))),
        )
    )
    interpolated = with_interpolation_columns(
        with_interpolation_columns(levels, key).withColumnRenamed("line", "linear"),
        key,
        of="level",
    )
    return interpolated.filter(F.isnull("value") & F.col("linear").isNotNull()).select(
        *(name for name in series.columns if name != "value"),
        "linear",
        F.coalesce(finite_or_null(F.col("line") * factor), "linear").alias("estimate"),
    )


def fill_masked_days(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Mask ``MASKED_DAYS`` of every month and run :func:`fill_gaps`, keeping the masked value as ``actual``."""
    is_masked = F.dayofmonth("period").between(*MASKED_DAYS)
    value = F.col("value")
    value_columns = F.when(~is_masked, value).alias("value"), F.when(
        is_masked, value
    ).alias("actual")
    return fill_gaps(finite_values(series).select(key, "period", *value_columns), key)
