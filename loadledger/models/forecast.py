"""Short-term forecasts: a series' recent level times its weekday factors, both estimated with medians."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import finite_or_null
from loadledger.functions.dates import PLACEHOLDER_DATE
from loadledger.operators.analytics import with_weekday_factor
from loadledger.operators.series import date_bounds, finite_values

HORIZON_DAYS = 14
# A series is active if it has at least _ACTIVE_VALUES values in the _ACTIVE_DAYS days up to the cutoff.
_ACTIVE_VALUES, _ACTIVE_DAYS = 28, 56
# Daily decay factor for the recent deviation from the baseline, which is mostly caused by weather.
_DEVIATION_DECAY = 0.8


def forecast(
    series: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    key: str = "respondent",
) -> DataFrame:
    """Return a ``forecast`` for each active series and each of the ``horizon_days`` after ``cutoff``.

    Weekday factors are fitted on all rows up to the cutoff; later rows are not used. The level decays from the
    three-day median towards the two-week median. Using medians makes it robust to spikes and zeros.
    """
    age_days = F.datediff(F.lit(cutoff), "period")
    history = finite_values(series).filter(F.col("period") <= cutoff)
    factor = F.when(F.col("weekday_factor") > 0, F.col("weekday_factor")).otherwise(1.0)

    def median_level(window_days: int) -> Column:
        return F.percentile(
            F.when(age_days < window_days, F.col("value") / factor), 0.5
        )

    baseline_level = F.coalesce(median_level(14), median_level(_ACTIVE_DAYS))
    factors = (
        F.max(F.when(F.weekday("period") == weekday, F.col("weekday_factor")))
        for weekday in range(7)
    )
    fitted = (
        with_weekday_factor(history.select(key, "period", "value"), key)
        .groupBy(key)
        .agg(
            F.count_if(age_days < _ACTIVE_DAYS).alias("values"),
            baseline_level.alias("settled"),
            F.coalesce(median_level(3), baseline_level).alias("recent"),
            F.array(*factors).alias("factors"),
            F.max_by("value", "period").alias("last_value"),
        )
        .filter(F.col("values") >= _ACTIVE_VALUES)
    )
    expected_level = F.col("settled") + (F.col("recent") - F.col("settled")) * F.pow(
        _DEVIATION_DECAY, -age_days
    )
    estimate = expected_level * F.coalesce(
        F.col("factors")[F.weekday("period")], F.lit(1.0)
    )
    forecast_dates = F.sequence(
        F.lit(cutoff + timedelta(1)), F.lit(cutoff + timedelta(horizon_days))
    )
    return fitted.withColumn("period", F.explode(forecast_dates)).select(
        key,
        "period",
        F.coalesce(finite_or_null(estimate), "last_value").alias("forecast"),
    )


def backtest(
    series: DataFrame, horizon_days: int = HORIZON_DAYS, key: str = "respondent"
) -> DataFrame:
    """Hold out the table's last ``horizon_days`` and join each :func:`forecast` to its ``actual`` value."""
    valid_rows = finite_values(series)
    cutoff = (
        date_bounds(valid_rows).first()["max_date"] or PLACEHOLDER_DATE
    ) - timedelta(horizon_days)
    holdout = valid_rows.filter(F.col("period") > cutoff).select(
        key, "period", F.col("value").alias("actual")
    )
    return forecast(series, cutoff, horizon_days, key).join(
        holdout, [key, "period"], "left"
    )
