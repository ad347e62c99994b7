"""Calendar arithmetic on date columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.functions.columns import ColumnOrName, as_column

# Maps each report granularity to its truncation unit. Weeks run from Monday to Sunday.
TIME_GROUPS = {"Daily": None, "Weekly": "week", "Monthly": "month", "Yearly": "year"}
# Placeholder for the latest date of an empty table; any date would give the same empty result.
PLACEHOLDER_DATE = date(2000, 1, 1)


def day_literal(day: date | None) -> Column:
    """Build a date literal. Unlike ``lit``, it is typed when null and handles extreme years such as 0001."""
    return F.lit(day and str(day)).cast("date")


def check_time_group(time_group: str) -> None:
    """Raise ``ValueError`` unless ``time_group`` is a supported granularity."""
    if time_group not in TIME_GROUPS:
        raise ValueError(
            f"Unknown time group {time_group!r}; choose one of {', '.join(TIME_GROUPS)}"
        )


def bucket_start(day: ColumnOrName, time_group: str) -> Column:
    """Truncate ``day`` to the start of its daily, weekly, monthly or yearly bucket."""
    check_time_group(time_group)
    unit = TIME_GROUPS[time_group]
    return F.trunc(day, unit) if unit else as_column(day)


def bucket_start_by_row(day: ColumnOrName, time_group: ColumnOrName) -> Column:
    """Apply :func:`bucket_start` with the granularity read from a column; return null for an unknown granularity."""
    return F.coalesce(
        *(
            F.when(as_column(time_group) == grain, bucket_start(day, grain))
            for grain in TIME_GROUPS
        )
    )


def week_start(day: ColumnOrName = "period") -> Column:
    """Return the Monday of the week containing ``day``, aliased as ``week_start``."""
    return bucket_start(day, "Weekly").alias("week_start")


def month_start(day: ColumnOrName = "period") -> Column:
    """Return the first day of the month containing ``day``, aliased as ``month_start``."""
    return bucket_start(day, "Monthly").alias("month_start")


def day_of_month_bit(day: ColumnOrName) -> Column:
    """Return a bitmask with one bit set for the day of the month.

    Within a week or month, ``bit_count(bit_or(...))`` over this mask counts distinct days without an
    extra shuffle.
    """
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)


def window_start(run_date: ColumnOrName, lookback_days: int) -> Column:
    """Return the first day of the fetch window for a run on ``run_date``."""
    return F.date_sub(run_date, lookback_days)


def in_fetch_window(
    period: ColumnOrName, run_date: ColumnOrName, lookback_days: int
) -> Column:
    """Return true if ``period`` is ``run_date`` or one of the ``lookback_days`` days before it."""
    return as_column(period).between(
        window_start(run_date, lookback_days), as_column(run_date)
    )
