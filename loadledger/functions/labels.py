"""Format report values for display. Numbers are rounded half to even, and nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.functions.columns import ColumnOrName, as_column


def number_label(number: ColumnOrName) -> Column:
    """Format ``1234567.5`` as ``1,234,568``, normalising ``-0`` to ``0``."""
    return F.format_number(F.rint(number) + 0.0, 0)


def demand_label(number: ColumnOrName) -> Column:
    """Format ``1234567.5`` as ``1,234,568 MW``."""
    return F.concat(number_label(number), F.lit(" MW"))


def percent_label(percent: ColumnOrName) -> Column:
    """Format ``18.25`` as ``18.2%``."""
    return F.concat(
        F.call_function("format_number", as_column(percent), F.lit("0.0")), F.lit("%")
    )


def day_label(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return as_column(day).cast("string")
