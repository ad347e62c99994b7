"""Parse source strings into dates and numbers, with stricter validation than Spark's casts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.functions.columns import ColumnOrName, as_column

# A plain cast would also accept "2025-1", "2025-01-02T03", "12d", "0x1p3" and "NaN".
_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_day(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_invalid_date(text: ColumnOrName) -> Column:
    """Return true if ``text`` is non-null and not a valid ``yyyy-MM-dd`` date."""
    return as_column(text).isNotNull() & parse_day(text).isNull()


def require_day(text: ColumnOrName) -> Column:
    """Like :func:`parse_day`, but fail the query on invalid input. Nulls are preserved."""
    parse_error = F.raise_error(F.concat(F.lit("Not a yyyy-MM-dd date: "), text))
    return F.when(as_column(text).isNotNull(), F.coalesce(parse_day(text), parse_error))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal as a double, or return null. Surrounding whitespace, sign and exponent are allowed."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when((F.abs(number) < math.inf) & text.rlike(_DECIMAL_PATTERN), number)
