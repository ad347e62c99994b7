"""General-purpose column helpers."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: ColumnOrName = "value") -> Column:
    """Return true unless null, NaN or infinite. Spark sorts NaN above infinity; both bounds push down to Parquet."""
    column = as_column(column)
    return (column > -math.inf) & (column < math.inf)


def finite_or_null(column: ColumnOrName = "value") -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(column), as_column(column))


def is_one_of(column: Column, values: Iterable[str]) -> Column:
    """Test membership in comma-free ``values``. Several times faster than ``isin`` inside array and map lambdas."""
    return F.find_in_set(column, F.lit(",".join(values))) > 0


def get_last_map_value(map_column: ColumnOrName, key: str) -> Column:
    """Look up ``key`` in a map. Parsed JSON may have duplicate keys; the last value is used, as it is for structs."""
    position_from_end = F.array_position(F.reverse(F.map_keys(map_column)), key).cast(
        "int"
    )
    return F.get(F.map_values(map_column), F.size(map_column) - position_from_end)


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from an array of ``(key, value)`` entries, keeping the last value for duplicate keys."""

    def to_map(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        return F.map_from_entries(
            F.filter(
                reversed_entries,
                lambda entry, i: F.array_position(keys, entry["key"]) > i,
            )
        )

    return F.transform(F.array(F.reverse(entries)), to_map)[0]


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row.

    Catalyst inlines a projected expression into every downstream filter that uses it, but a generator
    acts as an optimisation barrier. Only one such column is allowed per ``select``.
    """
    return F.explode(F.array(expr))


def null_safe_join_conditions(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> list[Column]:
    """Build null-safe equality conditions for joining two aliased DataFrames."""
    return [
        F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
        for key in join_keys
    ]


def key_digest(key_columns: Iterable[str]) -> Column:
    """Return a fixed-size, null-safe hash of a composite key."""
    return F.unhex(F.sha2(F.to_json(F.struct(*key_columns)), 224))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string; ``lit`` would make several JVM calls per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
