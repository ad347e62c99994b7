"""Upsert daily totals into a stored series."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.schemas import SERIES_ENTRY_SCHEMA, SNAPSHOT

_ENTRY_COLUMNS = ("value", "snapshot_date", "source")
_STATE_COLUMNS = (*_ENTRY_COLUMNS, "fallback")


def merge_series(
    stored: DataFrame, incoming: DataFrame, *key: str, in_pieces: bool = False
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, returning each row with its ``value_before`` and the ``action`` taken.

    Both inputs have one row per ``key`` and period, with ``value``, ``snapshot_date`` and ``source``.
    The later snapshot takes precedence, a null snapshot date counts as oldest, and ties go to the incoming row.
    No rows are deleted, so repeating or reordering merges produces the same values.

    For values from a daily run, ``fallback`` holds the latest entry from any other source, for :func:`roll_back_runs`.

    Set ``in_pieces`` when a source delivers a snapshot in multiple batches. An incoming total with the same
    source and snapshot date as the stored total is then added to it.
    """
    old, new = F.col("old"), F.col("new")
    if "fallback" not in stored.columns:
        stored = stored.withColumn(
            "fallback", F.lit(None).cast(f"struct<{SERIES_ENTRY_SCHEMA}>")
        )

    def select_entry_struct(
        df: DataFrame, alias: str, *passthrough_cols: str
    ) -> DataFrame:
        return df.select(
            *key, "period", F.struct(*_ENTRY_COLUMNS).alias(alias), *passthrough_cols
        )

    def is_not_older_than(entry: Column) -> Column:
        return F.coalesce(
            new["snapshot_date"] >= entry["snapshot_date"],
            entry["snapshot_date"].isNull(),
        )

    def resolve_field(field: str) -> Column:
        return F.when(use_incoming, new[field]).otherwise(old[field]).alias(field)

    use_incoming = new.isNotNull() & is_not_older_than(old)
    fallback = F.when(old["source"] != SNAPSHOT, old).otherwise(F.col("fallback"))
    fallback = F.when(
        (new["source"] != SNAPSHOT) & is_not_older_than(fallback), new
    ).otherwise(fallback)
    value = resolve_field("value")
    if in_pieces:
        is_same_snapshot = (new["snapshot_date"] == old["snapshot_date"]) & (
            new["source"] == old["source"]
        )
        value = F.when(is_same_snapshot, old["value"] + new["value"]).otherwise(value)
    action = (
        F.when(old.isNull(), "inserted")
        .when(~use_incoming, "kept")
        .when(value.eqNullSafe(old["value"]), "unchanged")
        .otherwise("updated")
    )
    return (
        select_entry_struct(stored, "old", "fallback")
        .join(select_entry_struct(incoming, "new"), [*key, "period"], "full")
        .select(
            *key,
            "period",
            value.alias("value"),
            old["value"].alias("value_before"),
            resolve_field("snapshot_date"),
            resolve_field("source"),
            F.when(resolve_field("source") == SNAPSHOT, fallback).alias("fallback"),
            action.alias("action"),
        )
    )


def is_from_runs(run_dates: Collection[date]) -> Column:
    """Return a predicate matching stored rows whose value came from one of the given daily runs."""
    return (F.col("source") == SNAPSHOT) & F.col("snapshot_date").isin(list(run_dates))


def roll_back_runs(stored: DataFrame, run_dates: Collection[date]) -> DataFrame:
    """Roll back the given daily runs, restoring each affected row to its ``fallback`` or dropping it if it has none."""
    needs_rollback = is_from_runs(run_dates)
    restored = {
        field: F.when(needs_rollback, F.col("fallback")[field]).otherwise(F.col(field))
        for field in _ENTRY_COLUMNS
    }
    restored["fallback"] = F.when(~needs_rollback, F.col("fallback"))
    return stored.filter(~needs_rollback | F.col("fallback").isNotNull()).withColumns(
        restored
    )


def restatements(stored: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the days where ``current`` differs from ``stored``, with the new ``state`` and the old one as ``amends``."""
    before = stored.select(key, "period", F.struct(*_STATE_COLUMNS).alias("amends"))
    after = current.select(
        key, "period", "month_start", F.struct(*_STATE_COLUMNS).alias("state")
    )
    return after.join(before, [key, "period"]).filter(F.col("state") != F.col("amends"))


def apply_restatements(
    stored: DataFrame, restatements_df: DataFrame, key: str
) -> DataFrame:
    """Apply restatements to a stored series. Each applies only if the stored row still matches its ``amends`` state."""
    joined = stored.withColumn("amends", F.struct(*_STATE_COLUMNS)).join(
        restatements_df.drop("month_start"), [key, "period", "amends"], "left"
    )
    state = F.coalesce("state", "amends")
    return joined.withColumns({field: state[field] for field in _STATE_COLUMNS}).select(
        stored.columns
    )
