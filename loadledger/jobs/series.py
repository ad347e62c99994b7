"""Maintain the store's two series tables: initial import, upserts and retention."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.dates import month_start
from loadledger.operators.demand import current_series_by_kind
from loadledger.operators.rows import distinct_days, stack
from loadledger.operators.series import date_bounds, select_kind
from loadledger.operators.upsert import (
    is_from_runs,
    merge_series,
    restatements,
    roll_back_runs,
)
from loadledger.runtime import checkpointed, checkpointed_with, run_in_parallel
from loadledger.schemas import ADOPTED, BACKFILL, KINDS, SNAPSHOT
from loadledger.sources.store import SeriesTable, Store
from loadledger.sources.versioned import StreamBatch

RETENTION_DAYS = 365


class SeriesUpdates(NamedTuple):
    """Daily sums to merge, with the periods they affect and the daily runs they replace.

    Bulk loads skip change detection: they fill whole months, so finding unchanged ones costs as much as writing them.
    """

    rows: DataFrame
    periods: list[date]
    replaced_runs: Sequence[date] = ()
    is_bulk: bool = False

    @classmethod
    def of(cls, daily_sums: DataFrame, source: str) -> SeriesUpdates:
        """Checkpoint ``daily_sums``, which must have a ``snapshot_date`` column, and tag the rows with ``source``."""
        checkpointed_df, period_strings = checkpointed_with(
            daily_sums, F.collect_set("period").cast("array<string>")
        )
        periods = sorted(map(date.fromisoformat, period_strings))
        return cls(
            checkpointed_df.withColumn("source", F.lit(source)),
            periods,
            is_bulk=source == BACKFILL,
        )

    @property
    def months(self) -> list[date]:
        """The sorted start dates of the affected months."""
        return sorted({period.replace(day=1) for period in self.periods})


def _is_in_dates(column: str, dates: Collection[date]) -> Column:
    return F.expr(
        f"{column} IN ({', '.join(f'DATE {str(day)!r}' for day in sorted(dates))})"
        if dates
        else "false"
    )


def merge_into(
    table: SeriesTable, updates: SeriesUpdates, batch: StreamBatch | None = None
) -> None:
    """Merge ``updates`` into a series table, joining only affected days and rewriting only changed month partitions.

    The sums in a streaming ``batch`` may cover only part of a snapshot. Each batch is applied exactly once.
    """
    if not (months := set(updates.months)):
        return
    current_df = table.read_current(months)
    is_affected = _is_in_dates("period", updates.periods)
    affected_df = current_df.filter(is_affected)
    if updates.replaced_runs:
        affected_df = roll_back_runs(affected_df, updates.replaced_runs)
    merged_df = merge_series(
        affected_df, updates.rows, table.key, in_pieces=batch is not None
    ).select("*", month_start())

    changed_months = months
    if months.intersection(table.partitions()) and not (
        updates.replaced_runs or updates.is_bulk
    ):
        month_if_changed = F.when(
            F.col("action").isin("inserted", "updated"), F.col("month_start")
        )
        merged_df, month_strings = checkpointed_with(
            merged_df, F.collect_set(month_if_changed).cast("array<string>")
        )
        changed_months = set(map(date.fromisoformat, month_strings))
    result_df = stack(current_df.filter(~is_affected), merged_df)

    # Commit the batch even if no month changed; otherwise a replay would add its sums on top of their own restatement.
    if changed_months or batch:
        table.replace(
            result_df.filter(_is_in_dates("month_start", changed_months)),
            changed_months,
            batch,
        )
    if (unchanged_months := months - changed_months) or months.intersection(
        table.restatements.partitions()
    ):
        restated_df = restatements(
            table.read(unchanged_months),
            result_df.filter(_is_in_dates("month_start", unchanged_months)),
            table.key,
        )
        table.restatements.replace(restated_df, months, batch)


def _merge_into_both_series(
    store: Store, updates: SeriesUpdates, batch: StreamBatch | None = None
) -> SeriesUpdates:
    def merge_kind(kind: str) -> None:
        merge_into(
            store.series[kind],
            updates._replace(rows=select_kind(updates.rows, kind)),
            batch,
        )

    run_in_parallel(store.spark, *(partial(merge_kind, kind) for kind in KINDS))
    return updates


def upsert_sums(
    store: Store, daily_sums: DataFrame, source: str, batch: StreamBatch | None = None
) -> SeriesUpdates:
    """Merge ``(kind, name, period, value, snapshot_date)`` rows into both series."""
    return _merge_into_both_series(store, SeriesUpdates.of(daily_sums, source), batch)


def upsert_runs(
    store: Store, run_dates: Sequence[date], rerun_dates: Sequence[date]
) -> None:
    """Upsert the stored snapshots for ``run_dates`` into both series. Those for ``rerun_dates`` replace earlier ones.

    A sum that is missing from a rerun is retracted. The row falls back to the sum from the latest other snapshot, then
    to the imported or backfilled value, and is deleted if neither exists.
    """
    updates = SeriesUpdates.of(
        current_series_by_kind(store.snapshots.read(run_dates)), SNAPSHOT
    )
    if rerun_dates:
        join_keys = ["kind", "name", "period"]
        restated_df = updates.rows.select(
            *join_keys, F.col("snapshot_date").alias("restated_on")
        )
        previous_df = (
            store.read_series()
            .filter(is_from_runs(rerun_dates))
            .join(restated_df, join_keys, "left")
        )
        stale_keys = checkpointed(
            previous_df.filter(
                "restated_on IS NULL OR restated_on < snapshot_date"
            ).select(join_keys)
        )
        if stale_periods := distinct_days(stale_keys, "period"):
            fallback_sums = current_series_by_kind(
                store.snapshots.read().filter(F.col("period").isin(stale_periods))
            )
            daily_sums = stack(
                updates.rows.join(stale_keys, join_keys, "left_anti"),
                fallback_sums.join(stale_keys, join_keys, "left_semi"),
            )
            affected_periods = sorted({*updates.periods, *stale_periods})
            updates = SeriesUpdates(
                checkpointed(daily_sums).withColumn("source", F.lit(SNAPSHOT)),
                affected_periods,
                rerun_dates,
            )
    _merge_into_both_series(store, updates)


def init_store_from_series(
    store: Store, series: DataFrame, kinds: Sequence[str] = KINDS
) -> None:
    """Start a store from ``(kind, name, period, value)`` series that were kept elsewhere.

    Days that the store already has stay as they are, so adopting again undoes nothing.
    """

    def import_kind(kind: str) -> None:
        table = store.series[kind]
        new_df = select_kind(series, kind).join(
            table.read(), [kind, "period"], "left_anti"
        )
        table.append(
            new_df.select(
                kind, "period", "value", F.lit(ADOPTED).alias("source"), month_start()
            )
        )

    run_in_parallel(store.spark, *(partial(import_kind, kind) for kind in kinds))


def upsert_snapshots(store: Store, snapshots: DataFrame) -> DataFrame:
    """Upsert a backlog of complete snapshots into both series.

    Returns every row of the series with ``value_before`` and the ``action`` that the merge took on it.
    """
    previous_df = store.read_series()
    updates = upsert_sums(store, current_series_by_kind(snapshots), SNAPSHOT)
    is_affected = _is_in_dates("month_start", updates.months)
    merged_df = merge_series(
        previous_df.filter(is_affected), updates.rows, "kind", "name"
    )
    # Merging with an empty DataFrame needs no join, which avoids shuffling the rest of the history.
    unaffected_df = merge_series(
        previous_df.filter(~is_affected), updates.rows.limit(0), "kind", "name"
    )
    return merged_df.unionByName(unaffected_df).drop("fallback")


def apply_retention(
    store: Store, kind: str = "respondent", retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Commit a new series table version with only the ``retention_days`` calendar days ending on its latest period.

    Only the month partition containing the cutoff is rewritten, and the previous version stays readable. Returns
    ``removed_rows``, ``kept_rows`` and ``first_kept`` for each series name.
    """
    if retention_days < 1:
        raise ValueError("At least one day must be kept")
    table = store.series[kind]
    previous_df = table.read()
    months = table.partitions()
    cutoff_date = None
    if months:
        cutoff_date = date_bounds(table.read(months[-1:])).first()[
            "max_date"
        ] - timedelta(retention_days - 1)
        cutoff_month_df = table.read([cutoff_date.replace(day=1)]).filter(
            F.col("period") >= cutoff_date
        )
        table.replace(
            cutoff_month_df, [month for month in months if month <= cutoff_date]
        )
    expired_df = previous_df.filter(F.col("period") < cutoff_date).select(kind)
    return (
        stack(expired_df, table.read().select(kind, "period"))
        .groupBy(kind)
        .agg(
            F.count_if(F.isnull("period")).alias("removed_rows"),
            F.count("period").alias("kept_rows"),
            F.min("period").alias("first_kept"),
        )
    )
