"""Maintain the audit trail: the revision log and the versioned history of observations."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.dates import month_start
from loadledger.operators.history import observation_versions
from loadledger.operators.revisions import detect_revisions, neighbouring_pairs
from loadledger.operators.rows import distinct_days
from loadledger.sources.store import Store


def audit_revisions(
    store: Store, snapshots: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Compare one snapshot, or every snapshot, with its predecessor, then log and return the revisions.

    A date without revisions gets no partition, and a rerun overwrites the dates it covers.
    """
    if snapshot_date is None:
        store.revisions.overwrite(detect_revisions(snapshots))
        return store.revisions.read()
    dates = distinct_days(
        snapshots.filter(F.col("snapshot_date") <= snapshot_date), "snapshot_date"
    )
    date_pairs = [
        (older, newer)
        for older, newer in neighbouring_pairs(dates)
        if newer == snapshot_date
    ]
    paired_snapshots = snapshots.filter(
        F.col("snapshot_date").isin([day for pair in date_pairs for day in pair])
    )
    store.revisions.replace(
        detect_revisions(paired_snapshots, date_pairs), [snapshot_date]
    )
    return store.revisions.read([snapshot_date])


def refresh_revisions(store: Store, changed_dates: Collection[date]) -> None:
    """Incrementally update the revision log after the snapshots for ``changed_dates`` have been written.

    A changed snapshot affects its own comparison and that of its successor; only the snapshots involved are read.
    """
    date_pairs = [
        (older, newer)
        for older, newer in neighbouring_pairs(store.snapshots.partitions())
        if any(older <= day <= newer for day in changed_dates)
    ]
    stale_partitions = {*changed_dates, *(newer for _, newer in date_pairs)} & set(
        store.revisions.partitions()
    )
    if date_pairs or stale_partitions:
        snapshots = store.snapshots.read(day for pair in date_pairs for day in pair)
        store.revisions.replace(
            detect_revisions(snapshots, date_pairs), stale_partitions
        )


def compact_history(store: Store, snapshots: DataFrame) -> DataFrame:
    """Write all observation versions to the history table and return it. The snapshots are not modified."""
    store.history.overwrite(observation_versions(snapshots).select("*", month_start()))
    return store.history.read().drop("month_start")
