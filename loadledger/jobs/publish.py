"""Publish snapshots and the revision log as dated CSV files that any tool can open."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import (
    is_one_of,
    map_from_entries_keep_last,
    get_last_map_value,
)
from loadledger.operators.revisions import neighbouring_pairs
from loadledger.schemas import OBSERVATION_KEY
from loadledger.sources.dated_csv import (
    read_dated_csv,
    read_wide_csv,
    write_dated_csv,
    write_wide_csv,
)
from loadledger.sources.store import Store

# Common extra source fields that are published as dedicated columns.
NAMED_EXTRAS = ("respondent-name", "value-units")

_SIDES = ("old", "new")


def _extra_fields_json(extras_column: str) -> Column:
    other_fields = F.map_filter(
        extras_column, lambda field, _: ~is_one_of(field, NAMED_EXTRAS)
    )
    return F.nullif(F.to_json(other_fields), F.lit("{}"))


def publish_revisions(
    store: Store, output_path: str, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Write revisions for ``run_dates`` (default: all) to ``<output_path>/revisions`` and return all published rows.

    Every source field has an ``_old`` and a ``_new`` version. Fields without a dedicated column are serialised as a
    JSON object in ``other_fields``. The run after each selected run is also republished, because a rerun changes the
    baseline for its revisions. Dates without revisions have no file.
    """
    snapshot_dates = store.snapshots.partitions()
    publish_dates = set(
        snapshot_dates + store.revisions.partitions()
        if run_dates is None
        else run_dates
    )
    publish_dates |= {
        next_date
        for previous_date, next_date in neighbouring_pairs(snapshot_dates)
        if previous_date in publish_dates
    }
    revisions = store.revisions.read(publish_dates).select(
        "revision_date",
        "previous_date",
        *OBSERVATION_KEY,
        *(f"value_{side}" for side in _SIDES),
        *(
            get_last_map_value(f"extras_{side}", field).alias(
                f"{field.replace('-', '_')}_{side}"
            )
            for field in NAMED_EXTRAS
            for side in _SIDES
        ),
        *(f"note_{side}" for side in _SIDES),
        *(
            _extra_fields_json(f"extras_{side}").alias(f"other_fields_{side}")
            for side in _SIDES
        ),
    )
    write_dated_csv(
        revisions,
        f"{output_path}/revisions",
        "revision_date",
        publish_dates - set(store.revisions.partitions()),
    )
    return read_dated_csv(store.spark, f"{output_path}/revisions", revisions.schema)


def publish_snapshots(
    snapshots: DataFrame, output_path: str, snapshot_date: date | None = None
) -> DataFrame:
    """Write one snapshot (default: all) to ``<output_path>/snapshots`` and return all published rows."""
    output_df = snapshots.select("snapshot_date", *OBSERVATION_KEY, "value", "note")
    if snapshot_date is not None:
        output_df = output_df.filter(F.col("snapshot_date") == snapshot_date)
    empty_dates = (
        [snapshot_date] if snapshot_date is not None and output_df.isEmpty() else []
    )
    write_dated_csv(output_df, f"{output_path}/snapshots", "snapshot_date", empty_dates)
    return read_dated_csv(
        snapshots.sparkSession, f"{output_path}/snapshots", output_df.schema
    )


def publish_full_snapshots(
    snapshots: DataFrame, output_path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Write snapshots for ``dates`` (default: all) to ``<output_path>/archive``, with one column per source field.

    Returns all published rows. Additional fields, including ``note``, are returned in the ``extras`` map column.
    """
    extra_entries = F.array(
        F.struct(F.lit("note").alias("key"), F.col("note").alias("value"))
    )
    if "extras" in snapshots.columns:
        extra_entries = F.coalesce(
            F.concat(F.map_entries("extras"), extra_entries), extra_entries
        )
    output_df = (
        snapshots
        if dates is None
        else snapshots.filter(F.col("snapshot_date").isin(list(dates)))
    )
    output_df = output_df.select(
        "snapshot_date",
        *OBSERVATION_KEY,
        "value",
        map_from_entries_keep_last(extra_entries).alias("extras"),
    )
    write_wide_csv(output_df, f"{output_path}/archive", "snapshot_date", dates or ())
    return read_wide_csv(
        snapshots.sparkSession,
        f"{output_path}/archive",
        output_df.schema,
        "snapshot_date",
    )
