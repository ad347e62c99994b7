"""Daily job: build dated snapshots, the revision log and both series from landed responses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.jobs.audit import refresh_revisions
from loadledger.jobs.series import upsert_runs
from loadledger.jobs.series_files import merge_runs
from loadledger.runtime import cached, run_in_parallel
from loadledger.schemas import GOOD
from loadledger.sources.responses import (
    find_invalid_records,
    get_latest_good_responses,
    get_rejected_responses,
    parse_responses,
    build_snapshot_rows,
)
from loadledger.sources.store import Store


def _filter_by_run_dates(
    responses: DataFrame, run_dates: Sequence[date] | None
) -> DataFrame:
    return (
        responses
        if run_dates is None
        else responses.filter(F.col("run_date").isin(list(run_dates)))
    )


def build_snapshots(
    store: Store, responses: DataFrame, run_dates: Sequence[date] | None = None
) -> list[date]:
    """Write one snapshot covering all types for each run with a good response, and return those run dates.

    ``responses`` must contain every landed response for the runs. If ``run_dates`` is ``None``, all runs are
    processed. A rerun overwrites only its own partition. Rejected responses are written to ``rejected_responses``.
    """
    with cached(
        parse_responses(_filter_by_run_dates(responses, run_dates), keep_extras=True)
    ) as parsed:
        has_good_by_run = dict(
            parsed.groupBy("run_date").agg(F.bool_or(F.col("status") == GOOD)).collect()
        )
        snapshot_dates = sorted(
            run_date for run_date, has_good in has_good_by_run.items() if has_good
        )
        run_in_parallel(
            store.spark,
            lambda: store.snapshots.replace(
                build_snapshot_rows(get_latest_good_responses(parsed, "run_date")),
                snapshot_dates,
            ),
            lambda: store.rejected_responses.replace(
                get_rejected_responses(parsed), has_good_by_run
            ),
        )
    return snapshot_dates


def quarantine_records(
    store: Store, responses: DataFrame, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Quarantine records with invalid types or keys, along with the reason, and return those of the selected runs."""
    store.rejected_records.replace(
        find_invalid_records(_filter_by_run_dates(responses, run_dates)),
        run_dates or (),
    )
    return store.rejected_records.read(run_dates)


def run_daily_ingest(
    store: Store,
    responses: DataFrame,
    run_dates: Sequence[date] | None = None,
    series_folder: str | None = None,
) -> DataFrame:
    """Ingest one run or a backlog of runs in a single pass, and return both series as stored.

    Every step is idempotent, so the job can be restarted after an interruption at any point. A rerun with new
    responses produces the same tables as if the first attempt had received them. If ``series_folder`` is set, the
    runs are also merged into its files.
    """
    existing_dates = set(store.snapshots.partitions())
    snapshot_dates = build_snapshots(store, responses, run_dates)
    # An empty snapshot leaves no record of whether it overwrote another, so always treat it as a rerun.
    empty_runs = set(snapshot_dates).difference(store.snapshots.partitions())
    rerun_dates = sorted(existing_dates.intersection(snapshot_dates) | empty_runs)
    run_in_parallel(
        store.spark,
        lambda: refresh_revisions(store, snapshot_dates),
        lambda: upsert_runs(store, snapshot_dates, rerun_dates),
    )
    if series_folder:
        merge_runs(
            store.snapshots.read(run_dates), series_folder, empty_runs=empty_runs
        )
    return store.read_series()
