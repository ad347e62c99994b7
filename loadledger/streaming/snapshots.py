"""Streaming jobs that process incoming snapshot rows.

Rows may arrive in any order, and a snapshot may span any number of micro-batches. Each stream
converges to the same tables that a batch job over all the rows would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadledger.functions.dates import week_start
from loadledger.jobs.series import SeriesUpdates, merge_into, upsert_sums
from loadledger.operators.demand import (
    confirmed,
    current_series,
    current_series_by_kind,
    daily_sums,
    filter_valid_observations,
)
from loadledger.operators.history import first_and_latest
from loadledger.operators.outliers import outlier_alerts, series_norms
from loadledger.operators.report import key_figures
from loadledger.operators.revisions import (
    added_revisions,
    detect_revisions,
    neighbouring_pairs,
)
from loadledger.operators.rows import distinct_days, stack
from loadledger.runtime import checkpointed
from loadledger.schemas import KINDS, OBSERVATION_KEY, OUTLIER_SIGMAS
from loadledger.sources.store import Store
from loadledger.sources.versioned import StreamBatch
from loadledger.streaming.runner import start


def _select_demand_rows(snapshots: DataFrame, *group_columns: str) -> DataFrame:
    """Select the input for a sum by ``group_columns``. Only filters before ``foreachBatch`` are pushed down."""
    return confirmed(snapshots).select(
        "snapshot_date", "period", *group_columns, "type", "value"
    )


def start_ingest(
    snapshots: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming snapshots into both series, so that late or corrected days replace earlier sums."""

    def process_batch(rows: DataFrame, batch: StreamBatch) -> None:
        upsert_sums(store, current_series_by_kind(rows), batch.stream, batch)

    return start(
        _select_demand_rows(snapshots, *KINDS), store, "ingest", process_batch, interval
    )


def start_revision_log(
    snapshots: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Store incoming snapshots and append to the revision log, correcting it when a snapshot arrives out of order.

    Each batch compares only its own rows with the adjacent snapshots. A new date between two stored dates
    invalidates the comparison of those two.
    """

    def process_batch(rows: DataFrame, batch: StreamBatch) -> None:
        stored_dates = set(store.snapshots.partitions())
        incoming_dates = set(distinct_days(rows, "snapshot_date"))
        all_pairs = neighbouring_pairs(stored_dates | incoming_dates)
        stale_dates = [
            newer for _, newer in set(neighbouring_pairs(stored_dates)) - set(all_pairs)
        ]
        pairs = [pair for pair in all_pairs if incoming_dates.intersection(pair)]
        if adjacent_dates := stored_dates.intersection(
            day for pair in pairs for day in pair
        ):
            revisions = added_revisions(
                store.snapshots.read(adjacent_dates), rows, pairs
            )
        else:
            revisions = detect_revisions(rows, pairs)
        # Write the log first: a replay that still has to write it must not find its own rows in the stored snapshots.
        store.revisions.append(revisions, batch, stale_dates)
        store.snapshots.append(rows, batch)

    return start(snapshots, store, "revision_log", process_batch, interval)


def start_latest_observations(
    snapshots: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the first and latest value of every observation in ``latest_observations``."""
    table = store.latest_observations

    def process_batch(rows: DataFrame, batch: StreamBatch) -> None:
        # Only the first and latest value per key are needed from earlier batches.
        unpivoted = F.stack(
            F.lit(2), "first_seen", "value_first", "last_seen", "value_latest"
        )
        stored = table.read(distinct_days(rows, week_start()))
        existing = stored.select(
            *OBSERVATION_KEY, unpivoted.alias("snapshot_date", "value")
        )
        table.replace(
            first_and_latest(stack(rows, existing)).select("*", week_start()),
            batch=batch,
        )

    return start(
        filter_valid_observations(snapshots).drop("note"),
        store,
        "latest_observations",
        process_batch,
        interval,
    )


def start_monthly_key_figures(
    snapshots: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_key_figures``, recomputing affected months so that corrected spikes no longer count."""
    state_table = store.monthly_key_figures_state

    def process_batch(rows: DataFrame, batch: StreamBatch) -> None:
        incoming = SeriesUpdates.of(current_series(rows, "respondent"), batch.stream)
        merge_into(state_table, incoming, batch)
        store.monthly_key_figures.replace(
            key_figures(state_table.read(incoming.months), "month_start")
        )

    return start(
        _select_demand_rows(snapshots, "respondent"),
        store,
        "monthly_key_figures",
        process_batch,
        interval,
    )


def start_outlier_alerts(
    snapshots: DataFrame,
    store: Store,
    history: DataFrame,
    interval: str | None = None,
    sigmas: float = OUTLIER_SIGMAS,
) -> StreamingQuery:
    """Maintain ``outlier_alerts`` by checking incoming daily sums against a static ``history`` baseline."""
    baselines = checkpointed(series_norms(history))
    # The outlier threshold applies to the total across batches, so every partial sum is stored.
    partial_sums = store.outlier_alerts_state

    def process_batch(rows: DataFrame, batch: StreamBatch) -> None:
        partial_sums.append(
            daily_sums(rows, "respondent").select("*", week_start()), batch
        )
        weeks = distinct_days(rows, week_start())
        sums = (
            partial_sums.read(weeks)
            .groupBy("snapshot_date", "respondent", "period")
            .agg(F.sum("value").alias("value"))
        )
        store.outlier_alerts.replace(
            outlier_alerts(sums, baselines, sigmas).select("*", week_start()), weeks
        )

    return start(
        _select_demand_rows(snapshots, "respondent"),
        store,
        "outlier_alerts",
        process_batch,
        interval,
    )
