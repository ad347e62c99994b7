"""Queries that stream a table into an empty store and return the resulting output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadledger.sources.store import Store
from loadledger.sources.tables import read_table, stream_table
from loadledger.streaming import responses, snapshots


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[..., StreamingQuery],
    *inputs,
) -> Store:
    store = Store.scratch(spark)
    start(stream_table(spark, data_dir, table), store, *inputs).awaitTermination()
    return store


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timezone and respondent series built incrementally from the snapshot stream."""
    store = _run_stream_to_completion(
        spark, data_dir, "raw_snapshots", snapshots.start_ingest
    )
    return store.read_series().drop("source", "month_start")


def stream_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision log built from the snapshot stream."""
    store = _run_stream_to_completion(
        spark, data_dir, "raw_snapshots", snapshots.start_revision_log
    )
    return store.revisions.read().drop(
        "note_old", "note_new", "extras_old", "extras_new"
    )


def stream_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest value of each observation."""
    store = _run_stream_to_completion(
        spark, data_dir, "raw_snapshots", snapshots.start_latest_observations
    )
    return store.latest_observations.read().drop("week_start")


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs, updated as snapshots revise earlier days."""
    return _run_stream_to_completion(
        spark, data_dir, "raw_snapshots", snapshots.start_monthly_key_figures
    ).monthly_key_figures.read()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming daily totals that are outliers relative to the stored history."""
    history_df = read_table(spark, data_dir, "respondent_series")
    store = _run_stream_to_completion(
        spark, data_dir, "raw_snapshots", snapshots.start_outlier_alerts, history_df
    )
    return store.outlier_alerts.read().drop("week_start")


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the response loaded into the snapshots for each feed and run."""
    return responses.landing_summary(
        _run_stream_to_completion(
            spark, data_dir, "daily_responses", responses.start_landing
        )
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of failed, empty and capped responses from the daily fetch."""
    store = _run_stream_to_completion(
        spark, data_dir, "daily_responses", responses.start_fetch_health
    )
    return store.fetch_health.read().drop("month_start")
