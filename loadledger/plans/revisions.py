"""Queries that track revisions to published values across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.jobs.audit import audit_revisions, compact_history
from loadledger.operators import demand, history
from loadledger.operators.rows import distinct_days
from loadledger.sources.store import Store
from loadledger.sources.tables import read_table


def job_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revision audit and return the log of values that changed between consecutive snapshots."""
    revision_log_df = audit_revisions(
        Store.scratch(spark), read_table(spark, data_dir, "raw_snapshots")
    )
    return revision_log_df.drop("extras_old", "extras_new")


def snapshot_diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the differences between consecutive snapshots on their overlapping dates."""
    return history.snapshot_diff_counts(read_table(spark, data_dir, "raw_snapshots"))


def revisions_by_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revision frequency and magnitude by respondent."""
    return history.revisions_by_respondent(read_table(spark, data_dir, "raw_snapshots"))


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revisions by the number of days between the observation date and the snapshot date."""
    return history.revisions_by_age(read_table(spark, data_dir, "raw_snapshots"))


def missed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions missing from the revision log because their key was absent from the previous snapshot."""
    return history.missed_revisions(read_table(spark, data_dir, "raw_snapshots"))


def observation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshots into a versioned (SCD Type 2) history of each observation."""
    return compact_history(
        Store.scratch(spark), read_table(spark, data_dir, "raw_snapshots")
    )


def series_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time respondent series as of each month's last run."""
    snapshots_df = read_table(spark, data_dir, "raw_snapshots")
    last_run_by_month = {
        (day.year, day.month): day
        for day in distinct_days(snapshots_df, "snapshot_date")
    }
    return demand.series_as_of(snapshots_df, last_run_by_month.values())


def first_vs_latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each respondent's first published and latest monthly demand totals."""
    return demand.first_vs_latest(read_table(spark, data_dir, "raw_snapshots"))


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each respondent's publication delay for confirmed demand, in days."""
    return demand.publication_delay(read_table(spark, data_dir, "raw_snapshots"))


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate published forecasts against subsequently confirmed demand."""
    return history.published_forecast_accuracy(
        read_table(spark, data_dir, "raw_snapshots")
    )
