"""Queries that clean the series and run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.jobs.clean import run_clean_series, run_clean_snapshots
from loadledger.operators import cleaning, outliers, quality
from loadledger.runtime import new_temp_folder
from loadledger.sources.outputs import save
from loadledger.sources.tables import read_both_series, read_table


def job_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respondent series on a complete date spine, with missing days and outliers interpolated."""
    return run_clean_series(
        read_table(spark, data_dir, "respondent_series"),
        new_temp_folder(spark, "clean"),
    ).series


def job_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned respondent series from the CSV snapshot archive."""
    return run_clean_snapshots(
        read_table(spark, data_dir, "snapshot_files"), new_temp_folder(spark, "clean")
    ).series


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save missing days, outliers and their cleaning actions as JSON, and return the saved log."""
    log = cleaning.cleaning_log(
        cleaning.clean_series(read_table(spark, data_dir, "respondent_series"))
    )
    return save(log, new_temp_folder(spark, "clean"), "cleaning_log", "json")


def series_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each daily value within its series."""
    return cleaning.with_zscore(read_both_series(spark, data_dir), "kind", "name")


def cleaned_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly demand before and after cleaning."""
    return cleaning.cleaning_effect_by_month(
        cleaning.clean_series(read_table(spark, data_dir, "respondent_series"))
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the respondent series as date ranges to refetch."""
    return quality.gaps(read_table(spark, data_dir, "respondent_series"))


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, completeness and freshness of each series."""
    return quality.completeness(read_both_series(spark, data_dir))


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a respondent reports an identical value."""
    return quality.stuck_runs(read_table(spark, data_dir, "respondent_series"))


def snapshot_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each daily run occurred and covered its fetch window."""
    return quality.window_coverage(read_table(spark, data_dir, "raw_snapshots"))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys within each snapshot."""
    return quality.duplicate_keys(read_table(spark, data_dir, "raw_snapshots"))


def series_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily demand totals by timezone against totals by respondent."""
    return quality.reconciliation(read_table(spark, data_dir, "raw_snapshots"))


def timezone_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate potential double counting for respondents that report under multiple timezones."""
    return quality.timezone_double_count(read_table(spark, data_dir, "raw_snapshots"))


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers using the median absolute deviation (MAD)."""
    return outliers.robust_outliers(read_table(spark, data_dir, "respondent_series"))


def repeated_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by iterative sigma clipping, including those masked by larger outliers."""
    return outliers.iterative_sigma_clip(
        read_table(spark, data_dir, "respondent_series")
    )


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each respondent's series at persistent level shifts."""
    return outliers.level_segments(read_table(spark, data_dir, "respondent_series"))
