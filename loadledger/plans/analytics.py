"""Demand queries for descriptive analytics, approximate statistics and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.models import (
    anomalies,
    baseline,
    forecast,
    gap_fill,
    revision_risk,
    similarity,
    weekly_shapes,
)
from loadledger.operators import analytics, sketches
from loadledger.sources.tables import read_table


def rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day demand metrics for each respondent."""
    return analytics.rolling_demand(read_table(spark, data_dir, "respondent_series"))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each respondent's monthly demand with the same month of the previous year."""
    return analytics.year_over_year(read_table(spark, data_dir, "respondent_series"))


def monthly_respondent_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key figures and load factor per respondent and month."""
    return analytics.monthly_key_figures(
        read_table(spark, data_dir, "respondent_series")
    )


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each respondent's share of total demand on each month's system peak day."""
    return analytics.coincident_peak(read_table(spark, data_dir, "respondent_series"))


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each respondent's demand into trend and day-of-week components."""
    return analytics.weekly_decomposition(
        read_table(spark, data_dir, "respondent_series")
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily respondent demand, per month and overall."""
    return sketches.demand_quantiles(read_table(spark, data_dir, "respondent_series"))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct observation and respondent counts, per week and overall."""
    return sketches.distinct_observations(read_table(spark, data_dir, "raw_snapshots"))


def approx_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of relative revision size, per type."""
    return sketches.revision_size_quantiles(
        read_table(spark, data_dir, "raw_snapshots")
    )


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each respondent's five approximate nearest neighbours by demand pattern."""
    return similarity.similar_series(read_table(spark, data_dir, "respondent_series"))


def seasonal_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's actual demand with a baseline fitted on trend, weekday and season."""
    return baseline.seasonal_baseline(read_table(spark, data_dir, "respondent_series"))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a two-week forecast for each active respondent against held-out values."""
    return forecast.backtest(read_table(spark, data_dir, "respondent_series"))


def learned_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and masked days using both a trained model and linear interpolation."""
    return gap_fill.fill_masked_days(read_table(spark, data_dir, "respondent_series"))


def cluster_weekly_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group respondents into four clusters by weekly load profile."""
    return weekly_shapes.cluster_weekly_shapes(
        read_table(spark, data_dir, "respondent_series")
    )


def predict_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the revision probability of each observation first published in the last four weeks."""
    return revision_risk.backtest(read_table(spark, data_dir, "raw_snapshots"))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each respondent-day for reporting errors and real demand swings, using thresholds learned from reviews."""
    series, reviews = (
        read_table(spark, data_dir, table)
        for table in ("respondent_series", "day_reviews")
    )
    return anomalies.reviewed_anomaly_scores(series, reviews)
