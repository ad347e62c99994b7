"""Demand report queries, using either the default filters or per-request user filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadledger.functions.labels import number_label, percent_label
from loadledger.jobs.report import run_trend_requests, run_demand_report
from loadledger.operators import demand, report, requests
from loadledger.runtime import new_temp_folder
from loadledger.sources.tables import read_table


def job_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unfiltered demand report and return one row per metric value."""
    timezone_df, respondent_df = (
        read_table(spark, data_dir, name)
        for name in ("timezone_series", "respondent_series")
    )
    return run_demand_report(timezone_df, respondent_df).as_rows()


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report KPIs as numeric values and formatted labels."""
    return report.with_key_figure_labels(
        report.key_figures(read_table(spark, data_dir, "respondent_series"))
    )


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total demand by day, week, month and year."""
    return report.trend_at_all_levels(read_table(spark, data_dir, "respondent_series"))


def weekly_confirmed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly confirmed demand directly from the overlapping snapshots."""
    return demand.weekly_demand(read_table(spark, data_dir, "raw_snapshots"))


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reporting timezones by ascending confirmed demand and add bar chart labels."""
    series_df = demand.current_series(
        read_table(spark, data_dir, "raw_snapshots"), "timezone"
    )
    return report.region_totals(series_df).withColumn("label", number_label("total"))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and market shares for the top eight respondents and the "others" group."""
    shares_df = report.market_share(read_table(spark, data_dir, "respondent_series"))
    return shares_df.withColumn("share_label", percent_label("share_pct"))


def contribution_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the top eight respondents' daily demand into columns, with their names in the column metadata."""
    series_df = read_table(spark, data_dir, "respondent_series")
    return report.contribution_matrix(series_df, report.top_names(series_df))


def stacked_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stacked area chart bands for the top eight respondents and the "others" group."""
    series_df = read_table(spark, data_dir, "respondent_series")
    return report.stacked_bands(
        report.contribution(series_df, report.top_names(series_df))
    )


def pivot_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the series into one date-aligned array per respondent, with the date axis stored as metadata."""
    return report.pivot_series(read_table(spark, data_dir, "respondent_series")).matrix


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date bounds and series names available in the report filters."""
    timezone_df, respondent_df = (
        read_table(spark, data_dir, name)
        for name in ("timezone_series", "respondent_series")
    )
    return report.filter_options(timezone_df, respondent_df)


def monthly_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight respondents per month with their market share and previous month's rank."""
    return report.monthly_market_share(read_table(spark, data_dir, "respondent_series"))


def timezone_top_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each timezone's confirmed demand by its top eight respondents and the "others" group."""
    series_df = demand.current_series(
        read_table(spark, data_dir, "raw_snapshots"), "timezone", "respondent"
    )
    return report.market_share_within(
        report.totals(series_df, "respondent", "timezone"), ["timezone"]
    )


def _read_requests_and_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "report_requests"), read_table(
        spark, data_dir, table
    )


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each report request."""
    return requests.key_figures_per_request(
        *_read_requests_and_table(spark, data_dir, "respondent_series")
    )


def filtered_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand trend for each report request at the requested time granularity."""
    output_dir = new_temp_folder(spark, "requests")
    return run_trend_requests(
        *_read_requests_and_table(spark, data_dir, "respondent_series"), output_dir
    )


def filtered_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked timezone totals for each report request."""
    return requests.region_totals_per_request(
        *_read_requests_and_table(spark, data_dir, "timezone_series")
    )


def filtered_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market shares for each report request."""
    return requests.market_share_per_request(
        *_read_requests_and_table(spark, data_dir, "respondent_series")
    )
