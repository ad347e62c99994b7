"""Individual job steps exposed as standalone queries for inspecting intermediate results."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions import dates, file_names, labels, parsing
from loadledger.functions.columns import sum_or_zero
from loadledger.jobs.audit import refresh_revisions
from loadledger.jobs.clean import run_clean_series
from loadledger.jobs.daily import build_snapshots
from loadledger.jobs.series import (
    RETENTION_DAYS,
    SeriesUpdates,
    init_store_from_series,
    merge_into,
)
from loadledger.operators import cleaning, demand, report, revisions, rows, series
from loadledger.runtime import new_temp_folder
from loadledger.schemas import LOOKBACK_DAYS, OBSERVATION_KEY, SNAPSHOT, TOP_N
from loadledger.sources import archives, responses
from loadledger.sources.series_export import export_series, read_exported_series
from loadledger.sources.store import Store
from loadledger.sources.tables import read_both_series, read_table

_SNAPSHOT_ROW = ("snapshot_date", *OBSERVATION_KEY, "value")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_snapshots")


def _read_respondent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "respondent_series")


def _build_current_series(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return demand.current_series(_read_snapshots(spark, data_dir), kind)


def _read_parsed_responses(
    spark: SparkSession, data_dir: str, table: str = "daily_responses"
) -> DataFrame:
    return responses.parse_responses(read_table(spark, data_dir, table))


def _read_snapshots_with_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[revisions.SnapshotPair]]:
    snapshots_df = _read_snapshots(spark, data_dir)
    return snapshots_df, revisions.neighbouring_pairs(
        rows.distinct_days(snapshots_df, "snapshot_date")
    )


# Ingestion and type casting


def source_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed backfill observations from the latest valid response per feed and request date."""
    latest_df = responses.get_latest_good_responses(
        _read_parsed_responses(spark, data_dir, "backfill_responses"), "request_date"
    )
    return responses.observations(latest_df, "feed_id", "request_date")


def source_recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each snapshot to the rows within its run's fetch window."""
    return _read_snapshots(spark, data_dir).filter(
        dates.in_fetch_window("period", "snapshot_date", LOOKBACK_DAYS)
    )


def source_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each daily response that has a data array into one row per record."""
    records_df = responses.explode_records(
        _read_parsed_responses(spark, data_dir), "response_id"
    )
    return records_df.withColumn("value", parsing.parse_decimal("value"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct period string in the backfill with its parsed date and record count."""
    records_df = responses.explode_records(
        _read_parsed_responses(spark, data_dir, "backfill_responses")
    )
    counts_df = records_df.groupBy(F.col("period").alias("text")).agg(
        F.count("*").alias("records")
    )
    return counts_df.withColumn("period", parsing.parse_day("text"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the backfill values that parse as numbers, per feed."""
    records_df = responses.explode_records(
        _read_parsed_responses(spark, data_dir, "backfill_responses"), "feed_id"
    )
    by_feed = records_df.select(
        "feed_id", parsing.parse_decimal("value").alias("number")
    ).groupBy("feed_id")
    return by_feed.agg(
        F.count("*").alias("records"),
        F.count("number").alias("numbers"),
        F.sum("number").alias("total"),
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the observations from the backfill and the daily runs."""
    tables_by_date_col = {
        "request_date": "backfill_responses",
        "run_date": "daily_responses",
    }
    latest_dfs = {
        date_col: responses.get_latest_good_responses(
            _read_parsed_responses(spark, data_dir, table), date_col
        )
        for date_col, table in tables_by_date_col.items()
    }
    return rows.stack(
        *(
            responses.observations(df, "feed_id", date_col)
            for date_col, df in latest_dfs.items()
        )
    )


def scan_previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous snapshot, used as the comparison baseline for the latest one."""
    snapshots_df = _read_snapshots(spark, data_dir)
    return revisions.previous_snapshot(
        snapshots_df, snapshots_df.agg(F.max("snapshot_date")).first()[0]
    )


def harmonise_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every archived snapshot line into a common schema, flagging invalid periods and values."""
    parsed_df = archives.parse_snapshot_files(
        read_table(spark, data_dir, "snapshot_files")
    )
    return parsed_df.select(
        "file_path", "line_number", *_SNAPSHOT_ROW, "bad_period", "bad_value"
    )


def scan_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived CSV snapshots with the Parquet snapshots."""
    archived_df = harmonise_schema(spark, data_dir).filter(~F.col("bad_period"))
    return rows.stack(archived_df, _read_snapshots(spark, data_dir)).select(
        *_SNAPSHOT_ROW
    )


def key_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the series kind and name from each archived file path, or null for unrecognised files."""
    key_cols = {
        "kind": file_names.series_file_kind("file_path"),
        "name": file_names.series_file_name("file_path"),
    }
    return (
        read_table(spark, data_dir, "series_files")
        .select("file_path")
        .withColumns(key_cols)
    )


def _read_archived_series(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    parsed_df = archives.parse_series_files(
        read_table(spark, data_dir, "series_files")
    ).dropna(subset="period")
    return report.with_report_names(
        series.select_kind(parsed_df, kind).select(kind, "period", "value")
    )


def scan_timezone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived timezone series and add the report's column aliases."""
    return _read_archived_series(spark, data_dir, "timezone")


def scan_respondent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived respondent series and add the report's column aliases."""
    return _read_archived_series(spark, data_dir, "respondent")


# Building series from snapshots


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop observations with a null or non-finite value."""
    return series.finite_values(_read_snapshots(spark, data_dir))


def filter_confirmed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the snapshots to confirmed demand observations."""
    return demand.confirmed(_read_snapshots(spark, data_dir))


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates with confirmed demand in each snapshot."""
    return (
        filter_confirmed_demand(spark, data_dir)
        .select("snapshot_date", "period")
        .distinct()
    )


def shift_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fetch window start date for each feed and run."""
    runs_df = (
        read_table(spark, data_dir, "daily_responses")
        .select("feed_id", "run_date")
        .distinct()
    )
    return runs_df.withColumn(
        "first_day", dates.window_start("run_date", LOOKBACK_DAYS)
    )


def daily_by_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed demand by snapshot, timezone and day."""
    return demand.daily_sums(_read_snapshots(spark, data_dir), "timezone")


def daily_by_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed demand by snapshot, respondent and day, across timezones."""
    return demand.daily_sums(_read_snapshots(spark, data_dir), "respondent")


def union_stored_and_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored respondent series with each snapshot's daily totals, without deduplicating."""
    return rows.union_with_incoming(
        _read_respondent_series(spark, data_dir), daily_by_respondent(spark, data_dir)
    )


def dedupe_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the output of :func:`union_stored_and_new`, keeping the latest row per respondent and day."""
    return rows.keep_latest(
        union_stored_and_new(spark, data_dir),
        ["respondent", "period"],
        ["snapshot_date"],
    )


def join_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its match in the previous snapshot, including unchanged values."""
    return revisions.match_snapshots(*_read_snapshots_with_pairs(spark, data_dir))


def detect_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that changed between consecutive snapshots, without writing a revision log."""
    return revisions.detect_revisions(_read_snapshots(spark, data_dir))


# Sinks and upserts


def sink_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots partitioned by date and read them back."""
    table = Store.scratch(spark).snapshots
    table.replace(_read_snapshots(spark, data_dir))
    return table.read().select(*_SNAPSHOT_ROW, "note")


def sink_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revision log for the daily runs and read it back."""
    store = Store.scratch(spark)
    refresh_revisions(
        store, build_snapshots(store, read_table(spark, data_dir, "daily_responses"))
    )
    return store.revisions.read().drop("extras_old", "extras_new")


def _upsert_and_read_series(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    store = Store.scratch(spark)
    init_store_from_series(store, read_both_series(spark, data_dir), [kind])
    merge_into(
        store.series[kind],
        SeriesUpdates.of(_build_current_series(spark, data_dir, kind), SNAPSHOT),
    )
    return store.series[kind].read_current().drop("fallback", "month_start")


def upsert_timezone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots into the stored timezone series and return the result."""
    return _upsert_and_read_series(spark, data_dir, "timezone")


def upsert_respondent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots into the stored respondent series and return the result."""
    return _upsert_and_read_series(spark, data_dir, "respondent")


def _export_and_read_series(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    export_dir = new_temp_folder(spark, "export")
    export_series(
        series.union_kinds({kind: _build_current_series(spark, data_dir, kind)}),
        export_dir,
    )
    return read_exported_series(spark, export_dir)


def sink_by_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshots' daily totals to one CSV file per timezone and read them back."""
    return _export_and_read_series(spark, data_dir, "timezone")


def sink_by_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshots' daily totals to one CSV file per respondent and read them back."""
    return _export_and_read_series(spark, data_dir, "respondent")


def sink_clean_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the respondent series built from the snapshots, write it as Parquet and return it."""
    return run_clean_series(
        _build_current_series(spark, data_dir, "respondent"),
        new_temp_folder(spark, "clean"),
    ).series


def sink_cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the timezone series built from the snapshots and return the JSON cleaning log."""
    return run_clean_series(
        _build_current_series(spark, data_dir, "timezone"),
        new_temp_folder(spark, "clean"),
        "timezone",
    ).log


# Cleaning


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``position`` column that numbers each respondent's rows in date order."""
    return _read_respondent_series(spark, data_dir).withColumn(
        "position", F.row_number().over(series.series_window("respondent"))
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per calendar day in each respondent's date range."""
    return cleaning.date_spine(_read_respondent_series(spark, data_dir), "respondent")


def reindex_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the respondent series to daily frequency, with null values for missing dates."""
    return cleaning.complete_calendar(
        _read_respondent_series(spark, data_dir), "respondent"
    )


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates without a finite value in the reindexed series."""
    return cleaning.flag_missing(reindex_daily(spark, data_dir))


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-respondent z-scores to the daily series built from the snapshots."""
    return cleaning.with_zscore(
        _build_current_series(spark, data_dir, "respondent").drop("snapshot_date"),
        "respondent",
    )


def mask_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace outlier values in the respondent series with null."""
    return cleaning.mask_outliers(
        _read_respondent_series(spark, data_dir), "respondent"
    )


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing values in the reindexed series, leaving outliers unchanged."""
    return cleaning.interpolate(flag_missing(spark, data_dir), "respondent")


# Report filters


def project_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the report's column aliases to the respondent series."""
    return report.with_report_names(_read_respondent_series(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum dates of the respondent series."""
    return series.date_bounds(_read_respondent_series(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (kind, name) keys of the stored series."""
    return read_both_series(spark, data_dir).select("kind", "name").distinct()


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter both series to the trailing year ending on the latest date in the respondent series."""
    end_date = date_bounds(spark, data_dir).first()["max_date"] or date.max
    return series.within_dates(
        read_both_series(spark, data_dir),
        end_date - timedelta(RETENTION_DAYS - 1),
        end_date,
    )


def _read_requested_names(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests").select(
        F.explode(f"{kind}s").alias(kind)
    )


def filter_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the series built from the snapshots to the timezones named in any report request."""
    requested_df = _read_requested_names(spark, data_dir, "timezone")
    return series.filter_names(
        _build_current_series(spark, data_dir, "timezone"), "timezone", requested_df
    )


def filter_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored series to the respondents named in any report request."""
    requested_df = _read_requested_names(spark, data_dir, "respondent")
    return series.filter_names(
        _read_respondent_series(spark, data_dir), "respondent", requested_df
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series of the respondent with the highest total demand."""
    series_df = _read_respondent_series(spark, data_dir)
    return series.select_series(
        series_df, "respondent", next(iter(report.top_names(series_df, 1)), None)
    )


# Report metrics


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add week, month and year start dates to the respondent series."""
    year_start = dates.bucket_start("period", "Yearly").alias("year_start")
    return _read_respondent_series(spark, data_dir).select(
        "*", dates.week_start(), dates.month_start(), year_start
    )


def trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total demand by day."""
    return report.trend(_read_respondent_series(spark, data_dir), "Daily")


def trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total demand by week (Monday to Sunday)."""
    return report.trend(_read_respondent_series(spark, data_dir), "Weekly")


def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total demand by month."""
    return report.trend(_read_respondent_series(spark, data_dir), "Monthly")


def trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total demand by year."""
    return report.trend(_read_respondent_series(spark, data_dir), "Yearly")


def kpi_total_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total demand across all respondents and dates."""
    return report.key_figures(_read_respondent_series(spark, data_dir)).select(
        "total_demand"
    )


def kpi_avg_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the daily demand totals."""
    return report.key_figures(_read_respondent_series(spark, data_dir)).select(
        "avg_daily_demand"
    )


def kpi_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest daily demand of any single respondent."""
    return report.key_figures(_read_respondent_series(spark, data_dir)).select(
        "peak_demand"
    )


def kpi_peak_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and respondent of the row with the highest daily demand."""
    return report.key_figures(_read_respondent_series(spark, data_dir)).select(
        "peak_date", "peak_respondent"
    )


def total_by_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed demand by timezone over all dates covered by the snapshots."""
    return report.totals(_build_current_series(spark, data_dir, "timezone"), "timezone")


def rank_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archived timezone series by ascending total demand."""
    return report.region_totals(scan_timezone_series(spark, data_dir))


def total_by_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum demand by respondent over all stored dates."""
    return report.totals(_read_respondent_series(spark, data_dir), "respondent")


def top_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight respondents by total demand."""
    return report.top_respondents(_read_respondent_series(spark, data_dir))


def split_top_and_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the respondent's rank to each daily row: 1 to 8 for the top eight, 9 for all others."""
    return report.split_top_and_rest(_read_respondent_series(spark, data_dir))


def rest_after_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum demand across all respondents outside the top eight."""
    others_df = report.top_and_rest_totals(
        _read_respondent_series(spark, data_dir)
    ).filter(F.col("position") > TOP_N)
    return others_df.agg(sum_or_zero("total").alias("total"))


def totals_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight respondent totals, plus the "others" total if it is positive."""
    return report.market_share(_read_respondent_series(spark, data_dir)).drop(
        "share_pct"
    )


def contribution_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand for the top eight respondents, always including the "others" group."""
    series_df = _read_respondent_series(spark, data_dir)
    return report.contribution(series_df, report.top_names(series_df))


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each respondent's minimum and maximum dates as display labels."""
    bounds_df = series.date_bounds(
        _read_respondent_series(spark, data_dir), "respondent"
    )
    return bounds_df.withColumns(
        {col_name: labels.day_label(col_name) for col_name in ("min_date", "max_date")}
    )


def format_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's total demand with a formatted label."""
    return total_by_respondent(spark, data_dir).withColumn(
        "label", labels.demand_label("total")
    )


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent's percentage of total demand with a formatted label."""
    totals_df = total_by_respondent(spark, data_dir)
    share = F.try_divide(100 * F.col("total"), totals_df.agg(F.sum("total")).scalar())
    return totals_df.select("name", share.alias("share_pct")).withColumn(
        "label", labels.percent_label("share_pct")
    )
