"""Queries that ingest responses and archives and maintain the stored series."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.jobs import archive
from loadledger.jobs.audit import refresh_revisions
from loadledger.jobs.backfill import run_backfill
from loadledger.jobs.daily import build_snapshots, quarantine_records, run_daily_ingest
from loadledger.jobs.lifecycle import bootstrap_then_daily
from loadledger.jobs.publish import publish_revisions, publish_snapshots
from loadledger.jobs.series import (
    init_store_from_series,
    apply_retention,
    upsert_snapshots,
)
from loadledger.jobs.series_files import unpack_series_files, update_series_files
from loadledger.operators import demand
from loadledger.operators.provenance import figure_provenance
from loadledger.operators.rows import stack
from loadledger.runtime import new_temp_folder
from loadledger.schemas import BACKFILL, LOOKBACK_DAYS
from loadledger.sources.attempts import responses_to_pages, build_attempt_log
from loadledger.sources.frontier import find_missing_page_ranges
from loadledger.sources.paging import pages_to_responses
from loadledger.sources.responses import (
    get_backfill_day_status,
    parse_responses,
    get_observations_with_lineage,
)
from loadledger.sources.series_export import export_series, read_exported_series
from loadledger.sources.store import Store
from loadledger.sources.tables import read_both_series, read_table
from loadledger.sources.web import plan_requests, build_respondent_feeds

# Backfill date range (inclusive).
HISTORY_RANGE = (date(2024, 1, 1), date(2024, 12, 31))
# Dates of the daily runs after the backfill.
RUN_DATES = [date(2025, 1, 1) + timedelta(days) for days in range(35)]

_SERIES = ("kind", "name", "period", "value")


def _store_with_series(spark: SparkSession, data_dir: str) -> Store:
    store = Store.scratch(spark)
    init_store_from_series(store, read_both_series(spark, data_dir))
    return store


def job_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all daily runs and return both series, with the ``run_date`` that last set each value."""
    series = run_daily_ingest(
        _store_with_series(spark, data_dir),
        read_table(spark, data_dir, "daily_responses"),
    )
    return series.select(*_SERIES, F.col("snapshot_date").alias("run_date"))


def job_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return both series; ``backfilled`` flags the values it loaded."""
    responses = read_table(spark, data_dir, "backfill_responses")
    series = run_backfill(
        _store_with_series(spark, data_dir), responses, *HISTORY_RANGE
    )
    return series.select(*_SERIES, (F.col("source") == BACKFILL).alias("backfilled"))


def job_bootstrap_then_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backfill and all daily runs into an empty store and return weekly demand per series."""
    backfill, daily = (
        read_table(spark, data_dir, table)
        for table in ("backfill_responses", "daily_responses")
    )
    return bootstrap_then_daily(Store.scratch(spark), backfill, daily)


def job_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both series from paginated responses, loading single days as backfill and longer ranges as daily runs."""
    pages = read_table(spark, data_dir, "source_pages")
    span_days = F.datediff("end_date", "start_date")
    store = Store.scratch(spark)
    backfill = pages_to_responses(pages.filter(span_days == 0), "request_date")
    bootstrap_then_daily(
        store, backfill, pages_to_responses(pages.filter(span_days > 0), "run_date")
    )
    return store.read_series().select(*_SERIES)


def fetch_source_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every fetched response and page, including retries. Sends no requests."""
    by_source = {
        "daily": responses_to_pages(
            read_table(spark, data_dir, "daily_responses"), "run_date", LOOKBACK_DAYS
        ),
        "backfill": responses_to_pages(
            read_table(spark, data_dir, "backfill_responses"), "request_date"
        ),
        "pages": read_table(spark, data_dir, "source_pages"),
    }
    return build_attempt_log(
        stack(
            *(
                pages.withColumn("source", F.lit(source))
                for source, pages in by_source.items()
            )
        )
    )


def job_resume_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's missing page ranges for the backfill and daily runs. Sends no requests."""
    requests = plan_requests(
        build_respondent_feeds(read_table(spark, data_dir, "feeds")),
        HISTORY_RANGE,
        RUN_DATES,
    )
    return find_missing_page_ranges(
        requests, read_table(spark, data_dir, "source_pages")
    )


def job_archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive legacy CSV snapshots and daily responses as CSV, keeping all extra fields, and read them back."""
    inputs = (
        read_table(spark, data_dir, table)
        for table in ("snapshot_files", "daily_responses")
    )
    archived = archive.archive_snapshots(
        *inputs, new_temp_folder(spark, "archived")
    ).rows
    extras = F.sort_array(F.map_entries("extras"))
    return archived.withColumns(
        {"extra_names": extras["key"], "extra_values": extras["value"]}
    ).drop("extras")


def series_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each current value in both series: its source responses and their contributions."""
    responses = (
        read_table(spark, data_dir, table)
        for table in ("backfill_responses", "daily_responses")
    )
    return figure_provenance(get_observations_with_lineage(*responses))


def job_adopt_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store from the legacy CSV archive and the working folder, and return both series."""
    store = Store.scratch(spark)
    archives = (
        read_table(spark, data_dir, table)
        for table in ("series_files", "current_series_files")
    )
    archive.init_store_from_series_files(store, *archives)
    return store.read_series().select(*_SERIES)


def job_update_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots into the working folder's series files and return their contents."""
    folder = new_temp_folder(spark, "series")
    unpack_series_files(read_table(spark, data_dir, "current_series_files"), folder)
    return update_series_files(read_table(spark, data_dir, "raw_snapshots"), folder)


def job_publish_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revisions from the daily runs as dated CSV files and read them back."""
    store = Store.scratch(spark)
    refresh_revisions(
        store, build_snapshots(store, read_table(spark, data_dir, "daily_responses"))
    )
    return publish_revisions(store, new_temp_folder(spark, "published")).drop(
        "other_fields_old", "other_fields_new"
    )


def export_snapshots_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all snapshots as dated CSV files and read them back."""
    return publish_snapshots(
        read_table(spark, data_dir, "raw_snapshots"),
        new_temp_folder(spark, "published"),
    )


def build_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed snapshots from the daily responses and return the stored rows."""
    store = Store.scratch(spark)
    build_snapshots(store, read_table(spark, data_dir, "daily_responses"))
    return store.snapshots.read().drop("extras")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return fetched records that fail type conversion or are missing key fields."""
    return quarantine_records(
        Store.scratch(spark), read_table(spark, data_dir, "daily_responses")
    )


def backfill_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill status per feed and day, so that only missing days are refetched."""
    responses = read_table(spark, data_dir, "backfill_responses")
    return get_backfill_day_status(
        parse_responses(responses), responses, *HISTORY_RANGE
    )


def import_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV snapshot archive into a single typed table."""
    imported = archive.import_snapshot_files(
        Store.scratch(spark), read_table(spark, data_dir, "snapshot_files")
    )
    return imported.rows.drop("note", "extras")


def import_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV series archive into a single long-format table."""
    files = read_table(spark, data_dir, "series_files")
    return archive.import_series_files(
        files, new_temp_folder(spark, "import")
    ).rows.select(*_SERIES)


def export_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both series as one CSV file per name and read them back."""
    folder = new_temp_folder(spark, "export")
    export_series(read_both_series(spark, data_dir), folder)
    return read_exported_series(spark, folder)


def snapshot_daily_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed demand per snapshot and day, by timezone and by respondent."""
    return demand.daily_sums_by_kind(read_table(spark, data_dir, "raw_snapshots"))


def upsert_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all snapshots into both series, returning each value with its source snapshot and previous value."""
    snapshots = read_table(spark, data_dir, "raw_snapshots")
    return upsert_snapshots(_store_with_series(spark, data_dir), snapshots).drop(
        "source"
    )


def series_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a rolling one-year retention window and summarize removed and retained rows per respondent."""
    store = Store.scratch(spark)
    init_store_from_series(store, read_both_series(spark, data_dir), ["respondent"])
    return apply_retention(store)


def rows_on_confirmed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations of all types for days with confirmed demand in the same snapshot."""
    return demand.filter_confirmed_days(
        read_table(spark, data_dir, "raw_snapshots").drop("note")
    )
