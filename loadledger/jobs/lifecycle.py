"""End-to-end store lifecycle: backfill, daily runs and a weekly report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.dates import week_start
from loadledger.jobs.backfill import run_backfill
from loadledger.jobs.daily import run_daily_ingest
from loadledger.sources.store import Store


def bootstrap_then_daily(
    store: Store, backfill_responses: DataFrame, daily_responses: DataFrame
) -> DataFrame:
    """Load the full backfill and all daily runs into a store, and return weekly demand per series."""
    start_date, end_date = backfill_responses.agg(
        F.min("request_date"), F.max("request_date")
    ).first()
    if start_date:
        run_backfill(store, backfill_responses, start_date, end_date)
    series = run_daily_ingest(store, daily_responses)
    return series.groupBy("kind", "name", week_start()).agg(
        F.count("*").alias("days"), F.sum("value").alias("total")
    )
