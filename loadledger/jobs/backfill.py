"""Backfill job: load per-day history responses into both series without storing snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.dates import day_literal, month_start
from loadledger.jobs.series import upsert_sums
from loadledger.operators.demand import daily_sums_by_kind
from loadledger.operators.rows import stack
from loadledger.runtime import checkpointed, run_in_parallel
from loadledger.schemas import BACKFILL, CONFIRMED
from loadledger.sources.responses import (
    get_backfill_day_status,
    get_latest_good_responses,
    observations,
    parse_responses,
)
from loadledger.sources.store import Store


def _record_gaps(
    store: Store, statuses: DataFrame, first_day: date, last_day: date
) -> None:
    """Replace the recorded gaps in a date range with the days in ``statuses`` that failed to load."""
    table = store.backfill_holes
    months = [
        month
        for month in table.partitions()
        if first_day.replace(day=1) <= month <= last_day
    ]
    out_of_range_gaps = table.read(months).filter(
        ~F.col("request_date").between(first_day, last_day)
    )
    new_gaps = statuses.filter(F.col("status") != "loaded").select(
        "*", month_start("request_date")
    )
    table.replace(stack(out_of_range_gaps, new_gaps), months)


def _records_for_aggregation() -> Column:
    """Keep only confirmed records and null out ``note`` to shrink the checkpoint and the deduplication shuffle."""
    confirmed_records = F.filter("records", lambda record: record["type"] == CONFIRMED)
    return F.transform(
        confirmed_records,
        lambda record: record.withField("note", F.lit(None).cast("string")),
    )


def run_backfill(
    store: Store,
    responses: DataFrame,
    first_day: date,
    last_day: date,
    as_of: date | None = None,
) -> DataFrame:
    """Backfill an inclusive date range and return both series as stored.

    Each response is loaded in full or rejected. If a feed has no valid response for a day, the gap is recorded in
    ``backfill_holes`` and the job continues. Backfilled values overwrite initially imported and previously backfilled
    values, but daily runs take precedence. With ``as_of``, the backfill has the precedence of a daily run on that date.
    """
    in_range = responses.filter(F.col("request_date").between(first_day, last_day))
    parsed = checkpointed(
        parse_responses(in_range)
        .drop("body")
        .withColumn("records", _records_for_aggregation())
    )
    loaded_observations = observations(
        get_latest_good_responses(parsed, "request_date"),
        day_literal(as_of).alias("snapshot_date"),
    )
    run_in_parallel(
        store.spark,
        lambda: upsert_sums(store, daily_sums_by_kind(loaded_observations), BACKFILL),
        lambda: _record_gaps(
            store,
            get_backfill_day_status(parsed, responses, first_day, last_day),
            first_day,
            last_day,
        ),
    )
    return store.read_series()
