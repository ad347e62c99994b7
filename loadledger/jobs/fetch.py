"""Fetch from the web source and land the responses for the ingest jobs and streams.

Fetches are incremental: each checks its landing folder and requests only the missing pages, so rerunning an
interrupted or partially failed fetch completes it. Set ``refetch`` to request every page again and pick up revised
values. Landed pages are immutable; ingestion uses the latest good response for each feed and day.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.rows import distinct_days, stack
from loadledger.operators.skew import salted_join
from loadledger.runtime import checkpointed
from loadledger.schemas import LOOKBACK_DAYS, ROW_CAP
from loadledger.sources.frontier import find_missing_page_ranges
from loadledger.sources.store import Store
from loadledger.sources.tables import read_pages
from loadledger.sources.web import (
    Endpoint,
    fetch,
    build_backfill_requests,
    plan_requests,
    build_recent_requests,
    build_feed_day_requests,
)


def get_pending_requests(
    requests: DataFrame, landing_path: str, row_cap: int = ROW_CAP
) -> DataFrame:
    """Return the page ranges of ``requests`` that are missing from ``landing_path``, each with its ``params``."""
    landed_pages = read_pages(requests.sparkSession, landing_path)
    missing_ranges = find_missing_page_ranges(
        requests,
        landed_pages.filter(
            F.col("end_date").isin(distinct_days(requests, "end_date"))
        ),
        row_cap,
    )
    feed_params = requests.select("feed_id", "params").dropDuplicates(["feed_id"])
    return salted_join(checkpointed(missing_ranges), feed_params, ["feed_id"])


def _fetch_in_batches(
    requests: DataFrame, endpoint: Endpoint, landing_path: str
) -> None:
    """Fetch and commit each batch separately, so task retries repeat few requests and interruptions keep progress."""
    requests = checkpointed(requests)
    num_batches = math.ceil(
        requests.count() / (endpoint.connections * endpoint.requests_per_task)
    )
    for batch_index in range(num_batches):
        in_batch = (
            F.pmod(F.xxhash64("feed_id", "end_date"), F.lit(num_batches)) == batch_index
        )
        fetch(requests.filter(in_batch), endpoint).write.parquet(
            landing_path, mode="append"
        )


def fetch_to_landing(
    requests: DataFrame, endpoint: Endpoint, landing_path: str, refetch: bool = False
) -> None:
    """Fetch the missing pages, or all pages if ``refetch`` is set, and append them to ``landing_path`` as Parquet."""
    _fetch_in_batches(
        (
            requests
            if refetch
            else get_pending_requests(requests, landing_path, endpoint.row_cap)
        ),
        endpoint,
        landing_path,
    )


def fetch_recent(
    feeds: DataFrame,
    endpoint: Endpoint,
    run_date: date,
    landing_path: str,
    lookback_days: int = LOOKBACK_DAYS,
    refetch: bool = False,
) -> None:
    """Land a daily run's responses for ``run_date`` and its lookback window, which may contain revised values."""
    fetch_to_landing(
        build_recent_requests(feeds, run_date, lookback_days),
        endpoint,
        landing_path,
        refetch,
    )


def fetch_history(
    feeds: DataFrame,
    endpoint: Endpoint,
    start_date: date,
    end_date: date,
    landing_path: str,
    refetch: bool = False,
) -> None:
    """Land one response per feed and day in an inclusive date range."""
    fetch_to_landing(
        build_backfill_requests(feeds, start_date, end_date),
        endpoint,
        landing_path,
        refetch,
    )


def resume_fetch(
    feeds: DataFrame,
    endpoint: Endpoint,
    backfill_range: tuple[date, date] | None,
    run_dates: Sequence[date],
    landing_path: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Resume fetching ``backfill_range`` and the given daily runs, and return the page ranges still missing."""
    requests = plan_requests(feeds, backfill_range, run_dates, lookback_days)
    fetch_to_landing(requests, endpoint, landing_path)
    return get_pending_requests(requests, landing_path, endpoint.row_cap).drop("params")


def fetch_holes(
    feeds: DataFrame, endpoint: Endpoint, store: Store, landing_path: str
) -> None:
    """Fetch the missing pages for each feed and day the backfill could not load. Empty days are refetched in full."""
    gaps = store.backfill_holes.read().join(feeds, "feed_id")
    is_empty = F.col("status") == "empty"
    refetch_requests, incomplete_requests = (
        build_feed_day_requests(gaps.filter(condition), "request_date")
        for condition in (is_empty, ~is_empty)
    )
    _fetch_in_batches(
        stack(
            refetch_requests,
            get_pending_requests(incomplete_requests, landing_path, endpoint.row_cap),
        ),
        endpoint,
        landing_path,
    )
