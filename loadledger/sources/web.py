"""Fetch responses from the web source. Each request is a DataFrame row, sent from the executors.

A *feed* is one request stream: a row with ``feed_id`` and ``params``, a map from extra query parameters
to their values, such as the facets that select the feed's respondents.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadledger.functions.columns import array_literal
from loadledger.functions.dates import window_start
from loadledger.runtime import register_pickle_by_value
from loadledger.schemas import LOOKBACK_DAYS, ROW_CAP

# HTTP status and body; both are None if no response was received.
HttpResult = tuple[int | None, str | None]

_ATTEMPT = pa.schema(
    {
        "feed_id": pa.int64(),
        "start_date": pa.date32(),
        "end_date": pa.date32(),
        "page_number": pa.int32(),
        "attempt": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "row_cap": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_HAND_OVER_CHARACTERS = 8_000_000


def http_get(url: str, params: Mapping[str, object], timeout: float) -> HttpResult:
    """Send one GET request. Errors are suppressed because their messages can include the URL and leak the API key."""
    try:
        try:
            response = urlopen(
                f"{url}?{urlencode(params, doseq=True)}", timeout=timeout
            )
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Endpoint:
    """Connection, retry and rate-limit settings for the web source.

    The API key is read on the executors from the environment variable ``key_variable``, so it never appears in
    a query plan. At most ``connections`` requests run concurrently, and a task sends about ``requests_per_task``.
    ``row_cap`` is the page size, and each page is requested up to ``attempts`` times.
    """

    url: str
    key_variable: str | None = "LOADLEDGER_API_KEY"
    row_cap: int = ROW_CAP
    attempts: int = 3
    timeout_seconds: float = 60.0
    pause_seconds: float = 0.5
    connections: int = 4
    requests_per_task: int = 200
    send: Callable[[str, Mapping[str, object], float], HttpResult] = http_get


def build_respondent_feeds(feeds: DataFrame) -> DataFrame:
    """Convert each feed's ``respondents`` to query parameters. Null selects all respondents."""
    facet = F.create_map(F.lit("facets[respondent][]"), F.array_compact("respondents"))
    return feeds.select(
        "feed_id", F.when(F.col("respondents").isNotNull(), facet).alias("params")
    )


def build_recent_requests(
    feeds: DataFrame, run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build one request per feed, covering ``run_date`` and the ``lookback_days`` before it."""
    return build_feed_day_requests(
        feeds.withColumn("run_date", F.lit(run_date)), "run_date", lookback_days
    )


def build_backfill_requests(
    feeds: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build one request per feed and day in an inclusive date range."""
    days = F.explode(
        F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    )
    return build_feed_day_requests(
        feeds.withColumn("request_date", days), "request_date"
    )


def plan_requests(
    feeds: DataFrame,
    history: tuple[date, date] | None,
    run_dates: Sequence[date],
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build the daily requests for ``run_dates``, plus backfill requests if a ``history`` date range is given."""
    runs = feeds.withColumn("run_date", F.explode(array_literal(run_dates, "date")))
    daily = build_feed_day_requests(runs, "run_date", lookback_days)
    return (
        daily.unionByName(build_backfill_requests(feeds, *history))
        if history
        else daily
    )


def build_feed_day_requests(
    feed_days: DataFrame, day_column: str, lookback_days: int = 0
) -> DataFrame:
    """Build one request for each given feed and day, for example to fill gaps left by a backfill."""
    first_day = window_start(day_column, lookback_days).alias("start_date")
    return feed_days.select(
        "feed_id", "params", first_day, F.col(day_column).alias("end_date")
    )


def _parse_records(body: str | None) -> list | None:
    try:
        records = json.loads(body)["response"]["data"]
    except (TypeError, ValueError, KeyError):
        return None
    return records if isinstance(records, list) else None


def _fetch_pages(endpoint: Endpoint, key: str | None, request: dict) -> Iterator[dict]:
    """Paginate through a request of any length, lazily yielding one row per page attempt.

    Pagination ends at the first page that is not full. It is aborted if a page exhausts its retries and no
    ``last_page`` is set, or if the source ignores the offset and repeats a page. An aborted response has no final
    page and is not loaded.
    """
    first_page = request.get("first_page") or 1
    last_page = request.get("last_page")
    row_cap = request.get("row_cap") or endpoint.row_cap
    # Query parameters defined by the source API.
    params = {
        "frequency": "daily",
        "data[0]": "value",
        "start": str(request["start_date"]),
    }
    params |= {"end": str(request["end_date"]), "length": row_cap}
    params |= dict(request["params"] or ()) | ({"api_key": key} if key else {})
    first_records = None
    for page in range(first_page, last_page + 1) if last_page else count(first_page):
        for attempt in range(endpoint.attempts):
            time.sleep(endpoint.pause_seconds * 2**attempt)
            page_params = {**params, "offset": (page - 1) * row_cap}
            status, body = endpoint.send(
                endpoint.url, page_params, endpoint.timeout_seconds
            )
            yield request | {
                "page_number": page,
                "attempt": attempt,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "row_cap": row_cap,
                "http_status": status,
                "body": body.replace(key, "<key>") if key and body else body,
            }
            if (records := _parse_records(body)) is not None:
                break
        if records is None and last_page:
            continue
        if records is None or len(records) < row_cap or records == first_records:
            return
        first_records = first_records or records


def fetch(requests: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Send ``requests`` and return one ``source_pages`` row per page attempt, including failed attempts.

    A request may specify a page range with ``first_page``, ``last_page`` and ``row_cap``. Every action on the result
    resends the requests, so write it once and read it back for further processing.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = os.environ.get(endpoint.key_variable or "")
        if endpoint.key_variable and not key:
            raise RuntimeError(
                f"Set {endpoint.key_variable} in the executors' environment"
            )
        rows, buffered_chars = [], 0
        for request in (request for batch in batches for request in batch.to_pylist()):
            for row in _fetch_pages(endpoint, key, request):
                rows.append(row)
                buffered_chars += len(row["body"] or " ")
                if buffered_chars > _HAND_OVER_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, _ATTEMPT)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ATTEMPT)

    register_pickle_by_value()
    schema = from_arrow_schema(_ATTEMPT, prefer_timestamp_ntz=True)
    attempts = requests.repartition(
        endpoint.connections, "feed_id", "end_date"
    ).mapInArrow(fetch_partition, schema)
    page_id = F.xxhash64(
        "feed_id", "end_date", "page_number", "fetched_at", "attempt"
    ).alias("page_id")
    return attempts.select(page_id, "*").drop("attempt")
