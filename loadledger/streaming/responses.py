"""Streaming jobs that process responses from the daily fetch as they arrive."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadledger.functions.columns import evaluate_once, sum_or_zero
from loadledger.functions.dates import month_start
from loadledger.operators.rows import (
    distinct_days,
    keep_latest,
    stack,
    union_with_incoming,
)
from loadledger.runtime import (
    broadcast_if_small,
    cached,
    checkpointed,
    run_in_parallel,
    spread,
)
from loadledger.schemas import CONFIRMED
from loadledger.sources.paging import is_paged
from loadledger.sources.responses import (
    ATTEMPT_ORDER,
    get_latest_good_responses,
    get_rejected_responses,
    parse_responses,
    record_count,
    build_snapshot_rows,
)
from loadledger.sources.store import Store
from loadledger.sources.versioned import StreamBatch
from loadledger.streaming.runner import start

_FEED_RUN_KEY = ["feed_id", "run_date"]


def _replace_records(
    store: Store, feed_runs: DataFrame, valid: DataFrame
) -> list[date]:
    """Replace the records of ``feed_runs`` with those of their ``valid`` responses, if any; return the run dates."""
    if dates := distinct_days(feed_runs, "run_date"):
        replaced_keys = feed_runs.select(
            "feed_id", F.col("run_date").alias("snapshot_date")
        )
        unchanged = store.snapshots.read(dates).join(
            replaced_keys, ["feed_id", "snapshot_date"], "left_anti"
        )
        store.snapshots.replace(
            stack(
                unchanged,
                build_snapshot_rows(valid.join(feed_runs, _FEED_RUN_KEY, "left_semi")),
            ),
            dates,
        )
    return dates


def _upsert_accepted_responses(
    store: Store, valid: DataFrame, run_dates: list[date]
) -> None:
    """Upsert the ``valid`` responses that are newer than the accepted response for their feed run.

    Snapshots are written first, so if the stream stops between the writes, the replay selects the same responses.
    """
    candidates = union_with_incoming(
        store.accepted_responses.read(run_dates),
        valid.select(*_FEED_RUN_KEY, *ATTEMPT_ORDER),
    )
    with cached(
        keep_latest(candidates, _FEED_RUN_KEY, [*ATTEMPT_ORDER, "is_incoming"])
    ) as latest:
        if _replace_records(store, latest.filter("is_incoming"), valid):
            store.accepted_responses.replace(latest)


def _process_response_batch(store: Store, rows: DataFrame, batch: StreamBatch) -> None:
    with cached(parse_responses(spread(rows), keep_extras=True)) as parsed:
        run_dates = distinct_days(parsed, "run_date")
        quarantine = store.rejected_responses
        new_rejects = get_rejected_responses(parsed).join(
            quarantine.read(run_dates), "response_id", "left_anti"
        )
        run_in_parallel(
            store.spark,
            lambda: _upsert_accepted_responses(
                store, get_latest_good_responses(parsed, "run_date"), run_dates
            ),
            lambda: quarantine.append(new_rejects, batch),
        )


def _upsert_accepted_pages(
    store: Store, valid: DataFrame, feed_runs: DataFrame, run_dates: list[date]
) -> None:
    """Upsert the ``valid`` pages as the accepted responses for ``feed_runs``.

    A response is identified by its last landed page. Records are rewritten only if the response has a new page or
    was replaced or removed. Snapshots are written first, so if the stream stops between the writes, the replay
    detects the same changes.
    """
    accepted = store.accepted_responses.read(run_dates)
    attempt = F.struct(*ATTEMPT_ORDER)
    combined = stack(
        valid.select(*_FEED_RUN_KEY, "is_new", attempt.alias("now")),
        accepted.join(feed_runs, _FEED_RUN_KEY, "left_semi").select(
            *_FEED_RUN_KEY, attempt.alias("before")
        ),
    )
    latest = combined.groupBy(*_FEED_RUN_KEY).agg(
        *(F.max(name).alias(name) for name in ("is_new", "now", "before"))
    )
    changed = broadcast_if_small(
        latest.filter(F.col("is_new") | ~F.col("now").eqNullSafe(F.col("before")))
    )
    if dates := _replace_records(store, changed, valid):
        unchanged = store.accepted_responses.read(dates).join(
            changed, _FEED_RUN_KEY, "left_anti"
        )
        updates = changed.filter(F.col("now").isNotNull()).select(
            *_FEED_RUN_KEY, "now.*"
        )
        store.accepted_responses.replace(stack(unchanged, updates), dates)


def _process_page_batch(store: Store, rows: DataFrame, batch: StreamBatch) -> None:
    """Validate incoming pages together with stored pages from the same feed runs. No other pages are parsed."""
    with cached(spread(rows)) as incoming:
        run_dates = distinct_days(incoming, "run_date")
        feed_runs = broadcast_if_small(incoming.select(*_FEED_RUN_KEY).distinct())
        # On replay, this batch's pages may already be stored.
        existing = store.landed_pages.read(run_dates).join(
            feed_runs, _FEED_RUN_KEY, "left_semi"
        )
        existing = existing.join(
            broadcast_if_small(incoming.select("response_id")),
            "response_id",
            "left_anti",
        )
        parsed = parse_responses(
            stack(incoming.withColumn("is_new", F.lit(True)), existing),
            keep_extras=True,
        )
        other_rejects = store.rejected_responses.read(run_dates).join(
            feed_runs, _FEED_RUN_KEY, "left_anti"
        )
        run_in_parallel(
            store.spark,
            lambda: store.landed_pages.append(incoming, batch),
            lambda: _upsert_accepted_pages(
                store,
                get_latest_good_responses(parsed, "run_date"),
                feed_runs,
                run_dates,
            ),
            lambda: store.rejected_responses.replace(
                stack(other_rejects, get_rejected_responses(parsed)), run_dates
            ),
        )


def start_landing(
    responses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Stream responses into stored snapshots. A newer valid response replaces the records of its feed run.

    The pages of a response may arrive in any order and across files, for example after a resumed fetch. They are
    stored in ``landed_pages`` and stay quarantined until the response is complete. After each batch, the snapshots
    and the quarantine match what the daily job would produce from all pages received so far.
    """
    process_batch = (
        _process_page_batch if is_paged(responses) else _process_response_batch
    )
    return start(responses, store, "landing", partial(process_batch, store), interval)


def landing_summary(store: Store) -> DataFrame:
    """Return the accepted response ID, stored record count and total confirmed demand for each feed run."""
    totals = (
        store.snapshots.read()
        .groupBy("feed_id", F.col("snapshot_date").alias("run_date"))
        .agg(
            F.count("*").alias("stored_records"),
            sum_or_zero(F.when(F.col("type") == CONFIRMED, F.col("value"))).alias(
                "confirmed_total"
            ),
        )
    )
    return (
        store.accepted_responses.read()
        .select(*_FEED_RUN_KEY, "response_id")
        .join(totals, _FEED_RUN_KEY, "left")
        .fillna(0)
    )


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count distinct failed, empty and capped responses per clock hour, for streaming or batch input."""
    records = F.col("records")
    return (
        responses.select(
            "response_id",
            "fetched_at",
            "row_cap",
            evaluate_once(record_count()).alias("records"),
        )
        .distinct()
        .groupBy(
            F.col("fetched_at").cast("date").alias("fetch_date"),
            F.hour("fetched_at").alias("fetch_hour"),
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if(records.isNull()).alias("failed"),
            F.count_if(records == 0).alias("empty"),
            F.count_if(records >= F.col("row_cap")).alias("capped"),
            F.coalesce(F.sum(records), F.lit(0)).alias("records"),
        )
    )


def start_fetch_health(
    responses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the results of :func:`compute_hourly_health` into ``fetch_health``.

    This aggregation uses Spark's built-in state store, since it needs only a few bytes per response, not per record.
    """
    table = store.fetch_health

    def process_batch(rows: DataFrame, batch: StreamBatch) -> None:
        updates = checkpointed(rows.select("*", month_start("fetch_date")))
        combined = union_with_incoming(
            table.read(distinct_days(updates, "month_start")), updates
        )
        table.replace(
            keep_latest(combined, ["fetch_date", "fetch_hour"], ["is_incoming"]),
            batch=batch,
        )

    return start(
        compute_hourly_health(responses),
        store,
        "fetch_health",
        process_batch,
        interval,
        output_mode="update",
    )
