"""Test streaming ingestion of responses paginated across micro-batches against the batch job, using synthetic pages."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from loadledger.jobs.daily import build_snapshots
from loadledger.sources.paging import pages_to_responses
from loadledger.sources.store import Store
from loadledger.sources.tables import read_landed_responses, stream_with_schema
from loadledger.streaming.responses import landing_summary, start_landing
from tests.builders import page, rows_of, write_parquet
from tests.stops import INJECTED_FAILURE_MESSAGE, stop_at_commit


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def land_and_process_pages(store, landing, *pages):
    """Write ``pages``, if any, to a new landing file and run the stream until all available input is processed."""
    if pages:
        write_parquet(
            landing / f"{len([*landing.iterdir()])}.parquet", "source_pages", pages
        )
    stream_df = pages_to_responses(
        stream_with_schema(store.spark, str(landing), "source_pages", 1), "run_date"
    )
    start_landing(stream_df, store).awaitTermination()


def read_snapshot_values(store):
    return [value for (value,) in rows_of(store.snapshots.read(), "value")]


def assert_equals_batch_job(store, landing):
    batch_store = Store.scratch(store.spark)
    build_snapshots(
        batch_store, read_landed_responses(store.spark, str(landing), "daily_responses")
    )
    assert rows_of(store.snapshots.read()) == rows_of(batch_store.snapshots.read())
    assert rows_of(store.rejected_responses.read()) == rows_of(
        batch_store.rejected_responses.read()
    )


def test_resumed_response_loads_and_leaves_quarantine_when_last_missing_page_arrives(
    store, landing
):
    land_and_process_pages(
        store, landing, page(1, 1, [1, 2]), page(2, 2, None), page(3, 3, [5])
    )
    assert read_snapshot_values(store) == []
    assert rows_of(store.rejected_responses.read(), "status") == [
        ("capped",),
        ("capped",),
        ("failed",),
    ]
    land_and_process_pages(store, landing, page(4, 2, [3, 4], hour=13))
    assert read_snapshot_values(store) == [1, 2, 3, 4, 5]
    assert rows_of(store.rejected_responses.read(), "response_id", "status") == [
        (2, "failed")
    ]
    assert rows_of(
        landing_summary(store), "response_id", "stored_records", "confirmed_total"
    ) == [(4, 5, 15)]


def test_rerun_overwrites_snapshot_only_when_complete(store, landing):
    land_and_process_pages(store, landing, page(1, 1, [1]), page(2, 1, [9], feed=2))
    version = store.snapshots.version()
    land_and_process_pages(
        store, landing, page(3, 1, [2, 3], hour=13), page(4, 2, None, hour=13)
    )
    assert store.snapshots.version() == version
    land_and_process_pages(store, landing, page(5, 2, [], hour=14))
    assert read_snapshot_values(store) == [2, 3, 9]


def test_response_that_becomes_incomplete_reverts_to_previous_response_or_is_removed(
    store, landing
):
    reruns = [
        page(feed * 10 + n, n, [feed] * (3 - n), feed, hour=13)
        for feed in (1, 2)
        for n in (1, 2)
    ]
    land_and_process_pages(store, landing, page(1, 1, [7]), *reruns)
    land_and_process_pages(
        store,
        landing,
        *(page(feed * 10 + 3, 2, [feed, feed], feed, hour=14) for feed in (1, 2)),
    )
    assert read_snapshot_values(store) == [7]
    assert rows_of(landing_summary(store), "feed_id", "response_id") == [(1, 1)]


def test_stream_matches_batch_job_regardless_of_page_order_and_batching(store, landing):
    rng = random.Random(0)
    pages = []
    for page_id in range(500):
        values = rng.choice([None, [], [page_id], [page_id, -page_id]])
        period = rng.choice([1] * 9 + ["never"])
        pages.append(
            page(
                page_id,
                rng.randint(1, 3),
                values,
                rng.randrange(60),
                rng.randrange(4),
                period,
            )
        )
    pages += rng.sample(pages, 40)
    for batch_index in range(3):
        land_and_process_pages(store, landing, *pages[batch_index::3])
    assert len(read_snapshot_values(store)) > 30
    assert_equals_batch_job(store, landing)


@pytest.mark.parametrize("commits", range(4))
def test_pages_load_exactly_once_after_failure_at_any_commit(store, landing, commits):
    land_and_process_pages(store, landing, page(1, 1, [1, 2]))
    with stop_at_commit(commits, after=True), pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        land_and_process_pages(store, landing, page(2, 2, [3], hour=13))
    land_and_process_pages(store, landing)
    assert read_snapshot_values(store) == [1, 2, 3]
    assert (
        store.landed_pages.read().count(),
        store.rejected_responses.read().count(),
    ) == (2, 0)
    assert rows_of(store.accepted_responses.read(), "response_id") == [(2,)]
