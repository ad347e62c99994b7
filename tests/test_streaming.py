"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from loadledger.plans import streams_sql
from loadledger.sources.paging import pages_to_responses
from loadledger.sources.tables import read_table, stream_with_schema
from loadledger.streaming import responses, snapshots
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    body,
    day,
    make_observation,
    page,
    record,
    response,
    rows_of,
    write_parquet,
    write_tables,
)
from tests.comparison import assert_matches_sql
from tests.stops import INJECTED_FAILURE_MESSAGE, stop_at_commit

TABLES = generate_edge_case_tables(seed=2)
STREAMS = {
    "STREAM_INGEST": (
        snapshots.start_ingest,
        lambda store: store.read_series().drop("source", "month_start"),
    ),
    "STREAM_REVISIONS": (
        snapshots.start_revision_log,
        lambda store: store.revisions.read().drop(
            "note_old", "note_new", "extras_old", "extras_new"
        ),
    ),
    "STREAM_LATEST_OBSERVATIONS": (
        snapshots.start_latest_observations,
        lambda store: store.latest_observations.read().drop("week_start"),
    ),
    "STREAM_MONTHLY_KPIS": (
        snapshots.start_monthly_key_figures,
        lambda store: store.monthly_key_figures.read(),
    ),
    "STREAM_OUTLIER_ALERTS": (
        snapshots.start_outlier_alerts,
        lambda store: store.outlier_alerts.read().drop("week_start"),
    ),
    "STREAM_LAND_RESPONSES": (responses.start_landing, responses.landing_summary),
    "STREAM_FETCH_HEALTH": (
        responses.start_fetch_health,
        lambda store: store.fetch_health.read().drop("month_start"),
    ),
}


class FileStreamHarness:
    """Write input files to a landing directory and restart the streaming query on each call to ``drain``."""

    def __init__(self, store, folder, start, *inputs):
        self.store = store
        self.folder = folder / "landing"
        self.start = start
        self.inputs = inputs
        self.table = (
            "daily_responses"
            if start.__module__ == responses.__name__
            else "raw_snapshots"
        )
        self.files = 0

    def drain(self, *batches):
        for rows in batches:
            self.files += 1
            write_parquet(self.folder / f"{self.files}.parquet", self.table, rows)
        stream_df = stream_with_schema(
            self.store.spark, str(self.folder), self.table, files_per_batch=1
        )
        self.start(stream_df, self.store, *self.inputs).awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_split_reordered_and_interrupted_input(
    spark, store, tmp_path, name
):
    start_stream, read_result = STREAMS[name]
    data_dir = write_tables(tmp_path / "tables", **TABLES)
    static_inputs = (
        [read_table(spark, data_dir, "respondent_series")]
        if start_stream is snapshots.start_outlier_alerts
        else []
    )
    harness = FileStreamHarness(store, tmp_path, start_stream, *static_inputs)

    rows = random.Random(3).sample(TABLES[harness.table], len(TABLES[harness.table]))
    late_rows = [row for row in rows if row[0] in (day(2), day(11), day(32))]
    on_time_rows = [row for row in rows if row[0] not in (day(2), day(11), day(32))]
    harness.drain(on_time_rows[0::3], [])
    with stop_at_commit(0, after=True), pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        harness.drain(on_time_rows[1::3])
    with stop_at_commit(1), pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        harness.drain(on_time_rows[2::6], on_time_rows[5::6])
    harness.drain(late_rows)
    assert_matches_sql(read_result(store), getattr(streams_sql, name), data_dir)


def test_ingest_keeps_latest_snapshot_value_instead_of_summing(store, tmp_path):
    harness = FileStreamHarness(store, tmp_path, snapshots.start_ingest)
    harness.drain([make_observation(2, 1, 104)], [make_observation(3, 1, 105)])
    harness.drain([make_observation(1, 1, 100)])
    assert rows_of(store.read_series(), "value", "snapshot_date") == [(105, day(3))] * 2


@pytest.mark.parametrize(("commits", "after"), [(1, False), (3, True)])
def test_unchanged_values_do_not_rewrite_month_partitions_even_on_replay(
    store, tmp_path, commits, after
):
    harness = FileStreamHarness(store, tmp_path, snapshots.start_ingest)
    harness.drain([make_observation(2, 1, 104)])
    original_files = [table.read().inputFiles() for table in store.series.values()]
    with stop_at_commit(commits, after), pytest.raises(
        StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
    ):
        harness.drain([make_observation(4, 1, 104)])
    harness.drain([make_observation(3, 1, 99)])
    assert [
        table.read().inputFiles() for table in store.series.values()
    ] == original_files
    harness.drain([make_observation(4, 1, 1)])
    assert rows_of(store.read_series(), "value", "snapshot_date") == [(105, day(4))] * 2


def test_late_snapshot_invalidates_revision_spanning_its_date(store, tmp_path):
    harness = FileStreamHarness(store, tmp_path, snapshots.start_revision_log)
    harness.drain([make_observation(1, 1, 100), make_observation(3, 1, 105)])
    assert rows_of(store.revisions.read(), "previous_date", "revision_date") == [
        (day(1), day(3))
    ]
    harness.drain([make_observation(2, 1, 105)])
    assert rows_of(store.revisions.read(), "previous_date", "revision_date") == [
        (day(1), day(2))
    ]


def test_batch_appends_revisions_only_for_its_own_rows(store, tmp_path):
    harness = FileStreamHarness(store, tmp_path, snapshots.start_revision_log)
    harness.drain(
        [
            make_observation(1, 1, 100),
            make_observation(2, 1, 105),
            make_observation(1, 1, 7, "B"),
        ]
    )
    harness.drain([make_observation(2, 1, 8, "B"), make_observation(1, 1, 101)])
    assert rows_of(store.revisions.read(), "value_old", "value_new") == [
        (7, 8),
        (100, 105),
        (101, 105),
    ]
    assert store.revisions.superseded_folders() == []


def test_rerun_with_fewer_pages_replaces_all_feed_pages(spark, store, tmp_path):
    for run_index, pages in enumerate(
        [[page(1, 1, [1, 2]), page(2, 2, [3])], [page(3, 1, [4], hour=13)]]
    ):
        write_parquet(
            tmp_path / "pages" / f"{run_index}.parquet", "source_pages", pages
        )
        stream_df = pages_to_responses(
            stream_with_schema(spark, str(tmp_path / "pages"), "source_pages"),
            "run_date",
        )
        responses.start_landing(stream_df, store).awaitTermination()
        assert (
            rows_of(store.snapshots.read(), "value")
            == [[(1,), (2,), (3,)], [(4,)]][run_index]
        )


def test_newer_response_replaces_only_its_feed_and_failures_are_quarantined_once(
    store, tmp_path
):
    harness = FileStreamHarness(store, tmp_path, responses.start_landing)
    failed_response = response(9, 1, None, hour=23)
    harness.drain(
        [
            response(1, 1, body(record(1, 1), record(1, 2))),
            response(2, 1, body(record(1, 5)), 2),
            failed_response,
        ]
    )
    harness.drain(
        [
            response(3, 1, body(record(1, 3)), hour=13),
            response(4, 1, body(record(1, 6)), 2, 1),
            failed_response,
        ]
    )
    assert rows_of(store.snapshots.read(), "feed_id", "value") == [(1, 3), (2, 5)]
    assert rows_of(store.rejected_responses.read(), "response_id") == [(9,)]


def test_latest_observations_are_idempotent_on_duplicate_delivery(store, tmp_path):
    rows = [
        make_observation(1, 1, 5),
        make_observation(1, 1, 7),
        make_observation(200, 1, 6),
    ]
    FileStreamHarness(store, tmp_path, snapshots.start_latest_observations).drain(
        rows, rows
    )
    stored_rows = rows_of(
        store.latest_observations.read(),
        "first_seen",
        "value_first",
        "last_seen",
        "value_latest",
    )
    assert stored_rows == [(day(1), 7, day(200), 6)]


def test_ingest_restart_from_new_checkpoint_does_not_double_count(
    store, tmp_path, monkeypatch
):
    harness = FileStreamHarness(store, tmp_path, snapshots.start_ingest)
    harness.drain([make_observation(1, 1, 5)], [make_observation(1, 1, 2)])
    monkeypatch.setattr(
        store, "stream_checkpoint", lambda name: str(tmp_path / "new checkpoint")
    )
    harness.drain([make_observation(1, 1, 1)])
    assert rows_of(store.read_series(), "value") == [(8,), (8,)]
