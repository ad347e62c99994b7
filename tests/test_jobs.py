"""Tests for batch job outputs, idempotent reruns and failure recovery."""

import pytest
from pyspark.sql import functions as F

from loadledger.jobs.audit import audit_revisions
from loadledger.jobs.backfill import run_backfill
from loadledger.jobs.daily import run_daily_ingest
from loadledger.jobs.lifecycle import bootstrap_then_daily
from loadledger.jobs.series import (
    init_store_from_series,
    apply_retention,
    upsert_snapshots,
)
from loadledger.operators.series import union_kinds
from loadledger.plans.ingest_sql import JOB_DAILY_INGEST
from loadledger.sources.store import Store
from loadledger.sources.tables import read_both_series, read_table
from tests.builders import (
    body,
    day,
    make_df,
    make_observation,
    record,
    response,
    rows_of,
    make_series_rows,
)
from tests.comparison import assert_matches_sql
from tests.stops import INJECTED_FAILURE_MESSAGE, stop_at_commit

# Synthetic responses, some intentionally malformed.
RUNS = [
    response(1, 2, body(record(1, 100), record(2, 110), record(2, 9, kind="F"))),
    response(2, 3, body(record(2, 115), record(3, 120), record(2, 9, kind="F"))),
    response(3, 4, "<html>down</html>"),
    response(4, 5, body(record(3, 120), record(5, 130))),
]
HISTORY = [
    response(n, n, {3: body(), 5: "{"}.get(n, body(record(n, n)))) for n in range(1, 10)
]


def adopt(store, rows):
    init_store_from_series(
        store,
        union_kinds({"respondent": make_df(store.spark, "respondent_series", rows)}),
        ["respondent"],
    )


def ingest(store, responses=RUNS, runs=None):
    run_daily_ingest(
        store,
        make_df(store.spark, "daily_responses", responses),
        runs and [day(run) for run in runs],
    )


def values(store, respondent="A"):
    rows = store.series["respondent"].read().collect()
    return {
        (row.period - day(0)).days: row.value
        for row in rows
        if row.respondent == respondent
    }


def read_store_contents(store):
    tables = (
        store.snapshots,
        store.revisions,
        store.rejected_responses,
        store.backfill_holes,
    )
    series_dfs = (table.read_current() for table in store.series.values())
    return [*(rows_of(table.read()) for table in tables), *map(rows_of, series_dfs)]


@pytest.fixture(scope="module")
def ingested(spark):
    store = Store.scratch(spark)
    ingest(store)
    return store


def test_daily_job_stores_snapshots_revisions_series_and_failures(ingested):
    assert ingested.snapshots.partitions() == [day(2), day(3), day(5)]
    assert ingested.snapshots.read([day(2)]).count() == 3
    assert ingested.revisions.partitions() == [day(3)]
    assert rows_of(ingested.revisions.read(), "period", "value_old", "value_new") == [
        (day(2), 110, 115)
    ]
    assert rows_of(ingested.rejected_responses.read(), "response_id", "status") == [
        (3, "failed")
    ]
    assert values(ingested) == {1: 100, 2: 115, 3: 120, 5: 130}


def test_daily_job_is_idempotent_and_order_independent(store, ingested):
    for run in (5, 3, 4, 2, 3):
        ingest(store, runs=[run])
    assert read_store_contents(store) == read_store_contents(ingested)


@pytest.mark.parametrize("commits", range(5))
def test_daily_job_recovers_after_failure(store, ingested, commits):
    with stop_at_commit(commits), pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        ingest(store)
    ingest(store)
    assert read_store_contents(store) == read_store_contents(ingested)


def test_rerun_with_new_response_overwrites_snapshot_and_revisions(store):
    ingest(store)
    ingest(
        store,
        [*RUNS, response(5, 3, body(record(2, 110), record(3, 121)), hour=20)],
        runs=[3],
    )
    assert rows_of(store.snapshots.read([day(3)]), "value") == [(110,), (121,)]
    assert rows_of(
        store.revisions.read(), "revision_date", "value_old", "value_new"
    ) == [(day(5), 121, 120)]
    assert values(store) == {1: 100, 2: 110, 3: 120, 5: 130}


@pytest.mark.parametrize("commits", [None, 2])
def test_rerun_retracts_aggregates_missing_from_new_response(spark, store, commits):
    adopt(
        store,
        make_series_rows("adopted", [7])
        + make_series_rows("earlier", [8])
        + make_series_rows("unknown", [None]),
    )
    names = ["A", "adopted", "backfilled", "earlier", "new", "unknown"]
    initial_responses = [
        response(1, 2, body(record(1, 20, "earlier"))),
        response(
            2, 3, body(*(record(1, 30, name) for name in names), record(-40, 31, "new"))
        ),
    ]
    ingest(store, initial_responses)
    backfill_df = make_df(
        spark, "backfill_responses", [response(1, 1, body(record(1, 9, "backfilled")))]
    )
    run_backfill(store, backfill_df, day(1), day(1))

    rerun_responses = [
        *initial_responses,
        response(3, 3, body(record(1, 101)), hour=20),
    ]
    if commits:
        with stop_at_commit(commits), pytest.raises(
            RuntimeError, match=INJECTED_FAILURE_MESSAGE
        ):
            ingest(store, rerun_responses, runs=[3])
    ingest(store, rerun_responses, runs=[3])
    assert rows_of(store.read_series(), "name", "value", "snapshot_date", "source") == [
        ("A", 101, day(3), "snapshot"),
        ("East", 101, day(3), "snapshot"),
        ("adopted", 7, None, "adopted"),
        ("backfilled", 9, None, "backfill"),
        ("earlier", 20, day(2), "snapshot"),
        ("unknown", None, None, "adopted"),
    ]


def test_rerun_after_first_attempts_matches_single_batch_ingest(
    spark, store, data_root
):
    sample_dir = f"{data_root}/sf0.01"
    responses_df = read_table(spark, sample_dir, "daily_responses")
    first_response_id = F.min_by("response_id", "fetched_at").alias("response_id")
    first_attempts_df = responses_df.groupBy("feed_id", "run_date").agg(
        first_response_id
    )
    init_store_from_series(store, read_both_series(spark, sample_dir))
    run_daily_ingest(
        store, responses_df.join(first_attempts_df, "response_id", "left_semi")
    )
    series_df = run_daily_ingest(store, responses_df).selectExpr(
        "kind", "name", "period", "value", "snapshot_date AS run_date"
    )
    assert_matches_sql(series_df, JOB_DAILY_INGEST, sample_dir)


def test_backfill_records_failed_and_empty_days_and_writes_no_snapshots(spark, store):
    adopt(store, make_series_rows("A", [0.5, ..., None]))
    for end_day in (8, 4):
        run_backfill(
            store, make_df(spark, "backfill_responses", HISTORY), day(1), day(end_day)
        )
    assert values(store) == {1: 1, 2: 2, 3: None, 4: 4, 6: 6, 7: 7, 8: 8}
    assert rows_of(store.backfill_holes.read(), "request_date", "status") == [
        (day(3), "empty"),
        (day(5), "failed"),
    ]
    assert store.snapshots.partitions() == []


def test_daily_runs_take_precedence_unless_backfill_is_at_least_as_recent(spark, store):
    ingest(store)
    backfill_df = make_df(spark, "backfill_responses", HISTORY)
    run_backfill(store, backfill_df, day(1), day(4))
    assert values(store) == {1: 100, 2: 115, 3: 120, 4: 4, 5: 130}
    run_backfill(store, backfill_df, day(1), day(4), as_of=day(2))
    assert values(store) == {1: 1, 2: 115, 3: 120, 4: 4, 5: 130}


@pytest.mark.parametrize("commits", [1, 6])
def test_bootstrap_then_daily_recovers_after_failure(spark, store, commits):
    input_dfs = make_df(spark, "backfill_responses", HISTORY), make_df(
        spark, "daily_responses", RUNS
    )
    with stop_at_commit(commits), pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        bootstrap_then_daily(store, *input_dfs)
    weekly_df = bootstrap_then_daily(store, *input_dfs).filter("kind = 'timezone'")
    assert rows_of(weekly_df, "week_start", "days", "total") == [
        (day(1), 7, 482),
        (day(8), 2, 17),
    ]


def test_upsert_rewrites_only_affected_partitions_and_preserves_unmatched_rows(
    spark, store
):
    adopt(
        store,
        make_series_rows("A", [10, 20, 7])
        + make_series_rows("B", [5], 2)
        + make_series_rows("A", [1], 40),
    )
    snapshots_df = make_df(
        spark,
        "raw_snapshots",
        [
            make_observation(5, 2, 25),
            make_observation(5, 3, 7),
            make_observation(5, 4, 30),
        ],
    )
    merged_df = upsert_snapshots(store, snapshots_df).filter("name = 'A'")
    assert rows_of(merged_df, "period", "value_before", "action") == [
        (day(1), 10, "kept"),
        (day(2), 20, "updated"),
        (day(3), 7, "unchanged"),
        (day(4), None, "inserted"),
        (day(40), 1, "kept"),
    ]
    assert (values(store), values(store, "B")) == (
        {1: 10, 2: 25, 3: 7, 4: 30, 40: 1},
        {2: 5},
    )
    assert [folder.rsplit("=", 1)[1] for folder in store.superseded_folders()] == [
        "2024-01-01"
    ]


def upsert(store, *rows):
    return upsert_snapshots(store, make_df(store.spark, "raw_snapshots", rows))


def test_unchanged_values_skip_partition_rewrite_but_supersede_late_arriving_run(store):
    upsert(
        store,
        make_observation(3, 1, 10),
        make_observation(3, 2, 20),
        make_observation(3, -5, 1),
    )
    files_before = [table.read().inputFiles() for table in store.series.values()]
    upsert(store, make_observation(6, 1, 10), make_observation(6, -5, 1))
    upsert(store, make_observation(7, 2, 20))
    upsert(store, make_observation(5, 1, 11))
    assert [
        table.read().inputFiles() for table in store.series.values()
    ] == files_before
    assert set(rows_of(store.read_series(), "value", "snapshot_date")) == {
        (1, day(6)),
        (10, day(6)),
        (20, day(7)),
    }

    upsert(store, make_observation(8, 2, 21), make_observation(8, -5, 1))
    table = store.series["respondent"]
    assert [folder.rsplit("=", 1)[1] for folder in table.superseded_folders()] == [
        "2024-01-01"
    ]
    assert table.restatements.partitions() == [day(-30)]
    assert rows_of(table.read_current(), "value", "snapshot_date") == [
        (1, day(8)),
        (10, day(6)),
        (21, day(8)),
    ]


def test_rerun_retracts_restatements(store):
    adopt(store, make_series_rows("A", [10]))
    initial_response = response(1, 2, body(record(1, 10)))
    ingest(store, [initial_response])
    assert rows_of(store.read_series(), "name", "source") == [
        ("A", "snapshot"),
        ("East", "snapshot"),
    ]
    ingest(
        store,
        [initial_response, response(2, 2, body(record(1, 10, kind="F")), hour=20)],
    )
    assert rows_of(store.read_series(), "name", "value", "snapshot_date", "source") == [
        ("A", 10, None, "adopted")
    ]


def test_failed_upsert_preserves_existing_rows(spark, store):
    adopt(store, make_series_rows("A", [10, 20]))
    with stop_at_commit(0), pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        upsert_snapshots(
            store, make_df(spark, "raw_snapshots", [make_observation(5, 2, 25)])
        )
    assert values(store) == {1: 10, 2: 20}


def test_reinitializing_store_preserves_ingested_values(store):
    adopt(store, make_series_rows("A", [1]))
    ingest(store, runs=[2])
    adopt(store, make_series_rows("A", [1, 2, 3]))
    assert values(store) == {1: 100, 2: 110, 3: 3}


def test_retention_keeps_one_year_in_new_version_and_is_idempotent(store):
    adopt(store, make_series_rows("A", [None] * 400) + make_series_rows("gone", [1, 2]))
    with stop_at_commit(0), pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        apply_retention(store)
    assert rows_of(apply_retention(store)) == [
        ("A", 35, 365, day(36)),
        ("gone", 2, 0, None),
    ]
    assert rows_of(apply_retention(store)) == [("A", 0, 365, day(36))]
    assert store.series["respondent"].read(version=1).count() == 402


def test_audit_compares_all_types_and_null_keys_but_not_added_or_removed_rows(
    spark, store
):
    old_rows = [
        make_observation(2, 1, 100),
        make_observation(2, 2, 110),
        make_observation(2, 2, 50, "E", note="old"),
    ]
    old_rows += [
        make_observation(2, 2, 9, kind="X"),
        make_observation(2, 2, 7, "S", None),
    ]
    new_rows = [
        make_observation(6, 2, 115),
        make_observation(6, 2, 50, "E", note="new"),
        make_observation(6, 3, 120),
    ]
    new_rows += [
        make_observation(6, 2, 8, kind="X"),
        make_observation(6, 2, 6, "S", None),
    ]
    snapshots_df = make_df(
        spark, "raw_snapshots", [*old_rows, *new_rows, make_observation(7, 2, 115)]
    )
    for audit_date in (None, None, day(6)):
        revisions_df = audit_revisions(store, snapshots_df, audit_date)
        assert rows_of(revisions_df, "value_old", "value_new") == [
            (7, 6),
            (9, 8),
            (110, 115),
        ]
    for unrevised_date in (day(2), day(7)):
        assert audit_revisions(store, snapshots_df, unrevised_date).count() == 0
    assert (store.revisions.partitions(), store.revisions.read().count()) == (
        [day(6)],
        3,
    )
