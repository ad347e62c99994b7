"""Tests that unchanged keys are filtered out before the shuffle, even with too many changed keys to broadcast."""

import pytest

from loadledger.operators import key_filter, revisions
from loadledger.operators.skew import key_hash
from loadledger.plans.catalog import all_queries, sql_of
from tests.builders import make_df, make_observation, rows_of, write_tables
from tests.comparison import assert_matches_sql

LOGS = [
    "stream_revisions",
    "detect_revisions",
    "job_revision_audit",
]


@pytest.mark.parametrize("name", LOGS)
def test_most_unchanged_keys_are_filtered_before_join(
    spark, tmp_path, monkeypatch, name
):
    row_counts = []

    def spy_probably_among(*args):
        filtered_df = key_filter.probably_among(*args)
        row_counts.append(filtered_df.count())
        return filtered_df

    monkeypatch.setattr(revisions, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(revisions, "probably_among", spy_probably_among)
    rows = [
        make_observation(run, 1, 0 if key % 10 else run, str(key))
        for key in range(3000)
        for run in (1, 2)
    ]
    data_dir = write_tables(tmp_path, raw_snapshots=rows)
    query = all_queries()[name]
    assert_matches_sql(query(spark, data_dir), sql_of(query), data_dir)
    assert len(row_counts) == 1 and 600 <= row_counts[0] < 1000


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "BROADCAST_ROWS", 20)
    df = spark.range(5000).select("id", key_hash(["id"]))
    filtered_df = key_filter.probably_among(df, df.filter("id < 1000").drop("id"), 1000)
    assert filtered_df.filter("id < 1000").count() == 1000


def test_filter_has_low_false_positive_rate(spark):
    df = spark.range(110_000).select("id", key_hash(["id"]))
    filtered_df = key_filter.probably_among(
        df, df.filter("id < 10000").drop("id"), 10_000
    )
    assert (
        filtered_df.filter("id < 10000").count() == 10_000
        and filtered_df.filter("id >= 10000").count() < 300
    )


def test_changed_keys_are_selected_without_shuffle_join(spark, monkeypatch, capsys):
    original_checkpointed = revisions.checkpointed

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpointed(df)

    monkeypatch.setattr(revisions, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(revisions, "checkpointed", explain_and_checkpoint)
    snapshots_df = make_df(
        spark, "raw_snapshots", [make_observation(run, 1, run) for run in (1, 2)]
    )
    assert rows_of(
        revisions.detect_revisions(snapshots_df), "value_old", "value_new"
    ) == [(1, 2)]
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(("copies", "joined"), [(1, 4), (revisions.CROWD_ROWS, 2)])
def test_false_positive_key_causes_no_revision_or_join_skew(
    spark, monkeypatch, copies, joined
):
    row_counts = []
    original_matches = revisions._matches

    def spy_matches(df, *args):
        row_counts.append(df.count())
        return original_matches(df, *args)

    monkeypatch.setattr(revisions, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(revisions, "probably_among", lambda df, *_: df)
    monkeypatch.setattr(revisions, "_matches", spy_matches)
    rows = [
        row
        for run in (1, 2)
        for row in [
            make_observation(run, 1, run),
            *[make_observation(run, 1, 7, "B")] * copies,
        ]
    ]
    revisions_df = revisions.detect_revisions(make_df(spark, "raw_snapshots", rows))
    assert rows_of(revisions_df, "respondent", "value_old", "value_new") == [
        ("A", 1, 2)
    ] and row_counts == [joined]
