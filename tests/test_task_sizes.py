"""Tests for task size limits in series file merges, series file reads and revision audits."""

import pytest

from loadledger import runtime
from loadledger.jobs import series_files
from loadledger.operators import revisions
from loadledger.plans.catalog import all_queries
from loadledger.sources import series_folder
from loadledger.task_sizes import small_tasks
from tests.builders import day, make_df, make_observation, rows_of, write_tables

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_merge_uses_small_partitions_and_read_parallelism_scales_with_file_count(
    spark, tmp_path, monkeypatch
):
    advisory_sizes = []
    original_checkpointed = series_files.checkpointed

    def checkpoint_spy(df):
        advisory_sizes.append(spark.conf.get(ADVISORY_PARTITION_SIZE_KEY))
        return original_checkpointed(df)

    monkeypatch.setattr(series_files, "checkpointed", checkpoint_spy)
    monkeypatch.setattr(series_folder, "_SERIES_PER_TASK", 5, raising=False)
    snapshots_df = make_df(
        spark,
        "raw_snapshots",
        [
            make_observation(2, 1, series_id, f"{series_id:02d}", None)
            for series_id in range(50)
        ],
    )
    stored_df = series_files.update_series_files(snapshots_df, str(tmp_path))
    assert rows_of(stored_df) == [
        ("respondent", f"{series_id:02d}", day(1), series_id, 1)
        for series_id in range(50)
    ]
    assert (
        set(advisory_sizes) == {str(8 << 20)}
        and spark.conf.get(ADVISORY_PARTITION_SIZE_KEY, None) is None
    )
    assert (
        series_folder.read_series_folder(spark, str(tmp_path)).rdd.getNumPartitions()
        == 10
    )


def test_small_tasks_keeps_stricter_settings_and_restores_conf_on_failure(spark):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    original_conf = session.conf.getAll
    with pytest.raises(ZeroDivisionError), small_tasks(session, 900):
        assert (
            session.conf.get(MAX_PARTITION_BYTES_KEY),
            session.conf.get(INITIAL_PARTITION_NUM_KEY),
        ) == (str(1 << 20), "900")
        raise ZeroDivisionError
    assert session.conf.getAll == original_conf


def test_overlapping_small_tasks_contexts_can_exit_in_any_order(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    first_context = small_tasks(session, 900)
    second_context = small_tasks(session, 50)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(INITIAL_PARTITION_NUM_KEY) == "900"
    assert session.conf.getAll == original_conf


def test_revision_audit_scans_for_changed_keys_with_small_partitions(
    spark, tmp_path, monkeypatch
):
    captured_settings = []
    original_checkpointed_with = revisions.checkpointed_with

    def checkpoint_spy(*args):
        captured_settings.extend(
            spark.conf.get(conf_key, None)
            for conf_key in (MAX_PARTITION_BYTES_KEY, INITIAL_PARTITION_NUM_KEY)
        )
        return original_checkpointed_with(*args)

    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", 500)
    monkeypatch.setattr(revisions, "checkpointed_with", checkpoint_spy)
    rows = [
        make_observation(snapshot_day, 1, key + snapshot_day, str(key))
        for key in range(1000)
        for snapshot_day in (1, 2)
    ]
    assert (
        all_queries()["job_revision_audit"](
            spark, write_tables(tmp_path, raw_snapshots=rows)
        ).count()
        == 1000
    )
    max_partition_bytes, shuffle_partitions = captured_settings
    assert max_partition_bytes == str(16 << 20) and int(shuffle_partitions) > 20
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
        and spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None
    )
