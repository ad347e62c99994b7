"""Tests for versioned tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadledger import runtime
from loadledger.sources.folders import HadoopFileSystem
from loadledger.sources.store import Store
from loadledger.sources.versioned import StreamBatch
from tests.builders import day, make_df, rows_of

SCHEMA = "period date, value int"


@pytest.fixture
def table(store):
    return store.table("numbers", SCHEMA, "period")


def numbers(spark, *pairs):
    return make_df(
        spark, SCHEMA, [(day(day_number), value) for day_number, value in pairs]
    )


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert (table.read().dtypes, table.read().count()) == (
        [("period", "date"), ("value", "int")],
        0,
    )


def test_replace_overwrites_only_target_partitions_and_keeps_earlier_versions(
    spark, table
):
    table.replace(numbers(spark, (1, 1), (2, 2), (3, 3)))
    original_df = table.read()
    table.replace(numbers(spark, (2, 20)), [day(3)])
    assert rows_of(table.read()) == [(day(1), 1), (day(2), 20)]
    assert rows_of(table.read([day(2), day(9)])) == [(day(2), 20)]
    assert (
        rows_of(original_df)
        == rows_of(table.read(version=1))
        == [(day(n), n) for n in (1, 2, 3)]
    )
    assert [folder.rsplit("=", 1)[1] for folder in table.superseded_folders()] == [
        "2024-01-02",
        "2024-01-03",
    ]


def test_append_ignores_replayed_stream_batch(spark, table):
    for batch in (("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 1)):
        table.append(numbers(spark, (1, 1)), StreamBatch(*batch))
    assert table.read().count() == 3


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(numbers(spark, (1, 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(
            table.read().withColumn("value", F.raise_error("made-up failure"))
        )
    assert rows_of(table.read()) == [(day(1), 1)]


def test_append_rejects_null_partition_date(spark, table):
    with pytest.raises(ValueError, match="period"):
        table.append(numbers(spark, (None, 1)))
    assert table.version() == 0


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = f"{tmp_path}/1.json"
    fs.create_atomically(path, "first")
    with pytest.raises(FileExistsError):
        fs.create_atomically(path, "second")
    assert fs.read_text(path) == "first"


def test_opening_nonexistent_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.existing(spark, f"{tmp_path}/nowhere")


def test_scratch_store_uses_configured_checkpoint_dir(spark):
    assert Store.scratch(spark).root.startswith(
        spark.conf.get(runtime.CHECKPOINT_SETTING)
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(cluster_session)
