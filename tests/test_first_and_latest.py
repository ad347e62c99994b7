"""Tests that first and latest readings are computed in partitions of bounded size."""

from pyspark.sql import functions as F

from loadledger.operators import skew
from loadledger.operators.history import first_and_latest
from tests.builders import day, make_df, make_observation, rows_of


def test_sort_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 300, raising=False)
    rows = [
        make_observation(run, 1, value, str(key))
        for key in range(2000)
        for run, value in ((1, 5), (1, 7), (2, 6))
    ]
    result_df = first_and_latest(make_df(spark, "raw_snapshots", rows))
    assert (
        rows_of(result_df, "first_seen", "last_seen", "value_first", "value_latest")
        == [(day(1), day(2), 7, 6)] * 2000
    )
    partition_counts_df = (
        result_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 200
