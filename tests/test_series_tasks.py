"""Window queries over series scale their task count with table size and avoid redundant shuffles and sorts."""

import re

import pytest

from loadledger import runtime
from loadledger.plans.catalog import all_queries
from tests.builders import make_series_rows, write_tables

SORT_COUNTS = {
    "learned_gap_fill": 2,
    "weekly_decomposition": 1,
    "cleaned_monthly_trend": 2,
    "interpolate_linear": 2,
}


def tables(data_dir, num_series):
    rows = [
        row
        for series_id in range(num_series)
        for row in make_series_rows(
            str(series_id), [series_id + n / 64 for n in range(50)]
        )
    ]
    return write_tables(data_dir, respondent_series=rows)


@pytest.mark.parametrize("name", SORT_COUNTS)
def test_sort_parallelism_scales_with_table_size_using_single_shuffle(
    spark, tmp_path, monkeypatch, capsys, name
):
    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", 4000, raising=False)
    partition_counts = []
    for num_series in (100, 400):
        all_queries()[name](
            spark, tables(tmp_path / str(num_series), num_series)
        ).explain()
        plan = capsys.readouterr().out
        (num_partitions,) = re.findall(
            r"Exchange hashpartitioning\(respondent#\d+, (\d+)\)", plan
        )
        partition_counts.append(int(num_partitions))
        assert plan.count("Sort [") == SORT_COUNTS[name]
    assert partition_counts[1] >= 3 * partition_counts[0]


def test_cleaning_log_write_parallelism_scales_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", 1000, raising=False)
    rows = [
        row
        for series_id in range(1000)
        for row in make_series_rows(str(series_id), [series_id, ..., series_id + 0.5])
    ]
    log_df = all_queries()["cleaning_log"](
        spark, write_tables(tmp_path, respondent_series=rows)
    )
    assert (
        log_df.count() == 1000
        and len(log_df.inputFiles()) > 2 * spark.sparkContext.defaultParallelism
    )
