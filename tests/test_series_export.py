"""Test that exports of many small files are written, listed and read on the executors."""

import pytest

from loadledger import runtime
from loadledger.operators.series import union_kinds
from loadledger.plans.catalog import all_queries, sql_of
from loadledger.sources import series_export
from loadledger.sources.series_export import export_series, read_exported_series
from tests.builders import (
    day,
    make_df,
    make_observation,
    rows_of,
    make_series_rows,
    write_tables,
)
from tests.comparison import assert_matches_sql

EXPORTS = [
    "sink_by_respondent",
    "export_series_csv",
]


@pytest.mark.parametrize("name", EXPORTS)
def test_export_is_read_without_listing_all_files_on_driver(spark, tmp_path, name):
    series = [
        row
        for number in range(30)
        for row in make_series_rows(str(number), [number, 0.5])
    ]
    snapshots = [
        make_observation(3, period, number, str(number))
        for number in range(30)
        for period in (2, 1)
    ]
    data_dir = write_tables(tmp_path, respondent_series=series, raw_snapshots=snapshots)
    query = all_queries()[name]
    exported_df = query(spark, data_dir)
    assert exported_df.inputFiles() == []
    assert_matches_sql(exported_df, sql_of(query), data_dir)


def test_export_writes_one_file_per_series_and_read_ignores_hidden_files(
    spark, tmp_path
):
    export_series(
        union_kinds(
            {"timezone": make_df(spark, "timezone_series", make_series_rows("A", [1]))}
        ),
        str(tmp_path),
    )
    (file,) = tmp_path.rglob("*.csv")
    assert (
        list(file.parent.iterdir()) == [file]
        and (tmp_path / "series" / "_SUCCESS").exists()
    )
    (file.parent / ".notes").write_text("not\na series\n")
    assert rows_of(read_exported_series(spark, str(tmp_path))) == [
        ("timezone", "A", day(1), 1, 1)
    ]


def test_export_parallelism_scales_with_table_size(spark, tmp_path, monkeypatch):
    partition_counts = []
    original_overwrite = series_export.overwrite_with_files

    def overwrite_spy(files_df, folder):
        partition_counts.append(files_df.rdd.getNumPartitions())
        original_overwrite(files_df, folder)

    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", 4000)
    monkeypatch.setattr(series_export, "overwrite_with_files", overwrite_spy)
    for num_series in (100, 400):
        rows = [
            row
            for name in range(num_series)
            for row in make_series_rows(str(name), [name + n / 64 for n in range(50)])
        ]
        data_dir = write_tables(tmp_path / str(num_series), respondent_series=rows)
        assert all_queries()["export_series_csv"](spark, data_dir).count() == len(rows)
    assert partition_counts[1] >= 3 * partition_counts[0]
