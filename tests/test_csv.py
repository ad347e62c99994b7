"""Tests for CSV archive ingestion and series export. All files, including malformed ones, are synthetic."""

import csv
import io
import math
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from loadledger.jobs import archive
from loadledger.operators.series import union_kinds
from loadledger.sources import text_files
from loadledger.sources.csv_text import parse_csv
from loadledger.sources.series_export import export_series, read_exported_series
from loadledger.sources.series_folder import read_series_folder
from loadledger.sources.text_files import read_csv_folder
from tests.awkward_tables import NAMES
from tests.builders import day, make_df, rows_of, make_series_rows
from tests.comparison import assert_same_rows

HEADERS = {"a": ("a", "alias"), "b": ("b",)}
CELL = st.text(alphabet='x ,"\n\r\\é', max_size=6)


def parse(spark, *contents):
    files_df = make_df(spark, "file int, content string", list(enumerate(contents)))
    return rows_of(parse_csv(files_df, HEADERS), "file", "line_number", "a", "b")


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.tuples(CELL, CELL), max_size=8), min_size=5, max_size=10))
def test_csv_writer_output_round_trips(spark, files):
    contents = []
    for rows in files:
        buffer = io.StringIO()
        csv.writer(buffer).writerows([("a", "b"), *rows])
        contents.append(buffer.getvalue())
    expected = [
        (f, n, a or None, b or None)
        for f, rows in enumerate(files)
        for n, (a, b) in enumerate(rows, 1)
    ]
    assert parse(spark, *contents) == expected


def test_columns_are_resolved_from_each_file_header(spark):
    contents = [
        "\N{BYTE ORDER MARK} B ,ALIAS,a\r\n1,2,3\r\n\r\n4\r\n",
        "a\n5,6",
        "",
        "a,b\n",
    ]
    assert parse(spark, *contents) == [
        (0, 1, "2", "1"),
        (0, 2, None, "4"),
        (1, 1, "5", None),
    ]


def test_unmatched_quote_does_not_consume_following_lines(spark):
    assert parse(spark, 'a,b\n5" pipe,1\n6" pipe,2\n"open,3\nx,4') == [
        (0, 1, '5" pipe', "1"),
        (0, 2, '6" pipe', "2"),
        (0, 3, '"open', "3"),
        (0, 4, "x", "4"),
    ]


def test_long_fields_are_not_truncated(spark):
    assert parse(spark, 'a,b\n"' + 'x""' * 100_000 + '",1') == [
        (0, 1, 'x"' * 100_000, "1")
    ]


def test_export_round_trips_names_and_values(spark, tmp_path):
    values = [0.1, None, math.nan, -math.inf, 1e-300, 6.35417e17]
    rows = [
        row
        for name in [*NAMES, "", "a/b", ".."]
        for row in make_series_rows(name, values)
    ]
    export_series(
        union_kinds({"respondent": make_df(spark, "respondent_series", rows[::-1])}),
        str(tmp_path),
    )
    expected = [
        ("respondent", name, period, value, period.day) for name, period, value in rows
    ]
    assert_same_rows(read_exported_series(spark, str(tmp_path)).collect(), expected)
    files = list(tmp_path.rglob("*.csv"))
    assert (
        len(files)
        == len({str(file.parent).lower() for file in files})
        == len(rows) // len(values)
    )
    assert (
        files[0].read_text().startswith("period,value\n2024-01-01,0.1\n2024-01-02,\n")
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    for name in ("old", "new"):
        export_series(
            union_kinds(
                {
                    "timezone": make_df(
                        spark, "timezone_series", make_series_rows(name, [1])
                    )
                }
            ),
            str(tmp_path),
        )
    assert rows_of(read_exported_series(spark, str(tmp_path)), "kind", "name") == [
        ("timezone", "new")
    ]


def test_reading_export_raises_on_unexpected_file(spark, tmp_path):
    (tmp_path / "series").mkdir()
    (tmp_path / "series" / "A.csv").write_text("period,value\n2024-01-01,1\n")
    with pytest.raises(Exception, match="Not a file of a series export"):
        read_exported_series(spark, str(tmp_path)).collect()


def test_recursive_read_includes_hidden_and_special_character_paths(spark, tmp_path):
    paths = [
        "2024/01/raw_2024-01-02 12:30.csv",
        "2024/01/raw_2024-01-02.csv",
        "2024/_late/.old/raw_2024-01-02.csv",
    ]
    paths += ["_feed_2/raw_2024-01-02.csv", "raw_2024-01-03.csv"]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    assert rows_of(read_csv_folder(spark, str(tmp_path))) == [
        (path, path) for path in paths
    ]


def test_initializes_store_from_series_files(spark, store, tmp_path):
    names = ["A B", "A+B", "NA", "9%", "_hidden 5%", "_k=v", ".dot", "a:b"]
    archive_dir = tmp_path / "old archive"
    (archive_dir / "respondent").mkdir(parents=True)
    for name in names:
        (archive_dir / "respondent" / f"{name}.csv").write_text(
            "value,period\n1,2024-01-01\n2,2024-01-01\n3,never\n"
        )
    (archive_dir / "respondent" / "A.csv.bak").write_text(
        "period,value\n2024-01-01,9\n"
    )

    result = archive.init_store_from_series_files(
        store, read_csv_folder(spark, str(archive_dir))
    )
    assert rows_of(store.read_series(), "name", "period", "value") == sorted(
        (name, day(1), 2) for name in names
    )
    assert rows_of(result.skipped_files) == [("respondent/A.csv.bak",)]
    assert rows_of(result.quarantined_lines, "line_number", "line") == [
        (3, "3,never")
    ] * len(names)
    assert {"Company", "Date", "Demand_MW"} <= set(result.rows.columns)


def test_snapshot_import_is_idempotent(spark, store):
    content = "Date,Company,Region,Type,Demand_MW\n2024-01-01,NA,East,D,12d\n2024-02-30,A,East,D,1\n"
    files_df = make_df(
        spark,
        "snapshot_files",
        [("f/raw_2024-01-02.csv", content), ("f/raw_2024-01-02.csv.tmp", content)],
    )
    for _ in range(2):
        result = archive.import_snapshot_files(store, files_df)
    assert rows_of(result.rows) == [
        ("f/raw_2024-01-02.csv", day(2), day(1), "NA", "East", "D", None, None, {})
    ]
    assert rows_of(result.quarantined_lines, "line") == [("2024-02-30,A,East,D,1",)]
    assert rows_of(result.skipped_files) == [("f/raw_2024-01-02.csv.tmp",)]


def test_reimport_overwrites_only_rows_from_same_files(spark, store):
    for feed_id, lines in (
        (1, "2024-01-01,1"),
        (2, "2024-01-01,2"),
        (3, "2024-01-01,3"),
        (1, "2024-01-01,4"),
        (3, ""),
    ):
        files_df = make_df(
            spark,
            "snapshot_files",
            [(f"feed_{feed_id}/raw_2024-01-02.csv", f"period,value\n{lines}")],
        )
        result = archive.import_snapshot_files(store, files_df)
    assert rows_of(result.rows, "value") == [(2,), (4,)]


def test_deduplication_keeps_last_row_of_latest_archive_even_if_null(spark, store):
    old_files = [
        ("timezone/Z.csv.csv", "period,value\n2024-01-01,1\n2024-01-02,2\n2024-01-03,3")
    ]
    new_files = [
        ("timezone/Z.csv", "value,period\n5,2024-01-02\n6,2024-01-02\nn/a,2024-01-03")
    ]
    archive.init_store_from_series_files(
        store,
        *(make_df(spark, "series_files", files) for files in (old_files, new_files)),
    )
    assert rows_of(store.read_series(), "name", "period", "value") == make_series_rows(
        "Z", [1, 6, None]
    )


def test_initializing_store_from_export_preserves_series(spark, store, tmp_path):
    rows = [
        row
        for name in [*NAMES, "", "a/b", "x.csv"]
        for row in make_series_rows(name, [0.1, None, -6.35417e17])
    ]
    export_series(
        union_kinds({"respondent": make_df(spark, "respondent_series", rows)}),
        str(tmp_path / "export"),
    )
    result = archive.init_store_from_series_files(
        store, read_csv_folder(spark, str(tmp_path / "export"))
    )
    assert_same_rows(
        store.read_series().select("name", "period", "value").collect(), rows
    )
    assert result.skipped_files.isEmpty()


def test_unknown_columns_are_stored_in_extras(spark, store):
    content = 'value,Unit ,unit,Note,date,period,,"a,b"\n1,MW,kW,why,2024-01-01,2024-01-02,0,"x,y"\n2,,kW'
    archive.import_snapshot_files(
        store, make_df(spark, "snapshot_files", [("raw_2024-01-02.csv", content)])
    )
    expected = [(1, "why", {"unit": "MW", "": "0", "a,b": "x,y"}), (2, None, {})]
    assert rows_of(store.read_snapshots(), "value", "note", "extras") == expected


def test_large_directory_is_listed_and_read_in_batches(spark, tmp_path):
    (tmp_path / "respondent").mkdir()
    for i in range(100_000):
        if i % 1000 == 0:
            (source_path := tmp_path / f"respondent/{i}.csv").write_text(
                "period,value\n2024-01-01,2\n"
            )
        else:
            os.link(source_path, f"{tmp_path}/respondent/{i}.csv")

    listing = text_files._list_top_entries(
        LocalFileSystem(), str(tmp_path), {"file_path": ""}, folders=8
    )
    batches = text_files._to_record_batches(
        listing, pa.schema({"file_path": pa.string()})
    )
    assert (len(next(batches)), len(list(listing))) == (1024, 100_000 - 1024)
    series_df = read_series_folder(spark, str(tmp_path))
    assert tuple(series_df.agg(F.count_distinct("name"), F.sum("value")).first()) == (
        100_000,
        200_000,
    )


def test_wide_directory_listing_is_split_on_unmounted_filesystem(tmp_path):
    paths = sorted(
        f"top/series/{shard}/{name}/part.csv" for shard in range(9) for name in "ab"
    )
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).touch()
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    splits = list(
        text_files._list_top_entries(filesystem, "top", {"file_path": ""}, folders=4)
    )
    listed_paths = [
        file["file_path"]
        for split in splits
        for file in text_files._list_files_recursive(filesystem, "top", split)
    ]
    assert len(splits) == 9 and sorted(f"top/{path}" for path in listed_paths) == paths
