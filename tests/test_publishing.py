"""Test exports for other tools: date-partitioned CSV and the series folder. All data, valid or not, is synthetic."""

import csv
import json
import math
import random

import pytest

from loadledger.jobs import series_files
from loadledger.jobs.archive import init_store_from_series_files, archive_snapshots
from loadledger.jobs.audit import refresh_revisions
from loadledger.jobs.daily import build_snapshots, run_daily_ingest
from loadledger.jobs.publish import (
    publish_revisions,
    publish_snapshots,
    publish_full_snapshots,
)
from loadledger.sources import dated_csv, text_files
from loadledger.sources.series_folder import read_series_folder, read_series_table
from loadledger.sources.text_files import read_csv_folder, write_files
from tests.awkward_tables import NAMES
from tests.builders import (
    body,
    day,
    make_df,
    make_observation,
    record,
    response,
    rows_of,
)
from tests.comparison import assert_same_rows
from tests.stops import INJECTED_FAILURE_MESSAGE, stop_at_commit


def read_csv_records(folder):
    """Return the records of all CSV files under ``folder``, parsed with ``csv.DictReader``."""
    records = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_snapshots_round_trip_as_standard_csv(spark, tmp_path):
    texts = [
        *NAMES,
        " padded ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "ends\r",
        "back\\",
        '\\"',
        "#first",
        "\t",
        "x" * 50_000,
    ]
    rows = [make_observation(1, 1, 0.1, text, text, text, text) for text in texts]
    values = None, None, math.nan, math.inf, -math.inf, 1e-300
    rows += [make_observation(2, None, value, None, None, None) for value in values]
    assert_same_rows(
        publish_snapshots(
            make_df(spark, "raw_snapshots", rows), str(tmp_path)
        ).collect(),
        rows,
    )
    assert sorted(row["note"] for row in read_csv_records(tmp_path)) == sorted(
        [*texts, *[""] * 6]
    )


def test_republishing_snapshot_overwrites_only_its_date_partition(spark, tmp_path):
    publish_snapshots(
        make_df(spark, "raw_snapshots", [make_observation(n, 1, n) for n in (1, 2, 3)]),
        str(tmp_path),
    )
    updated_df = make_df(
        spark, "raw_snapshots", [make_observation(1, 1, 10), make_observation(2, 1, 20)]
    )
    for day_number in (2, 3):
        published_df = publish_snapshots(updated_df, str(tmp_path), day(day_number))
    assert rows_of(published_df, "snapshot_date", "value") == [
        (day(1), 1),
        (day(2), 20),
    ]
    assert len(read_csv_records(tmp_path)) == 2


def test_revisions_include_all_source_fields_and_rerun_removes_stale_files(
    spark, store, tmp_path
):
    def publish(responses, run_dates=None):
        refresh_revisions(
            store,
            build_snapshots(
                store, make_df(spark, "daily_responses", responses), run_dates
            ),
        )
        return publish_revisions(store, str(tmp_path / "out"), run_dates)

    old = {"value-units": "MW", "grade": "draft"}
    new = {"value-units": "MWh", "respondent-name": "A, Inc."}
    records = record(1, 5, **old), record(1, 6, **new), record(1, 6)
    runs = [
        response(run, run, body(source_record))
        for run, source_record in enumerate(records, 1)
    ]
    publish(runs)
    assert rows_of(store.revisions.read(), "extras_old", "extras_new") == [(old, new)]
    (row,) = read_csv_records(tmp_path / "out")
    assert (
        row["value_units_old"],
        row["value_units_new"],
        row["respondent_name_new"],
    ) == ("MW", "MWh", "A, Inc.")
    assert (json.loads(row["other_fields_old"]), row["other_fields_new"]) == (
        {"grade": "draft"},
        "",
    )

    published_df = publish(
        [*runs, response(4, 2, body(record(1, 5)), hour=20)], [day(2)]
    )
    assert rows_of(published_df, "revision_date", "value_old", "value_new") == [
        (day(3), 5, 6)
    ]
    assert [file.parent.name for file in (tmp_path / "out").rglob("*.csv")] == [
        "revision_date=2024-01-03"
    ]


def test_archive_has_column_for_every_file_and_response_field(spark, tmp_path):
    names = [
        "Note",
        "note",
        "Period",
        "date",
        "snapshot_date",
        "c0",
        "a.b`",
        'x,"y"\nz',
        " padded ",
        "",
        "電",
    ]
    fields = {name: f"{index},\r\n" for index, name in enumerate(names)}
    lines = "Date, Grade ,GRADE,value,period,unit\n2024-01-01,draft,second,5,2024-01-09,\n,,,6,,MW\nnever,,,7\n,,,n/a"
    files_df = make_df(
        spark,
        "snapshot_files",
        [("f/raw_2024-01-02.csv", lines), ("f/raw_2024-01-02.csv.tmp", lines)],
    )
    payload = body(record(1, 8, **fields, blank="", nothing=None)).replace(
        '"blank": ""', '"blank": "x", "blank": ""'
    )
    responses_df = make_df(
        spark, "daily_responses", [response(1, 2, payload), response(2, 3, "<html>")]
    )

    archived = archive_snapshots(files_df, responses_df, str(tmp_path))
    assert rows_of(archived.rows, "value", "period", "extras") == [
        (5, day(1), {"grade": "draft"}),
        (6, None, {"unit": "MW"}),
        (8, day(1), fields),
    ]
    assert [df.count() for df in archived[1:]] == [1, 1, 1]
    (row,) = (
        row for row in read_csv_records(tmp_path / "archive") if row["value"] == "8.0"
    )
    assert row == record(1, "8.0", **fields, grade="", unit="", blank="", nothing="")


def test_rearchiving_overwrites_only_input_dates_regardless_of_schema(spark, tmp_path):
    runs = [
        (2, "value,a\n1,x"),
        (3, "value,b\n2,y"),
        (4, "value\n3"),
        (3, "value,c\n4,z\n4,z"),
        (4, "value\n"),
    ]
    for day_number, lines in runs:
        files_df = make_df(
            spark, "snapshot_files", [(f"raw_{day(day_number)}.csv", lines)]
        )
        archived = archive_snapshots(
            files_df, make_df(spark, "daily_responses", []), str(tmp_path)
        )
    expected = [
        (day(2), 1, {"a": "x"}),
        (day(3), 4, {"c": "z"}),
        (day(3), 4, {"c": "z"}),
    ]
    assert rows_of(archived.rows, "snapshot_date", "value", "extras") == expected


def test_large_partition_of_duplicate_rows_is_split_into_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dated_csv, "_FILE_BYTES", 10_000)
    df = make_df(
        spark,
        "raw_snapshots",
        [make_observation(1, 1, 5, note="n")] * 2000 + [make_observation(2, 1, 6)],
    )
    assert (
        publish_full_snapshots(df, str(tmp_path)).count()
        == len(read_csv_records(tmp_path))
        == 2001
    )
    files = [file.read_text().splitlines() for file in tmp_path.rglob("*.csv")]
    assert {lines[0] for lines in files} == {
        "period,respondent,timezone,type,value,note"
    }
    assert max(map(len, files)) < 400


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "series/respondent").mkdir(parents=True)
    for name in ("A", "quiet"):
        lines = "value,period\r\n9,2024-01-03\r\n1,2024-01-01\r\n,2024-01-03\r\n2,2024-01-02\r\n7,never"
        (tmp_path / f"series/respondent/{name}.csv").write_bytes(lines.encode())
    return tmp_path / "series"


def test_runs_rewrite_only_affected_series_and_older_run_preserves_newer_values(
    spark, folder
):
    original_bytes = (folder / "respondent/quiet.csv").read_bytes()
    rows = [
        make_observation(4, 2, 20),
        make_observation(4, 4, 15),
        make_observation(4, 4, 25),
        make_observation(5, 2, 21),
    ]
    for run in (4, 5, 4):
        result_df = series_files.update_series_files(
            make_df(spark, "raw_snapshots", rows), str(folder), [day(run)]
        )
    lines = [
        "period,value",
        "2024-01-01,1.0",
        "2024-01-02,21.0",
        "2024-01-03,",
        "2024-01-04,40.0",
        "",
    ]
    assert (folder / "respondent/A.csv").read_text() == "\n".join(lines)
    assert (folder / "respondent/quiet.csv").read_bytes() == original_bytes
    assert rows_of(result_df.groupBy("name").max("line_number")) == [
        ("A", 4),
        ("East", 2),
        ("quiet", None),
    ]
    (quarantined,) = (folder / series_files.QUARANTINE_FOLDER).iterdir()
    assert json.loads(quarantined.read_text()) == {
        "file_path": "respondent/A.csv",
        "line_number": 5,
        "line": "7,never",
    }


def test_failure_between_file_writes_loses_no_data(spark, folder, monkeypatch):
    def fail_after_partial_write(files_df, path):
        if write_files(files_df.filter("file_path = 'respondent/A.csv'"), path):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    snapshots_df = make_df(
        spark,
        "raw_snapshots",
        [make_observation(4, 4, 4, name, None) for name in ("A", "quiet")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(series_files, "write_files", fail_after_partial_write)
        series_files.update_series_files(snapshots_df, str(folder))
    assert read_series_folder(spark, str(folder)).count() == 7
    totals_df = (
        series_files.update_series_files(snapshots_df, str(folder))
        .groupBy("name")
        .sum("value")
    )
    assert rows_of(totals_df) == [("A", 7), ("quiet", 7)]


def test_each_series_name_maps_to_distinct_importable_file(spark, store, tmp_path):
    expected = sorted(
        (name, value)
        for value, name in enumerate([*NAMES, "", ".", "..", "../up", "A.csv", "a\0b"])
    )
    df = make_df(
        spark,
        "raw_snapshots",
        [make_observation(1, 1, value, name, None) for name, value in expected],
    )
    for _ in range(2):
        assert (
            rows_of(
                series_files.update_series_files(df, str(tmp_path / "new")),
                "name",
                "value",
            )
            == expected
        )
    init_store_from_series_files(store, read_csv_folder(spark, str(tmp_path / "new")))
    assert rows_of(store.read_series(), "name", "value") == expected


def merge(spark, folder, *rows):
    series_files.merge_runs(make_df(spark, "raw_snapshots", rows), str(folder))


def read_files_with_data(folder):
    text_by_path = {
        str(file.relative_to(folder)): file.read_text()
        for file in folder.glob("*/*.csv")
    }
    return {
        path: text for path, text in text_by_path.items() if text != "period,value\n"
    }


def test_replaying_older_snapshot_alone_is_noop(spark, folder):
    merge(spark, folder, make_observation(4, 2, 20))
    merge(spark, folder, make_observation(5, 2, 21))
    original_mtimes = {file: file.stat().st_mtime_ns for file in folder.glob("*/*.csv")}
    merge(spark, folder, make_observation(4, 2, 20))
    assert "2024-01-02,21.0" in (folder / "respondent/A.csv").read_text()
    assert {
        file: file.stat().st_mtime_ns for file in folder.glob("*/*.csv")
    } == original_mtimes


def test_retracted_sum_falls_back_to_another_run_or_original_file_value(spark, folder):
    merge(spark, folder, make_observation(4, 2, 20))
    merge(spark, folder, *(make_observation(5, period, 50) for period in (1, 2, 3, 4)))
    merge(spark, folder, make_observation(5, 5, 51))
    expected = (
        "period,value\n2024-01-01,1.0\n2024-01-02,20.0\n2024-01-03,\n2024-01-05,51.0\n"
    )
    assert (folder / "respondent/A.csv").read_text() == expected


def test_files_match_store_after_retrying_failed_rerun(
    spark, store, tmp_path, monkeypatch
):
    def fail_write(files_df, path):
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    folder = str(tmp_path / "files")
    first = response(1, 2, body(record(1, 100), record(1, 50, "B")))
    run_daily_ingest(store, make_df(spark, "daily_responses", [first]))
    series_files.merge_runs(store.snapshots.read(), folder)
    run_daily_ingest(
        store,
        make_df(
            spark,
            "daily_responses",
            [first, response(2, 2, body(record(1, 101)), hour=20)],
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(series_files, "write_files", fail_write)
        series_files.merge_runs(store.snapshots.read(), folder)
    file_series_df = series_files.update_series_files(store.snapshots.read(), folder)
    assert rows_of(file_series_df, "name", "value") == [("A", 101), ("East", 101)]
    assert rows_of(store.read_series(), "name", "value") == [("A", 101), ("East", 101)]


@pytest.mark.parametrize("stopped_runs", [1, 2])
def test_next_merge_recovers_interrupted_runs_without_their_snapshots(
    spark, folder, stopped_runs
):
    merge(
        spark,
        folder,
        make_observation(4, 1, 10, "A", None),
        make_observation(4, 2, 20, "A", None),
    )
    for row in [
        make_observation(4, 2, 21, "A", None),
        make_observation(5, 4, 40, "B", None),
    ][:stopped_runs]:
        with stop_at_commit(0, after=True), pytest.raises(
            RuntimeError, match=INJECTED_FAILURE_MESSAGE
        ):
            merge(spark, folder, row)
    merge(spark, folder, make_observation(6, 5, 50, "C", None))
    files = read_files_with_data(folder)
    assert (
        files["respondent/A.csv"]
        == "period,value\n2024-01-01,1.0\n2024-01-02,21.0\n2024-01-03,\n"
    )
    assert files.get("respondent/B.csv") == (
        "period,value\n2024-01-04,40.0\n" if stopped_runs == 2 else None
    )
    assert series_files.unfinished_runs(spark, str(folder)) == []


def test_rerun_without_valid_values_retracts_previous_values_after_retry(spark, store):
    first = response(1, 2, body(record(1, 100)))
    rerun = response(2, 2, body(record(1, "n/a")), hour=20)
    run_daily_ingest(store, make_df(spark, "daily_responses", [first]))
    with stop_at_commit(0, after=True), pytest.raises(
        RuntimeError, match=INJECTED_FAILURE_MESSAGE
    ):
        run_daily_ingest(store, make_df(spark, "daily_responses", [first, rerun]))
    assert (
        run_daily_ingest(
            store, make_df(spark, "daily_responses", [first, rerun])
        ).collect()
        == []
    )


def test_files_match_store_after_rerun_without_valid_values(spark, store, tmp_path):
    folder = str(tmp_path / "files")
    runs = [response(run, run, body(record(1, run), record(run, 7))) for run in (2, 3)]
    for responses in (runs, [*runs, response(4, 3, body(record(1, "n/a")), hour=20)]):
        stored_df = run_daily_ingest(
            store, make_df(spark, "daily_responses", responses), series_folder=folder
        )
    expected = [
        (name, day(period), value)
        for name in ("A", "East")
        for period, value in ((1, 2), (2, 7))
    ]
    for series_df in (stored_df, read_series_folder(spark, folder)):
        assert rows_of(series_df, "name", "period", "value") == expected


def test_out_of_order_incremental_runs_and_reruns_match_batch_merge(spark, tmp_path):
    rng, rows_by_run = random.Random(3), {}
    for subdir in ("single", "together"):
        (tmp_path / subdir / "respondent").mkdir(parents=True)
        (tmp_path / subdir / "respondent/A.csv").write_text(
            "period,value\n2024-01-01,0.5\n2024-01-02,\n"
        )
    for run in (6, 4, 5, 6, 4, 6, 5):
        rows_by_run[run] = [
            make_observation(
                run, rng.randint(1, 4), rng.randrange(99), rng.choice("ABC")
            )
            for _ in range(4)
        ]
        merge(spark, tmp_path / "single", *rows_by_run[run])
    merge(spark, tmp_path / "together", *sum(rows_by_run.values(), []))
    assert read_files_with_data(tmp_path / "single") == read_files_with_data(
        tmp_path / "together"
    )


def test_merge_and_read_by_name_skip_directory_listing_and_unrelated_files(
    spark, folder, monkeypatch
):
    monkeypatch.delattr(text_files, "_entries")
    (folder / "respondent/unreadable.csv").symlink_to("unreadable.csv")
    (folder / "respondent/x.csv.csv").write_text("period,value\n2024-01-01,3\n")
    merge(
        spark,
        folder,
        make_observation(4, 2, 20),
        make_observation(4, 2, 4, "x.csv"),
        make_observation(4, 2, 5, "a/b"),
    )
    selected_df = read_series_table(
        spark, str(folder), "respondent", ["x.csv", "a/b", "absent", "a/b"]
    )
    assert rows_of(selected_df, "respondent", "value") == [
        ("a/b", 5),
        ("x.csv", 3),
        ("x.csv", 4),
    ]
    with pytest.raises(FileNotFoundError):
        read_series_table(spark, f"{folder}-mistyped", "respondent", ["A"])
