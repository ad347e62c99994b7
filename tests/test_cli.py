"""Test the CLI end to end, from landed responses to reports."""

import pytest

from loadledger.cli import main
from loadledger.sources.series_export import read_exported_series
from tests.builders import (
    body,
    day,
    make_observation,
    record,
    response,
    rows_of,
    make_series_rows,
    write_parquet,
    write_tables,
)


@pytest.fixture
def run(spark, store, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        respondent_series=make_series_rows("B", [1, ..., 3]),
        backfill_responses=[response(1, 1, body(record(1, 10)))],
        daily_responses=[
            response(1, 2, body(record(2, 20))),
            response(2, 3, body(record(2, 25), record(3, "?"))),
        ],
        report_requests=[(1, None, None, None, ["A"], "Yearly")],
    )
    return lambda command: main(
        [
            arg.format(store=store.root, data=data_dir, out=tmp_path)
            for arg in command.split()
        ]
    )


def test_end_to_end_from_responses_to_reports(spark, store, run, tmp_path, capsys):
    run("adopt --store {store} --data {data}")
    date_args = "--first-day 2024-01-01 --last-day 2024-01-02"
    run(
        "backfill --store {store} --history {data}/backfill_responses.parquet "
        + date_args
    )
    run(
        "daily --store {store} --responses {data}/daily_responses.parquet --run-dates 2024-01-02 2024-01-03"
    )
    run("audit --store {store} --snapshot-date 2024-01-03")
    run("versions --store {store}")
    run(
        "report --store {store} --respondents A --time-group Monthly --output {out}/report"
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("absent", "bad_value", "revisions: 1", "versions: 2", "35 MW")
    )

    run("as-of --store {store} --dates 2024-01-02 --output {out}")
    run("clean-series --store {store} --output {out}")
    run(
        "requests --store {store} --requests {data}/report_requests.parquet --output {out}/answers"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/series_as_of"), "value") == [(20,)]
    assert rows_of(
        spark.read.json(f"{tmp_path}/cleaning_log"), "respondent", "value"
    ) == [("B", 2)]
    for folder in ("report", "answers"):
        assert rows_of(
            spark.read.parquet(f"{tmp_path}/{folder}/trend"), "bucket_start", "total"
        ) == [(day(1), 35)]

    run("retain --store {store} --days 1")
    run("export --store {store} --output {out}")
    exported = read_exported_series(spark, str(tmp_path))
    assert rows_of(exported, "name", "value") == [("B", 3), ("East", 10), ("East", 25)]


def test_daily_run_exports_csv_files_for_reports_and_external_tools(
    run, tmp_path, capsys
):
    run(
        "daily --store {store} --responses {data}/daily_responses.parquet --folder {out}/series"
    )
    assert (
        tmp_path / "series/respondent/A.csv"
    ).read_text() == "period,value\n2024-01-02,25.0\n"
    run("report --folder {out}/series")
    run("publish-revisions --store {store} --output {out}")
    run("publish-snapshots --store {store} --output {out} --snapshot-date 2024-01-03")
    stdout = capsys.readouterr().out
    assert "25 MW" in stdout and "revisions: 1" in stdout
    assert [file.parent.name for file in tmp_path.glob("snapshots/*/*.csv")] == [
        "snapshot_date=2024-01-03"
    ]


def test_imported_archive_is_audited_and_merged_with_daily_runs(store, run, tmp_path):
    (tmp_path / "archive").mkdir()
    for day_number, value in ((1, 19), (2, 999)):
        csv_text = f"period,respondent,timezone,type,value\n2024-01-01,A,East,D,5\n2024-01-02,A,East,D,{value}\n"
        (tmp_path / "archive" / f"raw_{day(day_number)}.csv").write_text(csv_text)
    run("import-snapshots --store {store} --files {out}/archive")
    run("daily --store {store} --responses {data}/daily_responses.parquet")
    run("audit --store {store}")
    run("upsert --store {store}")
    assert rows_of(store.revisions.read(), "value_old", "value_new") == [
        (19, 20),
        (20, 25),
    ]
    assert rows_of(store.series["respondent"].read(), "period", "value") == [
        (day(1), 5),
        (day(2), 25),
    ]


def test_fetch_resume_provenance_and_full_archive_commands(
    spark, run, tmp_path, capsys
):
    run(
        "fetch-resume --landing {out}/landing --first-day 2024-01-01 --last-day 2024-01-02 --run-dates 2024-01-05"
    )
    daily_args = "--responses {data}/daily_responses.parquet --output {out}"
    run("archive --files {data}/snapshot_files.parquet " + daily_args)
    run(
        "publish-snapshots --store {out}/store --output {out}/again --snapshot-date 2024-01-03 --all-fields"
    )
    run("provenance --history {data}/backfill_responses.parquet " + daily_args)
    stdout = capsys.readouterr().out
    assert "stretches owed: 3" in stdout and "rows: 2" in stdout
    assert [file.parent.name for file in tmp_path.glob("again/archive/*/*.csv")] == [
        "snapshot_date=2024-01-03"
    ]
    assert set(
        rows_of(spark.read.parquet(f"{tmp_path}/provenance"), "source", "value")
    ) == {
        ("backfill", 10),
        ("daily", 25),
    }


def test_stream_drains_its_backlog(store, run, tmp_path):
    write_parquet(
        tmp_path / "landing" / "1.parquet", "raw_snapshots", [make_observation(1, 1, 7)]
    )
    run("stream --job ingest --input {out}/landing --store {store}")
    assert rows_of(store.read_series(), "name", "value") == [("A", 7), ("East", 7)]


def test_query_runs_by_name(spark, run, tmp_path):
    run("query --name series_gaps --data {data} --output {out}")
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/series_gaps"), "respondent", "days"
    ) == [("B", 1)]


def test_rejects_invalid_arguments(run):
    for command in (
        "report --store {store} --time-group Hourly",
        "clean-series --output {out}",
        "daily --store {store}",
    ):
        with pytest.raises(SystemExit):
            run(command)


def test_rejects_schema_mismatch_before_writing(store, run):
    with pytest.raises(ValueError, match="lacks run_date"):
        run("daily --store {store} --responses {data}/backfill_responses.parquet")
    assert store.superseded_folders() == []
