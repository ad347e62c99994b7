"""Tests that response parsing scales by adding tasks rather than growing them. All responses are synthetic."""

import pytest
from pyspark.sql import functions as F

from loadledger import runtime
from loadledger.jobs import daily
from loadledger.plans.catalog import all_queries
from tests.builders import body, day, page, record, response, write_tables

JOBS = [
    "job_ingest_pages",
    "build_raw_snapshots",
    "job_archive_snapshots",
    "job_bootstrap_then_daily",
    "job_daily_ingest",
    "job_publish_revisions",
    "sink_revision_log",
]


class ResponsesParsed(Exception):
    """Raised to abort a job after response parsing. ``args`` holds the response count of each task."""


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    responses = [
        response(feed_id, 3, body(record(1, feed_id)), feed_id)
        for feed_id in range(2000)
    ]
    pages = [page(feed_id, 1, [feed_id], feed_id) for feed_id in range(2000)]
    pages = [(*row[:3], day(3), *row[4:]) for row in pages]
    return write_tables(
        tmp_path_factory.mktemp("landed"), daily_responses=responses, source_pages=pages
    )


@pytest.mark.parametrize("name", JOBS)
def test_file_bytes_per_task_bounds_parsed_partition_size(
    spark, landed, monkeypatch, name
):
    def abort_with_counts(parsed_df):
        partition_counts = (
            parsed_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
        raise ResponsesParsed(*(count for _, count in partition_counts))

    monkeypatch.setattr(runtime, "FILE_BYTES_PER_TASK", 4000, raising=False)
    monkeypatch.setattr(daily, "cached", abort_with_counts)
    with pytest.raises(ResponsesParsed) as exc_info:
        all_queries()[name](spark, landed)
    assert sum(exc_info.value.args) == 2000 and max(exc_info.value.args) <= 200
