"""Tests for the web source using fake HTTP transports. The URL, API key and responses are synthetic."""

import io
import json
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from loadledger.jobs.backfill import run_backfill
from loadledger.jobs.fetch import fetch_history, fetch_holes, fetch_recent, resume_fetch
from loadledger.runtime import checkpointed
from loadledger.sources import web
from loadledger.sources.frontier import find_missing_page_ranges
from loadledger.sources.paging import pages_to_responses
from loadledger.sources.responses import (
    get_latest_good_responses,
    observations,
    parse_responses,
)
from loadledger.sources.tables import read_landed_responses, read_pages
from tests.builders import day, make_df, page, rows_of, write_parquet

URL = "https://source.invalid/data"


@pytest.fixture
def feeds(spark):
    return make_df(
        spark,
        "feed_id bigint, params map<string,array<string>>",
        [(7, {"facet": ["A", "B"]})],
    )


def make_endpoint(send, **overrides):
    return web.Endpoint(
        URL, send=send, **{"key_variable": None, "pause_seconds": 0, **overrides}
    )


def make_fake_source(num_records, pages=True, fails_at=None):
    def send(url, params, timeout):
        offset = params["offset"] if pages else 0
        records = [{"period": params["end"], "value": n} for n in range(num_records)][
            offset : offset + params["length"]
        ]
        return (
            (503, "busy")
            if offset == fails_at
            else (200, json.dumps({"response": {"data": records}}))
        )

    return send


def make_echo_source():
    return lambda url, params, timeout: (
        200,
        json.dumps({"response": {"data": []}, "asked": params, "wait": timeout}),
    )


def fetch_and_parse(feeds, endpoint):
    pages_df = checkpointed(
        web.fetch(web.build_recent_requests(feeds, day(3)), endpoint)
    )
    return parse_responses(pages_to_responses(pages_df, "run_date"))


def test_daily_fetch_requests_run_date_and_previous_two_days(spark, feeds, tmp_path):
    fetch_recent(feeds, make_endpoint(make_echo_source()), day(61), str(tmp_path))
    (response_row,) = read_landed_responses(
        spark, str(tmp_path), "daily_responses"
    ).collect()
    echoed_request = json.loads(response_row.body)
    assert (
        response_row.feed_id,
        response_row.run_date,
        response_row.row_cap,
        echoed_request["wait"],
    ) == (7, day(61), 5000, 60)
    assert (
        echoed_request["asked"].items()
        >= {"start": "2024-02-28", "end": "2024-03-01", "length": 5000}.items()
    )
    assert echoed_request["asked"]["facet"] == ["A", "B"]


def test_builds_feeds_from_respondent_lists(spark):
    feeds_df = web.build_respondent_feeds(
        make_df(
            spark, "feed_id bigint, respondents array<string>", [(1, ["A"]), (2, None)]
        )
    )
    assert rows_of(feeds_df) == [(1, {"facets[respondent][]": ["A"]}), (2, None)]


def test_history_is_fetched_per_day_and_refetches_are_deduplicated(
    spark, feeds, tmp_path
):
    for _ in range(2):
        fetch_history(
            feeds,
            make_endpoint(make_fake_source(1)),
            day(1),
            day(9),
            str(tmp_path),
            refetch=True,
        )
    responses_df = parse_responses(
        read_landed_responses(spark, str(tmp_path), "backfill_responses")
    )
    assert responses_df.select("response_id").distinct().count() == 18
    assert rows_of(
        observations(get_latest_good_responses(responses_df, "request_date")), "period"
    ) == [(day(n),) for n in range(1, 10)]


def test_fetch_holes_requests_only_missing_backfill_dates(
    spark, store, feeds, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    fetch_history(
        feeds, make_endpoint(make_fake_source(1)), day(1), day(2), landing_dir
    )
    run_backfill(
        store,
        read_landed_responses(spark, landing_dir, "backfill_responses"),
        day(1),
        day(3),
    )
    fetch_holes(feeds, make_endpoint(make_fake_source(1)), store, landing_dir)
    responses_df = read_landed_responses(spark, landing_dir, "backfill_responses")
    run_backfill(store, responses_df, day(1), day(3))
    assert rows_of(responses_df, "request_date") == [(day(1),), (day(2),), (day(3),)]
    assert store.backfill_holes.read().isEmpty()


@pytest.mark.parametrize(
    ("count", "row_cap"), [(4999, 5000), (5000, 5000), (5001, 5000), (2505, 10)]
)
def test_pagination_loads_all_records(feeds, count, row_cap):
    responses_df = fetch_and_parse(
        feeds, make_endpoint(make_fake_source(count), row_cap=row_cap)
    )
    assert rows_of(
        observations(get_latest_good_responses(responses_df, "run_date")), "value"
    ) == [(n,) for n in range(count)]


def test_interrupted_fetch_keeps_completed_batches_and_restart_sends_only_remaining_requests(
    spark, feeds, tmp_path
):
    landing_dir = tmp_path / "landing"
    fake_source = make_fake_source(1)

    def fail_after_first_batch(url, params, timeout):
        if (landing_dir / "_SUCCESS").exists():
            raise RuntimeError("made-up stop")
        return fake_source(url, params, timeout)

    with pytest.raises(Exception, match="made-up stop"):
        fetch_history(
            feeds,
            make_endpoint(fail_after_first_batch, connections=2, requests_per_task=10),
            day(1),
            day(60),
            str(landing_dir),
        )
    assert (
        0
        < read_landed_responses(spark, str(landing_dir), "backfill_responses").count()
        < 60
    )
    fetch_history(feeds, make_endpoint(fake_source), day(1), day(60), str(landing_dir))
    assert rows_of(read_pages(spark, str(landing_dir)), "end_date") == [
        (day(n),) for n in range(1, 61)
    ]


@pytest.mark.parametrize(
    ("source", "statuses"),
    [
        (make_endpoint(make_fake_source(25, pages=False), row_cap=10), ["capped"] * 2),
        (
            make_endpoint(make_fake_source(25, fails_at=20), row_cap=10),
            ["capped"] * 2 + ["failed"] * 3,
        ),
    ],
)
def test_incomplete_response_is_never_marked_good(feeds, source, statuses):
    assert [
        status for (status,) in rows_of(fetch_and_parse(feeds, source), "status")
    ] == statuses


def test_failures_are_retried_and_every_attempt_is_recorded(feeds):
    fake_responses = [
        (200, '{"response":{"data":[{"value":1}]}}'),
        (429, "slow down"),
        (None, None),
    ]
    attempts_df = fetch_and_parse(
        feeds, make_endpoint(lambda *args: fake_responses.pop(), attempts=5)
    )
    assert rows_of(attempts_df, "http_status", "status") == [
        (None, "failed"),
        (200, "good"),
        (429, "failed"),
    ]


def test_api_key_is_read_from_executor_environment_and_redacted(
    spark, feeds, monkeypatch
):
    endpoint = make_endpoint(make_echo_source(), key_variable="MADE_UP_KEY")
    with pytest.raises(PythonException, match="MADE_UP_KEY"):
        fetch_and_parse(feeds, endpoint).collect()
    monkeypatch.setitem(spark.sparkContext.environment, "MADE_UP_KEY", "not-a-real-key")
    assert (
        json.loads(fetch_and_parse(feeds, endpoint).first().body)["asked"]["api_key"]
        == "<key>"
    )


def test_http_get_converts_errors_and_timeouts_to_responses(monkeypatch):
    def failing_urlopen(url, timeout):
        if timeout < 1:
            raise TimeoutError
        raise HTTPError(url, 429, "busy", {}, io.BytesIO(url.encode()))

    monkeypatch.setattr(web, "urlopen", failing_urlopen)
    assert web.http_get(URL, {"facet": ["A B", "C"]}, 5) == (
        429,
        f"{URL}?facet=A+B&facet=C",
    )
    assert web.http_get(URL, {}, 0.1) == (None, None)


def test_missing_page_ranges_are_based_on_latest_successful_first_page(spark):
    full, partial = [1, 2], [1]
    cases = [
        ([], [(1, None, 5000)]),
        ([(1, None, 0), (2, partial, 0)], [(1, None, 5000)]),
        ([(1, [], 0), (1, None, 1), (3, full, 1)], []),
        ([(1, partial, 0), (4, full, 0)], []),
        ([(1, full, 0), (1, [], 1)], [(2, None, 2)]),
        (
            [(1, full, 0), (2, full, 0), (5, full, 0), (7, partial, 0), (9, full, 0)],
            [(3, 4, 2), (6, 6, 2)],
        ),
        (
            [(1, full, 0), (2, partial, 0), (1, full, 1), (3, full, 1)],
            [(2, 2, 2), (4, None, 2)],
        ),
        (
            [
                (1, full, 0),
                (2, partial, 0),
                (2, full, 1),
                (2, None, 2),
                (3, [1, 2, 3], 2),
            ],
            [(3, None, 2)],
        ),
        ([(1, full, 0), (2**31 - 1, [], 0)], [(2, 2**31 - 2, 2)]),
    ]
    attempts = [
        (feed_id, *attempt)
        for feed_id, (feed_attempts, _) in enumerate(cases)
        for attempt in feed_attempts
    ]
    pages = [
        page(page_id, page_number, values, feed_id, hour)
        for page_id, (feed_id, page_number, values, hour) in enumerate(attempts)
    ]
    pages += [
        page(90, 1, full, feed=99),
        page(91, 2, partial, feed=4, period="never"),
        pages[-1],
    ]
    pages.append((*page(92, 2, partial, feed=4)[:5], 3, *page(92, 2, partial)[6:]))
    request_rows = [(feed_id, day(1), day(1)) for feed_id in range(len(cases))]
    requests_df = make_df(
        spark, "feed_id bigint, start_date date, end_date date", request_rows * 2
    )
    missing_df = find_missing_page_ranges(
        requests_df, make_df(spark, "source_pages", pages)
    ).drop("start_date", "end_date")
    assert rows_of(missing_df) == [
        (feed_id, *page_range)
        for feed_id, (_, expected_ranges) in enumerate(cases)
        for page_range in expected_ranges
    ]


def test_resume_fetch_requests_only_missing_pages_and_completes_response(
    spark, tmp_path
):
    def send(url, params, timeout):
        assert params["facets[respondent][]"] == ["A"]
        return fake_source(url, params, timeout)

    existing_pages = [
        page(1, 1, [0, 1]),
        page(2, 4, [6, 7]),
        page(3, 5, None),
        page(4, 1, [], hour=13),
    ]
    write_parquet(tmp_path / "first.parquet", "source_pages", existing_pages)
    original_bytes = (tmp_path / "first.parquet").read_bytes()
    feeds_df = web.build_respondent_feeds(make_df(spark, "feeds", [(1, ["A"])]))
    history_range = (day(1), day(1))

    for fake_source, expected_ranges in (
        (make_fake_source(11, fails_at=2), [(2, 2)]),
        (make_fake_source(11), []),
        (make_fake_source(11), []),
    ):
        missing_df = resume_fetch(
            feeds_df, make_endpoint(send, attempts=1), history_range, [], str(tmp_path)
        )
        assert rows_of(missing_df, "first_page", "last_page") == expected_ranges
    new_pages_df = read_pages(spark, str(tmp_path)).filter(
        "page_id NOT BETWEEN 1 AND 4"
    )
    assert rows_of(new_pages_df, "page_number", "http_status") == [
        (2, 200),
        (2, 503),
        (3, 200),
        (5, 200),
        (6, 200),
    ]
    assert (tmp_path / "first.parquet").read_bytes() == original_bytes
    good_responses_df = get_latest_good_responses(
        parse_responses(
            read_landed_responses(spark, str(tmp_path), "backfill_responses")
        ),
        "request_date",
    )
    assert rows_of(observations(good_responses_df), "value") == [
        (n,) for n in range(11)
    ]
