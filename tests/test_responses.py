"""Test response validation and aggregation into daily sums. All payloads, including malformed ones, are synthetic."""

import json

import pytest

from loadledger.operators.demand import daily_sums_by_kind
from loadledger.operators.provenance import figure_provenance
from loadledger.sources import responses
from loadledger.sources.paging import pages_to_responses
from tests.builders import body, day, make_df, page, record, response, rows_of


def parse_response_rows(spark, rows, table="daily_responses"):
    return responses.parse_responses(make_df(spark, table, rows), keep_extras=True)


def test_response_status_is_derived_from_payload(spark):
    valid_payload = body(record(1, "5"))
    cases = [
        (valid_payload, "good"),
        (body(record(None, "junk")), "good"),
        (body(), "empty"),
        (body(*[record(1, 1)] * 3), "capped"),
        (body(record(1, 1), record("2024-02-30", 1)), "bad_period"),
        (valid_payload[:-1], "failed"),
        (valid_payload + "x", "failed"),
        (valid_payload + ',"x":1', "failed"),
        (f"{valid_payload},{valid_payload}", "failed"),
        (valid_payload + ',{"end_mark":0}] ', "failed"),
        (f"[{valid_payload}]", "failed"),
        (valid_payload.replace('"', "'"), "failed"),
        ('{"response":{"data":"later"}}', "failed"),
        (None, "failed"),
    ]
    rows = [
        response(response_id, 1, payload, row_cap=3, status=500)
        for response_id, (payload, _) in enumerate(cases)
    ]
    assert rows_of(parse_response_rows(spark, rows), "response_id", "status") == [
        (n, status) for n, (_, status) in enumerate(cases)
    ]


def test_latest_good_response_is_selected_and_deduplicated(spark):
    latest = response(3, 1, body(record(1, 3)), hour=13)
    rows = [
        response(9, 1, body(record(1, 1))),
        response(2, 1, body(record(1, 2)), hour=13),
        latest,
        latest,
    ]
    rows.append(response(4, 1, None, hour=14))
    assert rows_of(
        responses.build_snapshot_rows(
            responses.get_latest_good_responses(
                parse_response_rows(spark, rows), "run_date"
            )
        ),
        "value",
    ) == [(3,)]


def test_records_are_cast_filtered_and_summed(spark):
    payload = body(
        record(1, "100", "P", "East"),
        record(1, "90", "P", "Mid"),
        record(1, 50, "E", "Mid"),
        record(1, "999", "P", "East", "X"),
        record(2, "1.1e2", "P", "East", note="why", units="MW"),
        record(2, "abc", "E", "Mid"),
        record(2, None, "C", "West"),
        record(2, "NaN", "M", "Mid"),
        record(2, "7", "S", None),
    )
    snapshot_df = responses.build_snapshot_rows(
        parse_response_rows(spark, [response(1, 2, payload)])
    )
    assert snapshot_df.count() == 6
    assert rows_of(snapshot_df.dropna(subset="note"), "note", "extras") == [
        ("why", {"units": "MW"})
    ]
    assert rows_of(
        daily_sums_by_kind(snapshot_df), "kind", "name", "period", "value"
    ) == [
        ("respondent", "E", day(1), 50),
        ("respondent", "P", day(1), 190),
        ("respondent", "P", day(2), 110),
        ("respondent", "S", day(2), 7),
        ("timezone", "East", day(1), 100),
        ("timezone", "East", day(2), 110),
        ("timezone", "Mid", day(1), 140),
    ]


def test_invalid_record_gets_first_matching_rejection_reason(spark):
    payload = body(
        record(1, 1),
        record("x", None),
        record(1, " ", None),
        record(1, "1,2", None),
        record(None, 1),
    )
    invalid_df = responses.find_invalid_records(
        make_df(spark, "daily_responses", [response(1, 1, payload)] * 2)
    )
    expected = [
        (2, "bad_period"),
        (3, "missing_value"),
        (4, "bad_value"),
        (5, "missing_key"),
    ]
    assert rows_of(invalid_df, "record_number", "reason") == expected


def test_day_status_covers_every_day_of_the_range(spark):
    rows = [response(1, 1, body(record(1, 1))), response(2, 1, None, hour=13)]
    rows += [
        response(3, 2, None),
        response(4, 2, body(), hour=13),
        response(5, 4, body(record("x", 1))),
    ]
    attempts_df = parse_response_rows(spark, rows, "backfill_responses")
    status_df = responses.get_backfill_day_status(
        attempts_df, attempts_df, day(1), day(4)
    )
    assert rows_of(status_df.drop("feed_id")) == [
        (day(1), 2, "loaded", 1, 1),
        (day(2), 2, "empty", None, None),
        (day(3), 0, "absent", None, None),
        (day(4), 1, "failed", None, None),
    ]


def test_rejected_record_is_valid_json_even_if_not_an_object(spark):
    elements = ["abc", "[3]", 3, "", None, '{"value":1}', ['a"b'], {"note": 'x":'}]
    invalid_df = responses.find_invalid_records(
        make_df(spark, "daily_responses", [response(1, 1, body(*elements))])
    )
    rows = rows_of(invalid_df, "record_number", "record", "reason")
    assert [(json.loads(text), reason) for _, text, reason in rows] == [
        (item, "missing_value") for item in elements
    ]


@pytest.mark.parametrize("keep_extras", [False, True])
def test_duplicate_json_key_uses_last_value(spark, keep_extras):
    payload = '{"response":{"data":[{"period":"never","value":1,"period":"2024-01-02","value":2}]}}'
    parsed_df = responses.parse_responses(
        make_df(spark, "daily_responses", [response(1, 1, payload)]), keep_extras
    )
    assert rows_of(
        responses.observations(parsed_df, "status"), "status", "period", "value"
    ) == [("good", day(2), 2)]


def test_only_latest_complete_page_sequence_is_loaded(spark):
    expected = {
        page(1, 1, [1, 2], hour=0): "superseded",
        page(2, 2, [3, 4], hour=0): "superseded",
        page(3, 3, [], hour=1): "superseded",
        page(4, 1, None, hour=2): "failed",
        page(5, 1, [10, 20], hour=3): "good",
        page(6, 2, [99], hour=3): "superseded",
        page(7, 2, [30], hour=4): "good",
        page(8, 1, [7, 8], hour=5): "capped",
        page(9, 3, [9], hour=5): "capped",
        page(10, 1, [], feed=2): "empty",
        page(11, 1, [5, 6], feed=3, period="never"): "bad_period",
        page(12, 2, [7], feed=3): "bad_period",
    }
    pages_df = responses.parse_responses(
        pages_to_responses(make_df(spark, "source_pages", [*expected] * 2), "run_date")
    )
    assert rows_of(pages_df, "response_id", "status") == [
        (row[0], status) for row, status in expected.items()
    ]
    assert rows_of(
        responses.build_snapshot_rows(
            responses.get_latest_good_responses(pages_df, "run_date")
        ),
        "value",
    ) == [(10,), (20,), (30,)]


def test_lineage_traces_value_to_responses_of_latest_load_containing_it(spark):
    backfill_rows = [response(1, 1, body(record(1, 5), record(1, 7, "B")))]
    daily_rows = [
        response(1, 2, body(record(1, 6))),
        response(2, 3, body(record(1, 99))),
        response(5, 4, None),
    ]
    daily_rows += [
        response(3, 3, body(record(1, 1), record(1, 1)), hour=13),
        response(4, 3, body(record(1, 8)), feed=2),
    ]
    source_dfs = make_df(spark, "backfill_responses", backfill_rows), make_df(
        spark, "daily_responses", daily_rows
    )
    lineage_df = figure_provenance(
        responses.get_observations_with_lineage(*source_dfs)
    ).filter("kind = 'respondent'")
    assert rows_of(lineage_df.drop("kind", "period")) == [
        ("A", 3, "daily", 1, day(3), 2, 2, 10),
        ("A", 4, "daily", 2, day(3), 1, 8, 10),
        ("B", 1, "backfill", 1, None, 1, 7, 7),
    ]
