"""Small synthetic input tables covering edge cases: ties, nulls, duplicates and malformed text."""

import csv
import io
import math
import random

from tests.builders import body, day, record, response, make_series_rows

NAMES = [
    "A",
    "a",
    "A ",
    "NA",
    "null",
    "0071",
    "Others",
    "_x",
    "B, C",
    'Q "R"',
    "9%",
    "x+y",
    "k=v",
    "\u00e9",
    "e\u0301",
]
NAMES += [
    "\uff5e",
    "\U0001f50c",
    "__HIVE_DEFAULT_PARTITION__",
    "~41",
    "a*[b]{c}:d",
    "電" * 90,
]
ZONES = ["East", "east", "West", "NA", "Outer Isles"]
VERDICTS = ["fault", "real", "unsure", None]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
VALUE_TEXTS = [
    "7",
    " 8 ",
    "+9.50",
    "1.2e+01",
    ".5",
    "5.",
    "-3",
    "0",
    "",
    " ",
    "n/a",
    "NaN",
    "inf",
    "1e999",
    "1,234",
]
VALUE_TEXTS += ["12d", "0x1F", None]
BAD_PERIODS = ["2024-02-30", "2024-1-5", " 2024-01-05", "2024-01-05T00", "unknown"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>down</html>",
    "null",
    "[]",
    '{"error":"busy"}',
    '{"response":7}',
    '{"response":{"data":null}}',
    '{"response":{"data":"later"}}',
    '{"response":{"data":{"value":1}}}',
    '{"response":{"data":[]}}',
    '{"response":{"data":[null,{},3]}}',
    body(record(2, 1))[:-1],
    body(record(2, 1)) + " trailing",
    f"[{body(record(2, 1))}]",
]


def _series(rng, names):
    rows = []
    for name in names:
        level = rng.choice([-20, 0, 10, 10, 40])
        baseline = [
            level + rng.choice([0, 0, 0, 1, 2])
            for _ in range(rng.choice([1, 2, 17, 45, 90, 420]))
        ]
        values = [
            rng.choice([..., ..., *NON_FINITE_VALUES]) if rng.random() < 0.1 else value
            for value in baseline
        ]
        for spike in rng.sample([5000, 300, -700], rng.randrange(3)):
            values[rng.choice([0, -1, len(values) // 2])] = spike
        rows += make_series_rows(name, values, rng.choice([-40, 1, 1, 20]))
    return rows


def _generate_snapshots(rng):
    rows = [(day(11), day(10), "A", "East", "D", None, None)]
    for snapshot in (1, 2, 3, 7, 8, 12, 31, 32, 33, 70):
        for _ in range(260):
            period = rng.choice(
                [
                    snapshot,
                    snapshot - 1,
                    snapshot - 1,
                    snapshot - 2,
                    snapshot + 1,
                    1,
                    None,
                ]
            )
            key = rng.choice([*NAMES[:11], "A", "A", None]), rng.choice(
                ["East"] * 5 + ZONES + [None]
            )
            kind = rng.choice(["D"] * 6 + ["F", "F", "X", "d", "D ", None])
            value = rng.choice(
                [10, 10, 10, 11, 12.25, 0, -5, 900, rng.choice(NON_FINITE_VALUES)]
            )
            note = rng.choice([None] * 5 + ["why"])
            rows += [
                (day(snapshot), day(period), *key, kind, value, note)
            ] * rng.choice([1, 1, 2])
    return rng.sample(rows, len(rows))


def _generate_record(rng, run_day):
    period = (
        rng.choice(BAD_PERIODS)
        if rng.random() < 0.02
        else rng.choice([run_day, run_day, run_day - 1, run_day - 2, None])
    )
    value = rng.choice([*VALUE_TEXTS, 4, 4, 6.25, 1e7, True, [1]])
    key = (
        rng.choice([*NAMES[:4], "", None]),
        rng.choice([*ZONES[:2], None]),
        rng.choice("DDDFd"),
    )
    fields = {
        field: content
        for field, content in record(period, value, *key).items()
        if rng.random() < 0.97
    }
    return fields | rng.choice(
        [{}, {"note": " n\r\n", "x": 1, "value-units": '"MW", or\rso'}]
    )


def _responses(rng, run_days):
    rows = []
    for response_id in rng.sample(range(1000), 120):
        run_day = rng.choice(run_days)
        valid_body = body(
            *(_generate_record(rng, run_day) for _ in range(rng.randrange(1, 12)))
        )
        text = rng.choice(MALFORMED_BODIES) if rng.random() < 0.35 else valid_body
        feed = rng.randrange(5)
        hour = rng.choice([0, 23, 50])
        row_cap = rng.choice([5, 50, 50])
        rows += [
            response(response_id, run_day, text, feed, hour, row_cap)
        ] * rng.choice([1, 1, 2])
    return rows


def _pages(rng):
    rows = []
    for page_id in rng.sample(range(10_000), 700):
        run_day, page_number = rng.choice([3, 366, 367]), rng.choice(
            [1, 1, 1, 2, 2, 3, 5, 8]
        )
        valid_body = body(
            *(
                _generate_record(rng, run_day)
                for _ in range(rng.choice([0, 1, 2, 2, 2, 2, 3]))
            )
        )
        text = rng.choice(MALFORMED_BODIES) if rng.random() < 0.2 else valid_body
        _, feed, end, fetched_at, *_ = response(
            page_id, run_day, text, rng.randrange(12), rng.randrange(3)
        )
        start = day(run_day - rng.choice([0, 0, 1, 2, 2]))
        row_cap = rng.choice([2] * 6 + [3])
        row = page_id, feed, start, end, page_number, row_cap, fetched_at, 200, text
        rows += [row] * rng.choice([1, 2])
    return rows


def _generate_csv(rng, header, lines):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows([header, *lines])
    return rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue()


def _generate_period_text(rng, last_day):
    return (
        rng.choice([*BAD_PERIODS, ""])
        if rng.random() < 0.1
        else str(day(rng.randint(1, last_day)))
    )


def _generate_snapshot_files(rng):
    header_variants = {
        "period": ["period", " Date "],
        "respondent": ["RESPONDENT", "Company"],
        "timezone": ["timezone", "Region", "other"],
        "type": ["Type "],
        "value": ["value", "Demand_MW"],
        "twin": ["value", "extra"],
    }
    paths = [
        f"feed_{feed}/raw_{day(day_number)}.csv"
        for feed in range(4)
        for day_number in (30, 31, 35)
    ]
    paths += [
        "raw_2024-02-09.csv",
        "f/raw_2024-02-30.csv",
        "f/raw_2024-02-01.csv.tmp",
        "f/xraw_2024-02-01.csv",
    ]
    rows = [
        ("empty/raw_2024-02-01.csv", ""),
        ("bare/raw_2024-02-01.csv", "period,value"),
    ]
    for path in paths:
        columns = rng.sample(list(header_variants), len(header_variants))
        lines = []
        for _ in range(60):
            cells = [
                _generate_period_text(rng, 30),
                rng.choice([*NAMES[2:10], ""]),
                rng.choice(ZONES),
                rng.choice("DDDF"),
            ]
            cells = dict(
                zip(
                    header_variants,
                    [*cells, rng.choice([*VALUE_TEXTS, *"7" * 20, "4000"]), "1"],
                )
            )
            lines.append(
                [*(cells[column] for column in columns), "surplus"][
                    : rng.choice([0, 2, 6, 6, 6, 6, 7])
                ]
            )
        rows.append(
            (
                path,
                _generate_csv(
                    rng,
                    [rng.choice(header_variants[column]) for column in columns],
                    lines,
                ),
            )
        )
    return rows


def _generate_series_files(rng):
    paths = [f"respondent/{name}.csv" for name in NAMES] + [
        f"timezone/{name}.csv" for name in ZONES
    ]
    paths += [
        "respondent/A.csv.csv",
        "respondent/A.csv.bak",
        "other/A.csv",
        "old/timezone/East.csv",
    ]
    rows = [("timezone/Bare.csv", "period,value\n"), ("timezone/Empty.csv", "")]
    for path in paths:
        step = rng.choice([1, -1])
        full_lines = (
            [_generate_period_text(rng, 9), rng.choice(VALUE_TEXTS)][::step]
            for _ in range(15)
        )
        lines = [cells[: rng.choice([0, 1, 2, 2, 2])] for cells in full_lines]
        rows.append((path, _generate_csv(rng, ["period", "value"][::step], lines)))
    return rows


def _generate_report_requests(rng):
    def random_selection(names):
        return rng.choice(
            [None, [], rng.choices([*names, None, "unknown"], k=rng.choice([1, 3, 30]))]
        )

    def random_filters():
        start = rng.choice([None, -9000, -10, 1, 15, 32, 900])
        end = rng.choice([None, -100, 15, 31, 75, 9000])
        granularity = rng.choice(
            ["Daily", "Weekly", "Monthly", "Yearly", "weekly", None]
        )
        return (
            day(start),
            day(end),
            random_selection(ZONES),
            random_selection(NAMES),
            granularity,
        )

    filter_sets = [random_filters() for _ in range(120)]
    return [(request_id, *rng.choice(filter_sets)) for request_id in range(200)]


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tied_rows = [
        row for name in "TUVWXYZ" for row in make_series_rows(name, [5000, 1, 1])
    ]
    constant_rows = make_series_rows("", [0.1] * 30) + make_series_rows(
        "never", [None] * 3
    )
    return {
        "raw_snapshots": _generate_snapshots(rng),
        "respondent_series": _series(rng, NAMES) + tied_rows + constant_rows,
        "timezone_series": _series(rng, ZONES)
        + tied_rows
        + make_series_rows("Retired", [1, 2], -500),
        "daily_responses": _responses(rng, [3, 4, 5, 9, 32]),
        "backfill_responses": _responses(rng, [0, 1, 2, 60, 366, 367]),
        "snapshot_files": _generate_snapshot_files(rng),
        "series_files": _generate_series_files(rng),
        "report_requests": _generate_report_requests(rng),
        "current_series_files": _generate_series_files(rng),
        "source_pages": _pages(rng),
        "feeds": [(feed, rng.choice([None, [], NAMES[:3]])) for feed in range(1, 13)],
        "day_reviews": [
            (name, day(n), rng.choice(VERDICTS))
            for name in NAMES
            for n in (1, 9, 25, 999)
        ],
    }
