"""Test series cleaning, and check outlier and level-shift detection against brute-force references."""

import json
import math
import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.jobs.clean import run_clean_series, run_clean_snapshots
from loadledger.operators import outliers
from loadledger.operators.cleaning import clean_series, cleaning_log
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import day, make_df, rows_of, make_series_rows
from tests.comparison import assert_same_rows


def make_spike_series(length, spike_day):
    return [
        1000 if day_number == spike_day else 10 for day_number in range(1, length + 1)
    ]


def non_outlier_points(rows):
    points = sorted(
        (period, value)
        for _, period, value in rows
        if value is not None and math.isfinite(value)
    )
    values = [value for _, value in points]
    if len(set(values)) < 2:
        return points
    mean = statistics.fmean(values)
    stddev = statistics.stdev(values)
    return [
        (period, value) for period, value in points if abs(value - mean) <= 4 * stddev
    ]


def test_gaps_and_spikes_are_imputed_per_series(spark):
    cases = {
        "gap": [10, ..., None, 40],
        "middle": make_spike_series(18, 9),
        "too short to tell": make_spike_series(17, 9),
        "first": make_spike_series(18, 1),
        "last": make_spike_series(18, 18),
        "constant": [0.1] * 30,
        "single": [5],
    }
    rows = [
        row for name, values in cases.items() for row in make_series_rows(name, values)
    ]
    assert rows_of(
        cleaning_log(clean_series(make_df(spark, "respondent_series", rows)))
    ) == [
        ("first", day(1), "outlier", "left_null", 1000, None),
        ("gap", day(2), "missing", "interpolated", None, 20),
        ("gap", day(3), "missing", "interpolated", None, 30),
        ("last", day(18), "outlier", "carried_forward", 1000, 10),
        ("middle", day(9), "outlier", "interpolated", 1000, 10),
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*range(25), ..., None, math.inf, 9000]), min_size=1),
        min_size=8,
    )
)
def test_cleaning_matches_linear_interpolation_between_valid_points(
    spark, series_values
):
    series_rows = [
        make_series_rows(str(index), values)
        for index, values in enumerate(series_values)
    ]
    expected = []
    for rows in filter(None, series_rows):
        valid_points = [
            (period.toordinal(), value) for period, value in non_outlier_points(rows)
        ]
        for ordinal in range(rows[0][1].toordinal(), rows[-1][1].toordinal() + 1):
            value = (
                float(np.interp(ordinal, *zip(*valid_points)))
                if valid_points and ordinal >= valid_points[0][0]
                else None
            )
            expected.append((rows[0][0], day(1).fromordinal(ordinal), value))
    cleaned_df = clean_series(
        make_df(
            spark, "respondent_series", [row for rows in series_rows for row in rows]
        )
    )
    assert_same_rows(
        cleaned_df.select("respondent", "period", "value").collect(), expected
    )


def test_rerun_overwrites_both_outputs_and_invalid_input_leaves_them_unchanged(
    spark, tmp_path
):
    def run(rows):
        return run_clean_series(
            make_df(spark, "respondent_series", rows), str(tmp_path)
        )

    run(make_series_rows("old", [1, ..., 3]))
    cleaned = run(make_series_rows("new", [2, ..., 4]))
    with pytest.raises(Exception, match="repeats a period: twice 2024-01-01"):
        run(make_series_rows("twice", [1]) * 2)
    assert rows_of(cleaned.series, "respondent", "value") == [
        ("new", 2),
        ("new", 3),
        ("new", 4),
    ]
    log_entry = json.loads(
        "".join(file.read_text() for file in tmp_path.glob("cleaning_log/*.json"))
    )
    assert list(log_entry.values()) == [
        "new",
        "2024-01-02",
        "missing",
        "interpolated",
        3,
    ]


def test_snapshot_cleaning_prefers_latest_file_and_reports_skipped_input(
    spark, tmp_path
):
    # The malformed lines are synthetic.
    files = [
        (
            "raw_2024-01-03.csv",
            "period,respondent,type,value\n2024-01-01,A,D,1\n2024-01-03,A,D,99\nsoon,A,D,1\n",
        ),
        (
            "raw_2024-01-04.csv",
            "Demand_MW,Type,Company,Date\n1,D,A,2024-01-03\n2,D,A,2024-01-03\nn/a,D,A,2024-01-04\n",
        ),
        ("notes.txt", "hello"),
    ]
    cleaned = run_clean_snapshots(
        make_df(spark, "snapshot_files", files), str(tmp_path)
    )
    assert rows_of(cleaned.series, "period", "value") == [
        (day(1), 1),
        (day(2), 2),
        (day(3), 3),
    ]
    assert rows_of(spark.read.json(f"{tmp_path}/unreadable_lines"), "reason") == [
        ("bad_period",),
        ("bad_value",),
    ]
    assert rows_of(spark.read.json(f"{tmp_path}/skipped_files")) == [("notes.txt",)]


def test_iterative_sigma_clip_detects_outliers_masked_by_larger_ones(spark):
    values = [10, 11] * 20 + [10.0**power for power in range(3, 40, 3)]
    clipped = outliers.iterative_sigma_clip(
        make_df(spark, "respondent_series", make_series_rows("A", values))
    )
    assert rows_of(clipped, "clip_round", "value") == list(
        enumerate(values[:39:-1], start=1)
    )


def brute_force_segments(points):
    def compute_sse(segment):
        return np.var([value for _, value in segment]) * len(segment)

    splits = [
        (round(compute_sse(points[:split]) + compute_sse(points[split:]), 6), split)
        for split in range(28, len(points) - 27)
    ]
    if splits and min(splits)[0] < round(compute_sse(points) / 2, 6):
        split = min(splits)[1]
        return brute_force_segments(points[:split]) + brute_force_segments(
            points[split:]
        )
    values = [value for _, value in points]
    return (
        [(points[0][0], points[-1][0], len(values), statistics.fmean(values))]
        if points
        else []
    )


def test_level_shifts_match_brute_force_segmentation(spark):
    rng = random.Random(5)
    rows = generate_edge_case_tables()["respondent_series"]
    for index in range(25):
        levels = [
            level
            for _ in range(4)
            for level in [rng.choice([0, 50, 200])] * rng.choice([10, 28, 60])
        ]
        rows += make_series_rows(
            f"steps {index}",
            [rng.choice([level] * 5 + [level + 8, None]) for level in levels],
        )
    rows += make_series_rows("tied cuts", [0] * 28 + [5] + [10] * 28)
    rows += make_series_rows("exactly half", [-1, 1] * 14 + [1, 3] * 14)
    rows += make_series_rows("flat", [0.1] * 100)
    expected = [
        (name, *segment)
        for name in {row[0] for row in rows}
        for segment in brute_force_segments(
            non_outlier_points([row for row in rows if row[0] == name])
        )
    ]
    assert_same_rows(
        outliers.level_segments(make_df(spark, "respondent_series", rows)).collect(),
        expected,
    )
