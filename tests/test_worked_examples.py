"""Query tests on small synthetic tables with hand-computed results, covering ties, nulls and boundaries.

Day 1 is Monday, 2024-01-01; day 32 is the first of February and day 61 the first of March.
"""

import math

import pytest

from loadledger.plans.catalog import all_queries
from tests.builders import day, make_observation, make_series_rows, write_tables
from tests.comparison import assert_same_rows

NAN = math.nan


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        assert_same_rows(
            all_queries()[query_name](
                spark, write_tables(tmp_path, **tables)
            ).collect(),
            expected,
        )

    return assert_query_result


def test_gaps_merge_null_and_missing_days_and_ignore_leading_and_trailing_nulls(check):
    rows = make_series_rows(
        "A", [None, 1, ..., None, NAN, 2, 3, ..., 0, None]
    ) + make_series_rows("a", [5], 4)
    check(
        "series_gaps",
        [("A", day(3), day(5), 3, 1, 2), ("A", day(8), day(8), 1, 3, 0)],
        respondent_series=rows,
    )


def test_stuck_value_run_requires_three_consecutive_days(check):
    rows = make_series_rows(
        "A", [0, 0, 0, -1, -1, -1, -1, 5, 5, ..., 5, 5, None, 5]
    ) + make_series_rows("B", [5, 5], 15)
    check(
        "stuck_value_runs",
        [("A", day(1), day(3), 3, 0), ("A", day(4), day(7), 4, -1)],
        respondent_series=rows,
    )


def test_completeness_measures_each_series_against_its_own_table(check):
    respondent_rows = make_series_rows(
        "A", [None, 0, ..., -2, 3, NAN]
    ) + make_series_rows("never", [None], 9)
    expected = [
        ("respondent", "A", day(1), day(6), 3, 3, 2, 4),
        ("respondent", "never", day(9), day(9), 0, 1, 0, None),
        ("timezone", "A", day(1), day(1), 1, 0, 0, 0),
    ]
    check(
        "series_completeness",
        expected,
        respondent_series=respondent_rows,
        timezone_series=make_series_rows("A", [1]),
    )


def test_window_coverage_lists_missed_runs_and_out_of_window_days(check):
    rows = [
        make_observation(10, 8, 1),
        make_observation(10, 8, 1),
        make_observation(10, 8, 2, kind="d"),
        make_observation(10, 7, 3),
    ]
    rows += [
        make_observation(10, None, 4),
        make_observation(12, 12, NAN),
        make_observation(12, 13, 5, kind="F"),
    ]
    missing_periods = [
        (10, 9),
        (10, 10),
        (11, 9),
        (11, 10),
        (11, 11),
        (12, 10),
        (12, 11),
        (12, 12),
    ]
    expected = [
        (day(snapshot_day), day(period), True, 0, 0)
        for snapshot_day, period in missing_periods
    ]
    expected += [
        (day(10), day(8), True, 3, 2),
        (day(10), day(7), False, 1, 1),
        (day(12), day(13), False, 1, 0),
    ]
    check("snapshot_window_coverage", expected, raw_snapshots=rows)


def test_duplicate_key_audit_is_null_safe_and_scoped_to_snapshot(check):
    readings = (2, None), (2, "x"), (-1, None), (NAN, None)
    rows = [
        make_observation(1, None, value, None, note=note) for value, note in readings
    ]
    rows += [
        make_observation(1, 1, 5),
        make_observation(1, 1, None),
        make_observation(2, 1, 5),
        make_observation(1, 1, 5, "a"),
    ]
    check(
        "duplicate_key_audit",
        [(day(1), None, None, "East", "D", 3, 2, -1, 2, 3)],
        raw_snapshots=rows,
    )


def test_reconciliation_reports_null_names_and_partial_restatements(check):
    rows = [
        make_observation(1, 1, 10),
        make_observation(1, 1, 30, "B"),
        make_observation(2, 1, 20),
    ]
    rows += [
        make_observation(2, 2, 7, None),
        make_observation(2, 3, 4, "A", None),
        make_observation(2, 4, 9, None, None),
    ]
    expected = [
        (day(1), 20, 50, 1, 2, 0.4),
        (day(2), 7, 0, 1, 0, None),
        (day(3), 0, 4, 0, 1, 0),
    ]
    check("series_reconciliation", expected, raw_snapshots=rows)


def test_timezone_double_count_uses_latest_snapshot_per_day(check):
    rows = [
        make_observation(2, 1, 4),
        make_observation(2, 1, 4),
        make_observation(2, 1, 7, "A", None),
    ]
    rows += [make_observation(1, 1, 99, "A", "West"), make_observation(2, 2, 5)]
    rows += [
        make_observation(1, 1, 1, "B"),
        make_observation(1, 1, 1, "B", "West"),
        make_observation(2, 1, 1, "B"),
    ]
    check("timezone_double_count", [("A", 2, 1, 2, 20, 13)], raw_snapshots=rows)


def test_robust_outliers_use_interpolated_median_and_skip_series_with_zero_mad(check):
    rows = make_series_rows("A", [-30, 1, 2, 4, 5, 14, None]) + make_series_rows(
        "flat", [1, 1, 1, 900]
    )
    check(
        "robust_outliers",
        [("A", day(1), -30, 3, 2.9652, -33 / 2.9652)],
        respondent_series=rows,
    )


def test_rolling_windows_count_calendar_days(check):
    rows = [
        ("A", day(day_number), value)
        for day_number, value in (
            (1, 90),
            (7, 10),
            (8, 20),
            (27, None),
            (28, 40),
            (29, 30),
        )
    ]
    expected = [
        ("A", day(1), 90, 90, 90, 90, 1, None),
        ("A", day(7), 10, 50, 50, 90, 2, None),
        ("A", day(8), 20, 15, 40, 90, 3, 10),
        ("A", day(28), 40, 40, 40, 90, 4, None),
        ("A", day(29), 30, 35, 25, 40, 4, -10),
    ]
    check("rolling_demand", expected, respondent_series=rows)


def test_year_over_year_compares_means_exactly_twelve_months_apart(check):
    rows = (
        make_series_rows("A", [10, 30, None])
        + make_series_rows("A", [0], 32)
        + make_series_rows("A", [30, 5], 397)
    )
    expected = [
        ("A", day(1), 2, 20, None, None, None),
        ("A", day(32), 1, 0, None, None, None),
        ("A", day(367), 1, 30, 2, 20, 1.5),
        ("A", day(398), 1, 5, 1, 0, None),
        ("A", day(426), 1, 8, None, None, None),
    ]
    check(
        "year_over_year",
        expected,
        respondent_series=rows + make_series_rows("A", [8], 426),
    )


def test_monthly_peak_ties_use_earliest_day_and_load_factor_requires_positive_peak(
    check,
):
    expected = [
        ("A", day(1), 18, 6, 8, day(29), 0.75),
        ("A", day(32), -4, -2, 0, day(34), None),
    ]
    check(
        "monthly_respondent_kpis",
        expected,
        respondent_series=make_series_rows("A", [8, 2, 8, -4, None, 0], 29),
    )


def test_coincident_peak_uses_earliest_tied_day_and_includes_respondents_without_values(
    check,
):
    rows = (
        make_series_rows("A", [6, 1])
        + make_series_rows("B", [2, 2])
        + make_series_rows("C", [None, 5])
        + make_series_rows("A", [0], 32)
    )
    expected = [
        (day(1), respondent, day(1), 8, *contribution)
        for respondent, *contribution in (("A", 6, 75), ("B", 2, 25), ("C", None, None))
    ]
    check(
        "coincident_peak",
        [*expected, (day(32), "A", day(32), 0, 0, None)],
        respondent_series=rows,
    )


def test_weekly_trend_requires_full_week_and_seasonal_factors_apply_to_other_weeks(
    check,
):
    values = [1, 1, 1, 8, 1, 1, 1, ..., 1, 1, 20]
    thursday_components = {4: (2.0, 4.0, 2.0), 11: (None, 4.0, 5.0)}
    expected = [
        (*row, *thursday_components.get(row[1].day, (None, None, None)))
        for row in make_series_rows("A", values)
    ]
    check(
        "weekly_decomposition",
        expected,
        respondent_series=make_series_rows("A", values),
    )


def test_first_vs_latest_totals_ignore_intermediate_snapshots_and_changes_within_tolerance(
    check,
):
    rows = [
        make_observation(2, 1, 5),
        make_observation(2, 1, 5),
        make_observation(3, 1, 99),
        make_observation(4, 1, 20),
    ]
    rows += [
        make_observation(2, 2, 10),
        make_observation(3, 2, 11),
        make_observation(4, 2, 10),
    ]
    rows += [
        make_observation(33, 32, 0),
        make_observation(34, 32, 0.0005),
        make_observation(34, 32, 7, None),
    ]
    expected = [("A", day(1), 2, 1, 20, 30, 1.5), ("A", day(32), 1, 0, 0, 0.0005, None)]
    check("first_vs_latest_totals", expected, raw_snapshots=rows)


def test_publication_delay_uses_first_confirmed_value(check):
    rows = [
        make_observation(1, 2, 1),
        make_observation(1, 1, 1),
        make_observation(9, 1, 1),
        make_observation(5, 3, 1),
    ]
    rows += [
        make_observation(4, 4, None),
        make_observation(5, 4, 1, kind="F"),
        make_observation(7, 4, 1),
    ]
    check("publication_delay", [("A", 4, 2, 1, 1, 3)], raw_snapshots=rows)


def test_snapshot_diff_covers_only_overlapping_days(check):
    rows = [
        make_observation(1, 1, 5),
        make_observation(1, 1, 6, None),
        make_observation(1, 1, 7, "gone"),
        make_observation(1, 0, 1),
    ]
    rows += [
        make_observation(3, 1, 5),
        make_observation(3, 1, 2),
        make_observation(3, 1, 8, None),
        make_observation(3, 1, 9, "new"),
    ]
    rows += [
        make_observation(3, 1, NAN, "gone"),
        make_observation(3, 2, 1),
        make_observation(4, 1, None),
    ]
    expected = [(day(3), day(1), 1, 1, 1, 1, 1), (day(4), day(3), 0, 0, 0, 0, 0)]
    check("snapshot_diff_counts", expected, raw_snapshots=rows)


# One key's value changes and reverts, one key skips a snapshot, and one with null respondent and type never changes.
HISTORIES = [
    *(
        make_observation(snapshot_day, 2, value)
        for snapshot_day, value in ((1, 10), (2, 14), (2, 3), (5, 10))
    ),
    *(
        make_observation(snapshot_day, 2, value, "A", "West")
        for snapshot_day, value in ((1, 7), (2, NAN), (5, 5))
    ),
    *(make_observation(snapshot_day, 3, 1, None, kind=None) for snapshot_day in (1, 2)),
]


def test_revisions_by_age_accumulate_per_type(check):
    expected = [
        ("D", 0, 1, 1, 1, 4, 1 / 3),
        ("D", 3, 2, 2, 1, 3, 1),
        (None, -1, 1, 0, 0, None, None),
    ]
    check("revisions_by_age", expected, raw_snapshots=HISTORIES)


def test_reverted_value_counts_as_two_revisions_with_no_net_change(check):
    expected = [("A", "D", 2, 2, 3, 3, -2, 4), (None, None, 1, 0, 1, 0, 0, 0)]
    check("revisions_by_respondent", expected, raw_snapshots=HISTORIES)


def test_missed_revisions_count_skipped_snapshots_but_not_days_without_runs(check):
    check(
        "missed_revisions",
        [(day(5), day(1), day(2), "A", "West", "D", 7, 5)],
        raw_snapshots=HISTORIES,
    )


def test_earliest_forecast_is_scored_against_latest_demand(check):
    rows = [make_observation(1, 1, 12, kind="F"), make_observation(2, 1, 10, kind="F")]
    rows += [make_observation(2, 1, 99), make_observation(3, 1, 10)]
    rows += [
        make_observation(1, 2, -16, "A", None, "F"),
        make_observation(2, 2, -10, "A", None),
        make_observation(1, 3, 5, kind="F"),
    ]
    rows += [
        make_observation(1, 1, value, respondent, kind=kind)
        for respondent in ("B", None)
        for value, kind in ((3, "F"), (0, "D"))
    ]
    check(
        "published_forecast_accuracy",
        [("A", 2, -2, 4, 40), ("B", 1, 3, 3, None)],
        raw_snapshots=rows,
    )


def test_days_are_confirmed_per_snapshot_without_duplicating_rows(check):
    included_rows = [
        make_observation(1, 1, 1.0),
        make_observation(1, 1, 1.0),
        make_observation(1, 1, 2.0, None, None, None),
    ]
    excluded_rows = [
        make_observation(1, 1, NAN),
        make_observation(1, None, 3),
        make_observation(2, 1, 4, kind="d"),
        make_observation(2, 1, None),
    ]
    check(
        "rows_on_confirmed_days",
        [row[:-1] for row in included_rows],
        raw_snapshots=included_rows + excluded_rows,
    )


def test_monthly_market_share_breaks_ties_by_name_and_tracks_previous_ranks_outside_top_eight(
    check,
):
    rows = [(respondent, day(1), 10) for respondent in "ABCDEFGHIJ"] + [
        ("J", day(32), 30),
        ("new", day(32), 10),
        ("J", day(92), 0),
    ]
    expected = [
        (day(1), rank, respondent, 10, 10, None)
        for rank, respondent in enumerate("ABCDEFGH", 1)
    ]
    expected += [(day(1), 9, "Others", 20, 20, None), (day(92), 1, "J", 0, None, None)]
    expected += [(day(32), 1, "J", 30, 75, 10), (day(32), 2, "new", 10, 25, None)]
    check("monthly_market_share", expected, respondent_series=rows)
