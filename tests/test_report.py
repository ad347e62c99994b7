"""Test report metrics and filters."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loadledger.jobs.report import run_trend_requests, run_demand_report
from loadledger.operators import report
from tests.builders import day, make_df, rows_of, make_series_rows


@pytest.fixture(scope="module")
def tables(spark):
    timezone_rows = make_series_rows("East", [1, 2, 3, 4, 1000]) + make_series_rows(
        "West", [5]
    )
    respondent_rows = make_series_rows("A", [10, 20, 30]) + make_series_rows(
        "B", [500, 40], 3
    )
    return make_df(spark, "timezone_series", timezone_rows), make_df(
        spark, "respondent_series", respondent_rows
    )


def test_peak_reports_max_single_value_and_its_date(tables):
    metrics_df = run_demand_report(*tables).key_figures
    assert rows_of(metrics_df) == [
        (600, 150, 500, day(3), "B", "600 MW", "150 MW", "500 MW", "2024-01-03")
    ]


def test_timezone_filter_affects_only_the_regions(tables):
    sections = run_demand_report(*tables, timezones=["West"])
    assert rows_of(sections.regions) == [("West", 5, 1, "5")]
    assert sections.key_figures.first().total_demand == 600


def test_respondent_filter_affects_everything_but_the_regions(tables):
    sections = run_demand_report(*tables, respondents=[])
    assert rows_of(sections.key_figures) == [
        (0, None, None, None, None, "0 MW", None, None, None)
    ]
    assert [
        df.count() for df in (sections.trend, sections.contribution, sections.shares)
    ] == [0, 0, 0]
    assert rows_of(sections.regions, "position", "total") == [(1, 5), (2, 10)]


def test_date_filter_applies_only_with_both_bounds_and_keeps_partial_buckets(tables):
    assert rows_of(
        run_demand_report(*tables, day(2), day(3), time_group="Weekly").trend
    ) == [(day(1), 550)]
    assert rows_of(run_demand_report(*tables, day(2), time_group="Yearly").trend) == [
        (day(1), 600)
    ]


def test_unknown_time_group_is_rejected(tables):
    with pytest.raises(ValueError, match="Hourly"):
        run_demand_report(*tables, time_group="Hourly")


def test_requests_with_unknown_time_group_are_reported(spark, tables, tmp_path):
    rows = [
        (index, None, None, None, None, time_group)
        for index, time_group in enumerate(["Yearly", "weekly", None])
    ]
    trends_df = run_trend_requests(
        make_df(spark, "report_requests", rows), tables[1], str(tmp_path)
    )
    assert rows_of(trends_df) == [(0, day(1), 600)]
    assert rows_of(spark.read.json(f"{tmp_path}/unknown_time_groups")) == [
        (1, "weekly"),
        (2, None),
    ]


def test_all_time_groups_sum_to_same_total(spark):
    series_df = make_df(
        spark,
        "respondent_series",
        make_series_rows("A", [1, 2, ..., 4, None, ..., ..., 8, 16], 364),
    )
    trends_df = report.trend_at_all_levels(series_df)
    assert (
        rows_of(trends_df.groupBy("time_group").agg(F.sum("total").alias("all")), "all")
        == [(31,)] * 4
    )
    expected_weekly = [
        (date(2024, 12, 23), 1),
        (date(2024, 12, 30), 14),
        (date(2025, 1, 6), 16),
    ]
    assert (
        rows_of(trends_df.filter("time_group = 'Weekly'"), "bucket_start", "total")
        == expected_weekly
    )


@pytest.mark.parametrize(
    ("rest", "others"),
    [([20, 10], 30), ([], 0), ([30, 10], 40), ([5, -5], 0), ([-5], -5)],
)
def test_others_is_always_in_contribution_but_in_market_share_only_if_positive(
    spark, rest, others
):
    totals = [*range(100, 20, -10), *rest]
    series_df = make_df(
        spark,
        "respondent_series",
        [(f"R{n:02}", day(1), total) for n, total in enumerate(totals, 1)],
    )
    top_rows = [(n, f"R{n:02}", total) for n, total in enumerate(totals[:8], 1)]
    contribution_df = report.contribution(series_df, report.top_names(series_df))
    assert rows_of(contribution_df, "position", "name", "value") == [
        *top_rows,
        (9, "Others", others),
    ]
    share_rows = rows_of(report.market_share(series_df), "position", "name", "total")
    assert share_rows == top_rows + [(9, "Others", others)] * (others > 0)


def test_matrix_column_metadata_contains_respondent(tables):
    matrix_df = report.contribution_matrix(tables[1], report.top_names(tables[1]))
    assert [matrix_df.schema[f"top_{n}"].metadata["respondent"] for n in (1, 2, 3)] == [
        "B",
        "A",
        None,
    ]


def test_pivot_returns_matrix_and_date_axis(spark):
    df = make_df(
        spark,
        "respondent_series",
        make_series_rows("A", [1, None, 3]) + make_series_rows("B", [4, 5], 3),
    )
    matrix_df, axis = report.pivot_series(df)
    assert axis == [day(1), day(3), day(4)]
    assert matrix_df.schema["cells"].metadata["axis"] == [
        str(period) for period in axis
    ]
    assert rows_of(matrix_df) == [("A", [1, 3, None], 4), ("B", [None, 4, 5], 9)]
