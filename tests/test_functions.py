"""Tests for column expressions: parsing, date buckets, labels and file names."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadledger.functions import dates, file_names, labels, parsing
from tests.builders import make_df


def evaluate(spark, column_fn, inputs, input_type="string"):
    df = make_df(spark, f"x {input_type}", [(value,) for value in inputs])
    return dict(df.select("x", column_fn(F.col("x"))).collect())


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid = {
        "12": 12,
        " 12 ": 12,
        "+12.00": 12,
        "1.2e+01": 12,
        "-.5": -0.5,
        "5.": 5,
        "1E2": 100,
        "007": 7,
    }
    invalid = [
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1,234",
        "12d",
        "12f",
        "0x1p3",
    ]
    invalid += ["1e", ".", "\N{ARABIC-INDIC DIGIT ONE}", None]
    assert evaluate(
        spark, parsing.parse_decimal, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-1",
        "2024-01",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01T05",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_day, expected) == expected


def test_require_day_raises_on_invalid_date_but_allows_null(spark):
    assert evaluate(spark, parsing.require_day, [None]) == {None: None}
    with pytest.raises(PySparkException, match="2024-02-30"):
        evaluate(spark, parsing.require_day, ["2024-02-30"])


def test_labels_round_half_to_even(spark):
    expected_demand = {
        2.5: "2 MW",
        3.5: "4 MW",
        1234567.5: "1,234,568 MW",
        -1000.0: "-1,000 MW",
        -0.25: "0 MW",
        None: None,
    }
    expected_percent = {
        0.25: "0.2%",
        0.75: "0.8%",
        0.15: "0.1%",
        1234.0: "1234.0%",
        None: None,
    }
    assert (
        evaluate(spark, labels.demand_label, expected_demand, "double")
        == expected_demand
    )
    assert (
        evaluate(spark, labels.percent_label, expected_percent, "double")
        == expected_percent
    )


def test_week_starts_on_monday_across_year_boundary(spark):
    expected = {
        date(2024, 12, 29): date(2024, 12, 23),
        date(2025, 1, 5): date(2024, 12, 30),
    }
    assert evaluate(spark, dates.week_start, expected, "date") == expected


def test_unknown_time_group_is_rejected():
    with pytest.raises(ValueError, match="weekly"):
        dates.bucket_start("period", "weekly")


def test_day_literal_supports_full_date_range(spark):
    days = (date.min, date.max, None)
    assert tuple(spark.range(1).select(*map(dates.day_literal, days)).first()) == days


def test_series_name_is_extracted_without_url_decoding(spark):
    expected = {
        f"respondent/{name}.csv": name for name in ("A B", "A+B", "NA", "A%20B", "_A")
    }
    expected |= {
        "timezone/A.csv.csv": "A",
        "respondent/A.csv.bak": None,
        "other/A.csv": None,
    }
    assert evaluate(spark, file_names.series_file_name, expected) == expected


def test_snapshot_date_is_extracted_only_from_valid_file_names(spark):
    invalid_paths = [
        "raw_2024-02-30.csv",
        "f/raw_2024-01-02 (copy).csv",
        "f/xraw_2024-01-02.csv",
        "raw_2024-01-02.csv/x",
    ]
    expected = dict.fromkeys(
        ["raw_2024-01-02.csv", "a/b/raw_2024-01-02.csv"], date(2024, 1, 2)
    ) | dict.fromkeys(invalid_paths)
    assert evaluate(spark, file_names.snapshot_file_date, expected) == expected
