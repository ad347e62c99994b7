"""Data quality checks for the stored series and their source snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import is_finite, sum_or_zero
from loadledger.functions.dates import in_fetch_window, window_start
from loadledger.operators.demand import (
    confirmed,
    current_series_by_kind,
    filter_valid_observations,
)
from loadledger.operators.series import series_window, finite_values
from loadledger.operators.skew import prefilter_candidates
from loadledger.schemas import CONFIRMED, KINDS, LOOKBACK_DAYS, OBSERVATION_KEY


def gaps(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Find each run of missing or non-finite days between two finite values of a series."""
    window = series_window(key)
    return (
        finite_values(series)
        .withColumns(
            {
                "following": F.lead("period").over(window),
                "value_after": F.lead("value").over(window),
            }
        )
        .select(
            key,
            F.date_add("period", 1).alias("gap_start"),
            F.date_sub("following", 1).alias("gap_end"),
            (F.datediff("following", "period") - 1).alias("days"),
            F.col("value").alias("value_before"),
            "value_after",
        )
        .filter(F.col("days") > 0)
    )


def stuck_runs(
    series: DataFrame, key: str = "respondent", min_days: int = 3
) -> DataFrame:
    """Find each run of at least ``min_days`` consecutive days on which a series has an identical value."""
    window = series_window(key)

    def is_same_run(offset: int) -> Column:
        same_value = F.lead("value", offset).over(window).eqNullSafe(F.col("value"))
        return same_value & F.lead("period", offset).over(window).eqNullSafe(
            F.date_add("period", offset)
        )

    run_start = F.max(F.when(F.col("opens"), F.col("period"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        finite_values(series)
        .withColumns({"opens": ~is_same_run(-1), "closes": ~is_same_run(1)})
        .withColumn("run_start", run_start)
        .withColumn("days", F.datediff("period", "run_start") + 1)
        .filter(F.col("closes") & (F.col("days") >= min_days))
        .select(key, "run_start", F.col("period").alias("run_end"), "days", "value")
    )


def completeness(series: DataFrame) -> DataFrame:
    """Profile the date range, completeness and freshness of each series in a table keyed by ``kind, name``."""
    is_present = is_finite("value")
    profiles = series.groupBy("kind", "name").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_if(is_present).alias("present_days"),
        F.count_if(is_present & (F.col("value") <= 0)).alias("non_positive_days"),
        F.max(F.when(is_present, F.col("period"))).alias("last_present"),
    )
    # There are only two kinds, so this is safe to broadcast.
    latest_per_kind = series.groupBy("kind").agg(F.max("period").alias("newest"))
    return profiles.join(F.broadcast(latest_per_kind), "kind").select(
        "kind",
        "name",
        "first_period",
        "last_period",
        "present_days",
        (F.datediff("last_period", "first_period") + 1 - F.col("present_days")).alias(
            "missing_days"
        ),
        "non_positive_days",
        F.datediff("newest", "last_present").alias("days_behind"),
    )


def window_coverage(
    snapshots: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count the valid rows ingested per run date and period, including calendar days with a missed run."""
    expected = (
        snapshots.agg(
            F.sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias(
                "run_dates"
            )
        )
        .select(F.explode("run_dates").alias("run_date"))
        .withColumn(
            "period",
            F.explode(F.sequence(window_start("run_date", lookback_days), "run_date")),
        )
    )
    actual = (
        filter_valid_observations(snapshots)
        .groupBy(F.col("snapshot_date").alias("run_date"), "period")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("type") == CONFIRMED).alias("confirmed_rows"),
        )
    )
    in_window = in_fetch_window("period", "run_date", lookback_days).alias("in_window")
    return (
        expected.join(actual, ["run_date", "period"], "full")
        .select("run_date", "period", in_window, "row_count", "confirmed_rows")
        .fillna(0)
    )


def duplicate_keys(snapshots: DataFrame) -> DataFrame:
    """Find the duplicate keys in each snapshot and report their contribution to the sums."""
    key = ["snapshot_date", *OBSERVATION_KEY]
    return (
        prefilter_candidates(
            finite_values(snapshots).select(*key, "value"),
            key,
            lambda w: F.count("*").over(w) > 1,
        )
        .groupBy(*key, "value")
        .count()
        .groupBy(*key)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum(F.col("value") * F.col("count")).alias("summed_value"),
        )
        .filter(F.col("row_count") > 1)
    )


def reconciliation(snapshots: DataFrame) -> DataFrame:
    """Compare the daily totals of the timezone series and the respondent series built from ``snapshots``."""
    kind = F.col("kind")
    return (
        current_series_by_kind(snapshots)
        .groupBy("period")
        .agg(
            *(
                sum_or_zero(F.when(kind == name, F.col("value"))).alias(f"{name}_total")
                for name in KINDS
            ),
            *(F.count_if(kind == name).alias(f"{name}s") for name in KINDS),
        )
        .withColumn("ratio", F.try_divide("timezone_total", "respondent_total"))
    )


def timezone_double_count(snapshots: DataFrame) -> DataFrame:
    """Compare summed demand with the largest single timezone's for respondents that report under multiple timezones."""
    return (
        confirmed(snapshots)
        .dropna(subset="respondent")
        .groupBy("respondent", "period", "snapshot_date", "timezone")
        .agg(F.sum("value").alias("value"))
        .groupBy("respondent", "period", "snapshot_date")
        .agg(
            F.count("*").alias("zones"),
            F.sum("value").alias("summed"),
            F.max("value").alias("largest"),
        )
        .repartition("respondent")
        .groupBy("respondent", "period")
        .agg(
            *(
                F.max_by(name, "snapshot_date").alias(name)
                for name in ("zones", "summed", "largest")
            )
        )
        .groupBy("respondent")
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("zones") > 1).alias("multi_zone_days"),
            F.max("zones").alias("max_timezones"),
            F.sum("summed").alias("summed_total"),
            F.sum("largest").alias("single_zone_total"),
        )
        .filter(F.col("multi_zone_days") > 0)
    )
