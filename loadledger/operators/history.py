"""Track each observation's change history across snapshots.

A *reading* is a key's value in one snapshot. Duplicate keys within a snapshot are deduplicated by keeping
the maximum value, so a key has at most one reading per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadledger.functions.columns import sum_or_zero
from loadledger.operators.demand import filter_valid_observations
from loadledger.operators.revisions import neighbouring_pairs, pair_table
from loadledger.operators.rows import distinct_days
from loadledger.operators.skew import (
    KEY_HASH,
    repartition_by_key,
    repartition_for_key_window,
    key_hash,
    key_window,
    split_hot_keys,
)
from loadledger.schemas import CONFIRMED, FORECAST, OBSERVATION_KEY


def _key_history_window() -> WindowSpec:
    return key_window(OBSERVATION_KEY).orderBy("snapshot_date")


def _full_key_window() -> WindowSpec:
    return _key_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def varies_over_readings(value: Column) -> Column:
    """Return whether ``value`` varies across the :func:`readings` of the row's key, or null if it is always null."""
    return F.min(value).over(_full_key_window()) != F.max(value).over(
        _full_key_window()
    )


def _snapshot_pairs(snapshots: DataFrame) -> DataFrame:
    """Pair each snapshot date with the previous one. The result has at most one row per calendar day."""
    return pair_table(
        snapshots.sparkSession,
        neighbouring_pairs(distinct_days(snapshots, "snapshot_date")),
    )


def _select_valid_rows(snapshots: DataFrame) -> DataFrame:
    return filter_valid_observations(snapshots).select(
        "snapshot_date", *OBSERVATION_KEY, "value"
    )


def _max_per_snapshot(rows: DataFrame) -> DataFrame:
    return rows.groupBy("snapshot_date", *OBSERVATION_KEY).agg(
        F.max("value").alias("value")
    )


def readings(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per snapshot and key, partitioned by key so that later per-key steps need no shuffle."""
    rows, hot_key_rows = split_hot_keys(_select_valid_rows(snapshots), OBSERVATION_KEY)
    if hot_key_rows is not None:
        rows = rows.unionByName(_max_per_snapshot(hot_key_rows))
    previous_date = F.lag("snapshot_date").over(
        key_window(OBSERVATION_KEY).orderBy("snapshot_date", F.desc("value"))
    )
    return (
        repartition_for_key_window(rows, OBSERVATION_KEY)
        .withColumn("_repeats", previous_date.eqNullSafe(F.col("snapshot_date")))
        .filter(~F.col("_repeats"))
        .drop("_repeats")
    )


def readings_with_previous(snapshots: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return readings with each key's previous reading (``previous_date``, ``value_old``) and the ``change``.

    ``extra_columns`` are additional window expressions over the key, computed in the same pass.
    """
    window = _key_history_window()
    lags = {
        "previous_date": F.lag("snapshot_date").over(window),
        "value_old": F.lag("value").over(window),
    }
    return (
        readings(snapshots)
        .withColumns(lags | extra_columns)
        .withColumn("change", F.col("value") - F.col("value_old"))
    )


def _first_reading(condition: Column) -> Column:
    """Aggregate to the earliest reading matching ``condition``, as its ``snapshot_date`` and ``negated`` value."""
    return F.min(
        F.when(condition, F.struct("snapshot_date", (-F.col("value")).alias("negated")))
    )


def _latest_reading(condition: Column) -> Column:
    """Aggregate to the latest reading matching ``condition``, as its ``snapshot_date`` and ``value``."""
    return F.max(F.when(condition, F.struct("snapshot_date", "value")))


def first_and_latest(snapshots: DataFrame) -> DataFrame:
    """Return the earliest and latest reading of each key, with their dates.

    These aggregates are sort-based, so rows are repartitioned first to keep a task from sorting its entire input split.
    """
    first = _first_reading(F.lit(True))
    latest = _latest_reading(F.lit(True))
    return (
        repartition_by_key(
            _select_valid_rows(snapshots), OBSERVATION_KEY, _max_per_snapshot
        )
        .groupBy(key_hash(OBSERVATION_KEY), *OBSERVATION_KEY)
        .agg(
            first["snapshot_date"].alias("first_seen"),
            latest["snapshot_date"].alias("last_seen"),
            (-first["negated"]).alias("value_first"),
            latest["value"].alias("value_latest"),
        )
        .drop(KEY_HASH)
    )


def observation_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of consecutive equal readings of a key.

    Each version is valid from its first snapshot until the first snapshot of the next version.
    """
    window = _key_history_window()
    return (
        readings_with_previous(
            snapshots, final_date=F.max("snapshot_date").over(_full_key_window())
        )
        .filter(~F.col("value").eqNullSafe(F.col("value_old")))
        .select(
            *OBSERVATION_KEY,
            F.row_number().over(window).alias("version"),
            "value",
            F.col("snapshot_date").alias("valid_from"),
            F.coalesce(F.lead("previous_date").over(window), "final_date").alias(
                "last_seen"
            ),
            F.lead("snapshot_date").over(window).alias("valid_to"),
        )
    )


def missed_revisions(snapshots: DataFrame) -> DataFrame:
    """Find revisions that a diff of consecutive snapshots misses because the key was absent in between."""
    return (
        readings_with_previous(snapshots)
        .filter(F.col("change") != 0)
        .withColumnsRenamed({"snapshot_date": "revision_date", "value": "value_new"})
        .join(
            F.broadcast(_snapshot_pairs(snapshots)),
            ["revision_date", "previous_date"],
            "left_anti",
        )
        .select(
            "revision_date", "previous_date", *OBSERVATION_KEY, "value_old", "value_new"
        )
    )


def snapshot_diff_counts(snapshots: DataFrame) -> DataFrame:
    """Count unchanged, revised, new and withdrawn keys per snapshot, over the days shared with the previous one.

    New and withdrawn counts are derived by subtracting the matched keys from each day's key counts,
    which avoids a self-join of the snapshots.
    """
    pairs = _snapshot_pairs(snapshots).toDF("neighbour_date", "snapshot_date")
    is_matched = F.col("previous_date") == F.col("neighbour_date")
    period_window = Window.partitionBy("period").orderBy("snapshot_date")
    shared_days = (
        readings_with_previous(snapshots)
        .join(F.broadcast(pairs), "snapshot_date", "left")
        .groupBy("snapshot_date", "neighbour_date", "period")
        .agg(
            F.count("*").alias("keys"),
            F.count_if(is_matched).alias("matched"),
            F.count_if(is_matched & (F.col("change") != 0)).alias("revised"),
        )
        .withColumns(
            {
                "stated_on": F.lag("snapshot_date").over(period_window),
                "keys_before": F.lag("keys").over(period_window),
            }
        )
        .filter(F.col("stated_on") == F.col("neighbour_date"))
    )
    counts = {
        "unchanged": F.col("matched") - F.col("revised"),
        "revised": F.col("revised"),
        "appeared": F.col("keys") - F.col("matched"),
        "withdrawn": F.col("keys_before") - F.col("matched"),
    }
    return (
        shared_days.unionByName(pairs, allowMissingColumns=True)
        .groupBy("snapshot_date", F.col("neighbour_date").alias("previous_date"))
        .agg(
            F.count("period").alias("shared_days"),
            *(
                F.coalesce(F.sum(count), F.lit(0)).alias(name)
                for name, count in counts.items()
            ),
        )
    )


def revisions_by_respondent(snapshots: DataFrame) -> DataFrame:
    """Summarize the frequency and size of revisions per respondent and type."""
    is_first = F.isnull("previous_date")
    return (
        readings_with_previous(snapshots, revised=varies_over_readings(F.col("value")))
        .groupBy("respondent", "type")
        .agg(
            F.count_if(is_first).alias("observations"),
            F.count_if(is_first & F.col("revised")).alias("revised_observations"),
            F.count("change").alias("comparisons"),
            F.count_if(F.col("change") != 0).alias("changes"),
            sum_or_zero("change").alias("net_change"),
            F.coalesce(F.max(F.abs("change")), F.lit(0.0)).alias("largest_change"),
        )
    )


def revisions_by_age(snapshots: DataFrame) -> DataFrame:
    """Compute the revision rate per type and age in days, to help tune the fetch lookback window."""
    age_window = Window.partitionBy("type").orderBy("age_days")
    full_window = age_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    abs_change = F.when(F.col("change") != 0, F.abs("change"))
    return (
        readings_with_previous(snapshots)
        .filter(F.col("previous_date").isNotNull())
        .groupBy("type", F.datediff("snapshot_date", "period").alias("age_days"))
        .agg(
            F.count("*").alias("comparisons"),
            F.count(abs_change).alias("changes"),
            F.avg(abs_change).alias("mean_abs_change"),
        )
        .select(
            "type",
            "age_days",
            "comparisons",
            "changes",
            (F.col("changes") / F.col("comparisons")).alias("change_rate"),
            "mean_abs_change",
            F.try_divide(
                F.sum("changes").over(age_window), F.sum("changes").over(full_window)
            ).alias("caught_share"),
        )
    )


def published_forecast_accuracy(snapshots: DataFrame) -> DataFrame:
    """Compute per-respondent error metrics for first published forecasts against the latest confirmed demand."""
    observation_type = F.col("type")
    group_keys = ("period", "respondent", "timezone")
    error = F.col("forecast") - F.col("demand")
    return (
        filter_valid_observations(snapshots)
        .filter(
            observation_type.isin(FORECAST, CONFIRMED) & F.col("respondent").isNotNull()
        )
        .groupBy(key_hash(group_keys), *group_keys)
        .agg(
            (-_first_reading(observation_type == FORECAST)["negated"]).alias(
                "forecast"
            ),
            _latest_reading(observation_type == CONFIRMED)["value"].alias("demand"),
        )
        .filter(error.isNotNull())
        .groupBy("respondent")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.try_divide(100 * F.sum(F.abs(error)), F.sum(F.abs("demand"))).alias(
                "error_pct"
            ),
        )
    )
