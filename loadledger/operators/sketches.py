"""Approximate quantiles and distinct counts in a single pass, shuffling only mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loadledger.functions.dates import month_start, week_start
from loadledger.operators.history import readings_with_previous
from loadledger.operators.series import finite_values
from loadledger.schemas import OBSERVATION_KEY

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION = 14


def _quantiles(
    grouped: GroupedData, column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    estimates = F.percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        grouped.agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .filter(F.col("n") > 0)
        .withColumns(
            {
                name: F.col("estimates")[index]
                for index, name in enumerate(probabilities)
            }
        )
        .drop("estimates")
    )


def demand_quantiles(series: DataFrame) -> DataFrame:
    """Estimate quantiles of daily values per month and overall (null ``month_start``)."""
    monthly_rollup = (
        finite_values(series).select(month_start(), "value").rollup("month_start")
    )
    return _quantiles(
        monthly_rollup, "value", {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def revision_size_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate quantiles of revision size relative to the old value, per type. Changes from 0 are excluded."""
    relative_sizes = (
        readings_with_previous(snapshots)
        .filter((F.col("change") != 0) & (F.col("value_old") != 0))
        .select("type", F.abs(F.col("change") / F.col("value_old")).alias("size"))
    )
    return _quantiles(
        relative_sizes.groupBy("type"), "size", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def distinct_observations(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct key and respondent counts per snapshot week and overall (null ``week_start``)."""
    # xxhash64 skips nulls, so null flags are needed to distinguish ("a", null) from (null, "a").
    hashes = {
        "observations": F.xxhash64(*OBSERVATION_KEY, *map(F.isnull, OBSERVATION_KEY)),
        "respondents": F.when(
            F.col("respondent").isNotNull(), F.xxhash64("respondent")
        ),
    }
    return (
        snapshots.groupBy(week_start("snapshot_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(hash_col, _HLL_PRECISION).alias(name)
                for name, hash_col in hashes.items()
            ),
        )
        .rollup("week_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashes
            ),
        )
        .filter(F.col("row_count") > 0)
    )
