"""Cluster series by their weekly profile, independent of scale."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.series import finite_values
from loadledger.runtime import checkpointed

_WEEKDAYS = range(7)
_MIN_VALUES_PER_WEEKDAY = 4
_SEEDS = range(8)


def weekly_profiles(series: DataFrame, key: str = "respondent") -> DataFrame:
    """Return each series' seven weekday medians, Monday first, divided by their mean.

    A series is dropped unless every weekday has at least ``_MIN_VALUES_PER_WEEKDAY`` values and a positive median.
    """
    weekday = F.col("weekday")
    medians = [F.max(F.when(weekday == day, F.col("median"))) for day in _WEEKDAYS]
    mean = sum(medians[1:], medians[0]) / len(medians)
    return (
        finite_values(series)
        .repartition(key)
        .groupBy(key, F.weekday("period").alias("weekday"))
        .agg(F.percentile("value", 0.5).alias("median"), F.count("*").alias("values"))
        .filter((F.col("values") >= _MIN_VALUES_PER_WEEKDAY) & (F.col("median") > 0))
        .groupBy(key)
        .agg(
            F.when(
                mean.isNotNull(), F.array(*(median / mean for median in medians))
            ).alias("profile")
        )
        .dropna(subset="profile")
    )


def cluster_weekly_shapes(
    series: DataFrame, key: str = "respondent", num_clusters: int = 4
) -> DataFrame:
    """Assign each profile a k-means ``cluster`` and compute its ``distance`` from the cluster centroid."""
    profiles = checkpointed(weekly_profiles(series, key))
    k = profiles.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    features = profiles.withColumn("features", array_to_vector("profile"))
    # A poor initialization can leave a cluster empty; if so, retry with the next seed.
    for seed in _SEEDS:
        model = KMeans(
            k=k, seed=seed, initSteps=4, maxIter=200, tol=1e-9, predictionCol="cluster"
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    else:
        raise RuntimeError(
            f"k-means left one of {k} clusters empty from each of {len(_SEEDS)} starts"
        )

    assignments = model.transform(features)
    centroid = F.array(*(F.avg(F.col("profile")[day]) for day in _WEEKDAYS))
    # One row per cluster, so it is safe to broadcast.
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = [
        (F.col("profile")[day] - F.col("centre")[day]) ** 2 for day in _WEEKDAYS
    ]
    distance = F.sqrt(sum(squared_diffs[1:], squared_diffs[0])).alias("distance")
    return assignments.join(F.broadcast(centroids), "cluster").select(
        key, "profile", "cluster", distance
    )
