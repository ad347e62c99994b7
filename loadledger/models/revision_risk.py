"""Predict which newly published observations will be revised later.

The model multiplies three fitted terms: a base rate for the observation's features (its type, its age at
first publication, and whether it was zero), a respondent factor relative to the rate those features
predict, and a similar factor for the timezone within the respondent. Each is a ratio of counts shrunk
towards its parent level, so training takes only a few aggregations.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import key_digest, sum_or_zero
from loadledger.functions.dates import PLACEHOLDER_DATE
from loadledger.operators.history import readings_with_previous, varies_over_readings
from loadledger.runtime import broadcast_if_small, checkpointed
from loadledger.schemas import LOOKBACK_DAYS, OBSERVATION_KEY

HOLD_OUT_DAYS = 28

_FEATURE_COLUMNS = ("respondent", "timezone", "type", "age", "is_zero")
# Grouping columns and prior weight (a pseudo-count of expected revisions) for each level of the model.
_SMOOTHING_LEVELS = (
    (("type", "age", "is_zero"), 0.5),
    (("respondent",), 1.0),
    (("respondent", "timezone"), 3.0),
)


def _fit_revision_rates(features: DataFrame) -> DataFrame:
    """Estimate a ``rate`` for each combination in ``features``, training on rows with a non-null ``outcome``."""
    counts = F.count("outcome").alias("trained"), sum_or_zero("outcome").alias(
        "revisions"
    )
    cells = checkpointed(features.groupBy(*_FEATURE_COLUMNS).agg(*counts))
    global_rate = cells.agg(
        (sum_or_zero("revisions") + 1) / (sum_or_zero("trained") + 2)
    ).first()[0]
    cells = cells.withColumn("rate", F.lit(global_rate))
    for group_columns, prior_weight in _SMOOTHING_LEVELS:
        grouped = cells.withColumn("group", key_digest(group_columns))
        factor = (F.sum("revisions") + prior_weight) / (
            F.sum(F.col("rate") * F.col("trained")) + prior_weight
        )
        factors = broadcast_if_small(
            grouped.groupBy("group").agg(factor.alias("factor"))
        )
        cells = (
            grouped.join(factors, "group")
            .withColumn("rate", F.col("rate") * F.col("factor"))
            .drop("factor")
        )
    return cells.select(key_digest(_FEATURE_COLUMNS).alias("cell"), "rate")


def revision_probabilities(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Predict the ``probability`` of a later revision for each key first seen after ``cutoff``.

    Training uses only snapshots up to and including the cutoff, and scoring uses only a key's first
    reading. ``revised`` indicates whether the key has been revised so far.
    """
    value = F.col("value")
    train_value = F.when(F.col("snapshot_date") <= cutoff, value)
    age_days = F.least(
        F.greatest(F.datediff("snapshot_date", "period"), F.lit(-1)),
        F.lit(LOOKBACK_DAYS + 1),
    )
    features = checkpointed(
        readings_with_previous(
            snapshots,
            revised=varies_over_readings(value),
            outcome=varies_over_readings(train_value),
        )
        .filter(F.isnull("previous_date"))
        .select(
            *OBSERVATION_KEY,
            F.col("snapshot_date").alias("first_seen"),
            "revised",
            F.col("outcome").cast("double"),
            age_days.alias("age"),
            (value == 0).alias("is_zero"),
        )
    )
    to_score = features.filter(F.col("first_seen") > cutoff).withColumn(
        "cell", key_digest(_FEATURE_COLUMNS)
    )
    # The product of rates can exceed 1. tanh bounds it at 1 and leaves small rates almost unchanged.
    probability = F.tanh("rate").alias("probability")
    return to_score.join(_fit_revision_rates(features), "cell").select(
        *OBSERVATION_KEY, "first_seen", "revised", probability
    )


def backtest(snapshots: DataFrame, hold_out_days: int = HOLD_OUT_DAYS) -> DataFrame:
    """Run :func:`revision_probabilities` with the cutoff ``hold_out_days`` before the latest snapshot."""
    latest_date = snapshots.agg(F.max("snapshot_date")).first()[0] or PLACEHOLDER_DATE
    return revision_probabilities(snapshots, latest_date - timedelta(hold_out_days))
