"""Trace the lineage of each current series value back to its source responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.demand import confirmed
from loadledger.operators.skew import salted_join
from loadledger.runtime import checkpointed
from loadledger.schemas import KINDS

_FIGURE_KEY = ["kind", "name", "period"]
_RESPONSE_COLUMNS = ["response_id", "source", "feed_id", "run_date"]


def figure_provenance(observations: DataFrame) -> DataFrame:
    """Return one row per current ``value`` and source response, with the ``records`` and ``amount`` it contributed.

    ``observations`` must include ``response_id``, ``source``, ``feed_id`` and ``run_date``. Each run date identifies
    one load; the history load has a null run date and counts as the oldest. Only the latest load for each
    ``(kind, name, period)`` is used. A timezone's value can come from any number of feeds, so staged aggregation and a
    salted join are used to handle skew.
    """
    partials = checkpointed(
        confirmed(observations)
        .unpivot([*_RESPONSE_COLUMNS, "period", "value"], list(KINDS), "kind", "name")
        .dropna(subset="name")
        .groupBy(*_FIGURE_KEY, *_RESPONSE_COLUMNS)
        .agg(F.count("*").alias("records"), F.sum("value").alias("amount"))
    )
    load_totals = partials.groupBy(*_FIGURE_KEY, "run_date").agg(
        F.sum("amount").alias("value")
    )
    latest = load_totals.groupBy(*_FIGURE_KEY).agg(
        F.max(F.struct("run_date", "value")).alias("latest")
    )
    current = salted_join(partials, latest, _FIGURE_KEY).filter(
        F.col("run_date").eqNullSafe(F.col("latest.run_date"))
    )
    return current.select(*partials.columns, "latest.value")
