"""Fetch audit log with the outcome of every landed attempt, including superseded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.dates import window_start
from loadledger.operators.ranking import with_position
from loadledger.operators.skew import split_hot_keys
from loadledger.runtime import checkpointed
from loadledger.sources.paging import REQUEST_KEY
from loadledger.sources.responses import parse_bodies

_PAGE_KEY = ["source", *REQUEST_KEY, "page_number"]
_ATTEMPT_ORDER = ["fetched_at", "page_id"]


def responses_to_pages(
    responses_df: DataFrame, day_column: str, lookback_days: int = 0
) -> DataFrame:
    """Convert each unpaginated response to the first page of its request."""
    request_cols = {
        "start_date": window_start(day_column, lookback_days),
        "page_number": F.lit(1),
    }
    return responses_df.withColumns(request_cols).withColumnsRenamed(
        {"response_id": "page_id", day_column: "end_date"}
    )


def build_attempt_log(pages_df: DataFrame) -> DataFrame:
    """Classify each distinct attempt independently and number it per page. ``pages_df`` must have a ``source`` column.

    ``status`` is the first match among ``no_answer``, ``failed`` (no data array), ``bad_period``, ``empty``,
    ``full`` and ``ok``. The HTTP status is reported but does not affect the classification.
    """
    record_count = F.col("record_count")
    status = (
        F.when(F.isnull("body"), "no_answer")
        .when(record_count.isNull(), "failed")
        .when(F.col("has_bad_period"), "bad_period")
        .when(record_count == 0, "empty")
        .when(record_count >= F.col("row_cap"), "full")
        .otherwise("ok")
    )
    outcome_cols = (
        "http_status",
        status.alias("status"),
        record_count.cast("long").alias("records"),
    )
    attempts_df = checkpointed(
        parse_bodies(pages_df)
        .select(*_PAGE_KEY, *_ATTEMPT_ORDER, *outcome_cols)
        .distinct()
    )
    regular_df, skewed_df = split_hot_keys(attempts_df, _PAGE_KEY)
    numbered_df = regular_df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*_PAGE_KEY).orderBy(*_ATTEMPT_ORDER)),
    )
    if skewed_df is not None:
        numbered_df = numbered_df.unionByName(
            with_position(skewed_df, _ATTEMPT_ORDER, _PAGE_KEY)
        )
    numbered_df = numbered_df.withColumnsRenamed(
        {"page_id": "attempt_id", "position": "attempt_number"}
    )
    return numbered_df.select(
        "source",
        "attempt_id",
        *_PAGE_KEY[1:],
        "attempt_number",
        "http_status",
        "status",
        "records",
    )
