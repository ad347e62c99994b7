"""Select the landed pages that form a feed's response for a day, using only page metadata.

A pagination *pass* starts at a request's valid, non-empty first page and lasts until the next such page. It accepts only
pages with the same page size. For each page, the latest valid attempt is used, falling back to the latest attempt. A pass
is complete if it has every page up to the first that is not full. For each feed and day, the latest good pass is loaded
in full. Pages added by a resumed fetch therefore complete the pass they were missing from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.schemas import GOOD, SUPERSEDED

REQUEST_KEY = ("feed_id", "start_date", "end_date")


def pages_to_responses(pages_df: DataFrame, day_column: str) -> DataFrame:
    """Convert ``source_pages`` rows to the response format jobs expect, setting ``day_column`` to the request end date."""
    return pages_df.withColumnRenamed("page_id", "response_id").withColumn(
        day_column, F.col("end_date")
    )


def is_paged(responses_df: DataFrame) -> bool:
    """Return whether the responses are paginated, as produced by :func:`pages_to_responses`."""
    return "page_number" in responses_df.columns


def is_valid_page() -> Column:
    """Return a predicate for parsed bodies that have a data array, at most ``row_cap`` records and no invalid period."""
    return F.coalesce(
        (F.col("record_count") <= F.col("row_cap")) & ~F.col("has_bad_period"),
        F.lit(False),
    )


def resolve_page_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return ``(response_id, first_row, copies, status)`` for individually classified pages numbered by ``row``.

    Failed pages remain ``failed``. Pages inherit the status of their pass, where ``capped`` means a page is missing.
    Pages that are not accepted, follow the last page, or were replaced by a later good pass are ``superseded``.
    """
    page_number = F.col("page_number")
    status = F.col("status")
    is_successful = status != "failed"
    is_preferred = is_valid_page() & ((page_number != 1) | (F.col("record_count") > 0))
    pass_start = F.max(
        F.when(
            is_preferred & (page_number == 1),
            F.struct("fetched_at", "response_id", "row_cap"),
        )
    )
    is_eligible = is_successful & F.coalesce(
        F.col("row_cap") == F.col("pass.row_cap"), F.lit(True)
    )
    page_window = Window.partitionBy(*REQUEST_KEY, "pass", "page_number")
    attempt_rank = F.row_number().over(
        page_window.orderBy(
            *map(F.desc, (is_eligible, is_preferred, "fetched_at", "response_id"))
        )
    )
    pass_window = Window.partitionBy(*REQUEST_KEY, "pass")
    last_page = F.min(F.when(F.col("counts") & (status != "capped"), page_number)).over(
        pass_window
    )
    pass_status = (
        F.when(
            ~F.count_if("counts").over(pass_window).eqNullSafe(F.col("last_page")),
            "capped",
        )
        .when(
            F.bool_or(F.col("counts") & F.col("has_bad_period")).over(pass_window),
            "bad_period",
        )
        .when((F.col("last_page") == 1) & (status == "empty"), "empty")
        .otherwise(GOOD)
    )
    current_pass = F.struct("pass.fetched_at", "start_date")
    latest_good_pass = F.max(F.when(status == GOOD, current_pass)).over(
        Window.partitionBy("feed_id", "end_date")
    )
    metadata_cols = [
        "page_number",
        "fetched_at",
        "row_cap",
        "status",
        "record_count",
        "has_bad_period",
    ]
    return (
        parsed_df.groupBy("response_id", *REQUEST_KEY, *metadata_cols)
        .agg(F.min("row").alias("first_row"), F.count("*").alias("copies"))
        .repartition("feed_id", "end_date")
        .withColumn(
            "pass",
            pass_start.over(Window.partitionBy(*REQUEST_KEY).orderBy("fetched_at")),
        )
        .withColumn("counts", is_eligible & (attempt_rank == 1))
        .withColumn("last_page", last_page)
        .withColumn(
            "counts",
            F.col("counts") & (page_number <= F.coalesce("last_page", page_number)),
        )
        .withColumn(
            "status",
            F.when(F.col("counts"), pass_status)
            .when(is_successful, SUPERSEDED)
            .otherwise(status),
        )
        .withColumn(
            "status",
            F.when(
                (status == GOOD) & (current_pass != latest_good_pass), SUPERSEDED
            ).otherwise(status),
        )
        .select("response_id", "first_row", "copies", "status")
    )
