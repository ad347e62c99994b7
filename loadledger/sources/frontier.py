"""Find the pages that remain to be fetched by comparing requests with landed pages.

A request's latest valid, non-empty first page sets its page size. A later page is *accepted* if it has a valid
attempt with that page size, fetched no earlier than that first page; the latest such attempt is used. The
lowest-numbered accepted page that is not full is the request's last page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.operators.rows import stack
from loadledger.operators.skew import salted_join
from loadledger.runtime import checkpointed
from loadledger.schemas import ROW_CAP
from loadledger.sources.paging import REQUEST_KEY, is_valid_page
from loadledger.sources.responses import parse_bodies


def _get_accepted_pages(pages_df: DataFrame) -> DataFrame:
    """Return each accepted page with its request's ``row_cap`` and an ``is_short`` flag for pages that are not full.

    If a request has no valid non-empty first page, a valid empty first page is accepted and ends the request.
    """
    metadata_cols = [
        *REQUEST_KEY,
        "page_number",
        "fetched_at",
        "page_id",
        "row_cap",
        "record_count",
    ]
    valid_df = checkpointed(
        parse_bodies(pages_df.filter(F.col("page_number") >= 1))
        .filter(is_valid_page())
        .select(metadata_cols)
    )
    has_records = F.col("record_count") > 0
    is_short = F.col("record_count") < F.greatest("row_cap", F.lit(1))
    attempt_cols = ["fetched_at", "page_id", "row_cap", is_short.alias("is_short")]

    first_pages_df = valid_df.filter(F.col("page_number") == 1).groupBy(
        *REQUEST_KEY, "page_number"
    )
    first_pages_df = first_pages_df.agg(
        F.max(F.struct(has_records.alias("opens"), *attempt_cols)).alias("last")
    )
    later_pages_df = salted_join(
        valid_df.filter(F.col("page_number") > 1),
        first_pages_df.drop("page_number"),
        REQUEST_KEY,
    )
    later_pages_df = later_pages_df.filter(
        "row_cap = last.row_cap AND fetched_at >= last.fetched_at"
    )
    later_pages_df = later_pages_df.groupBy(*REQUEST_KEY, "page_number").agg(
        F.max(F.struct(*attempt_cols)).alias("last")
    )
    return stack(
        *(
            df.select(*REQUEST_KEY, "page_number", "last.row_cap", "last.is_short")
            for df in (first_pages_df, later_pages_df)
        )
    )


def find_missing_page_ranges(
    requests_df: DataFrame, pages_df: DataFrame, row_cap: int = ROW_CAP
) -> DataFrame:
    """Return ``first_page``, ``last_page`` and ``row_cap`` for each contiguous range of missing pages per request.

    ``last_page`` is null if the end of the request is not yet known. A request with no valid non-empty first page is
    missing all pages, with page size ``row_cap``, unless the source returned an empty first page. Pages that belong to
    requests outside ``requests_df`` are ignored.

    Uses a sweep line: each request emits +1 at page 1, and each accepted page emits -1 at its own number and +1 at the
    next. Deltas from adjacent pages cancel out during aggregation, so only gap boundaries need sorting.
    """
    page_number = F.col("page_number").cast("long")
    accepted_df = checkpointed(_get_accepted_pages(pages_df))
    deltas_df = stack(
        requests_df.select(*REQUEST_KEY)
        .distinct()
        .withColumns({"page": F.lit(1), "step": F.lit(1), "asked": F.lit(True)}),
        accepted_df.select(
            *REQUEST_KEY, "row_cap", page_number.alias("page"), F.lit(-1).alias("step")
        ),
        accepted_df.select(
            *REQUEST_KEY,
            "row_cap",
            (page_number + 1).alias("page"),
            F.lit(1).alias("step"),
            "is_short",
        ),
    )
    metadata_aggs = (
        F.max(name).alias(name) for name in ("row_cap", "asked", "is_short")
    )
    boundaries_df = deltas_df.groupBy(*REQUEST_KEY, "page").agg(
        F.sum("step").alias("step"), *metadata_aggs
    )
    request_window = Window.partitionBy(*REQUEST_KEY).orderBy("page")
    is_within_request = (F.count_if("asked").over(request_window) > 0) & (
        F.count_if("is_short").over(request_window) == 0
    )
    return (
        boundaries_df.filter((F.col("step") != 0) | F.col("asked") | F.col("is_short"))
        .withColumns(
            {
                "is_open": is_within_request,
                "next_page": F.lead("page").over(request_window),
            }
        )
        .filter(F.col("is_open") & (F.col("step") > 0))
        .select(
            *REQUEST_KEY,
            F.col("page").cast("int").alias("first_page"),
            (F.col("next_page") - 1).cast("int").alias("last_page"),
            F.coalesce("row_cap", F.lit(row_cap)).alias("row_cap"),
        )
    )
