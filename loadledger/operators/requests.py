"""Compute reports for a batch of requests in one pass.

A request has a date range, which applies only if both ends are given, and lists of names, where null
means all. Requests and series can both be large, so a cross join is avoided:

* Requests with identical filters are deduplicated into one *selection*, which is computed once.
* Each series is pre-aggregated into one *block* per month. A selection joins only to the blocks for its names and
  months, and filters individual days only in months that its range partially covers.
* For key figures and trends, a selection of all names reads the daily totals instead of the series. Its totals per
  name come from prefix sums, and its top N from upper bounds on those (:mod:`loadledger.operators.range_totals`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import array_literal, key_digest
from loadledger.functions.dates import (
    TIME_GROUPS,
    bucket_start_by_row,
    day_literal,
    day_of_month_bit,
    month_start,
)
from loadledger.operators.range_totals import TopNIndex, name_totals
from loadledger.operators.ranking import with_position
from loadledger.operators.report import (
    daily_totals,
    key_figure_columns,
    market_share_within,
    peak_candidate,
)
from loadledger.operators.rows import distinct_days
from loadledger.operators.series import finite_values
from loadledger.operators.skew import salted_join
from loadledger.runtime import checkpointed, in_background, run_in_parallel
from loadledger.schemas import TOP_N

_RESULT_ROWS_PER_TASK = 50_000
# Approximate row count of a large result, such as a multi-year daily trend or the totals for all timezones.
_LARGE_RESULT_ROWS = 1000


def _normalize_filters(
    requests: DataFrame, series: DataFrame, key: str, *option_cols: str
) -> DataFrame:
    """Return each request's filters in canonical form, with their digest as ``selection`` and the ``months`` covered.

    Ranges and months are clamped to those of the series, so an oversized range costs no more than the full range.
    """
    days = distinct_days(series, "period")
    min_date = day_literal(min(days, default=None))
    max_date = day_literal(max(days, default=None))
    months = F.filter(
        array_literal(sorted({day.replace(day=1) for day in days}), "date"),
        lambda month: month.between(F.trunc("first_day", "month"), F.col("last_day")),
    )
    has_date_range = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    filters = requests.select(
        "request_id",
        F.greatest(min_date, F.when(has_date_range, F.col("start_date"))).alias(
            "first_day"
        ),
        F.least(max_date, F.when(has_date_range, F.col("end_date"))).alias("last_day"),
        F.sort_array(F.array_distinct(F.array_compact(f"{key}s"))).alias("names"),
        *option_cols,
    )
    return filters.withColumns(
        {"selection": key_digest(filters.columns[1:]), "months": months}
    )


def _distinct_selections(filters: DataFrame) -> DataFrame:
    """Return the distinct selections with a non-empty date range, checkpointed for reuse in downstream joins."""
    return checkpointed(filters.drop("request_id").distinct()).filter(
        F.col("first_day") <= F.col("last_day")
    )


def _explode_months(selections: DataFrame) -> DataFrame:
    return selections.withColumn("month_start", F.explode("months")).drop(
        "names", "months"
    )


def _in_range(period: Column) -> Column:
    return period.between(F.col("first_day"), F.col("last_day"))


def _peak_struct(period: Column, value: Column) -> Column:
    return F.struct((-value).alias("negated"), period.alias("period"))


def _build_monthly_blocks(series: DataFrame, key: str) -> DataFrame:
    """Aggregate by name and month into a ``days`` array, a bitmask of the days present, a ``total`` and a ``peak``."""
    # Spark would infer this null filter for a join on the name; making it explicit lets all joins reuse one shuffle.
    return (
        finite_values(series.filter(F.col(key).isNotNull()))
        .groupBy(F.col(key).alias("name"), month_start())
        .agg(
            F.collect_list(F.struct("period", "value")).alias("days"),
            F.bit_or(day_of_month_bit("period")).alias("day_bits"),
            F.sum("value").alias("total"),
            F.min(_peak_struct(F.col("period"), F.col("value"))).alias("peak"),
        )
    )


def _trim_blocks_to_range(joined_blocks: DataFrame) -> DataFrame:
    """Restrict each joined block to its selection's date range. Only partially covered blocks are re-aggregated."""
    first_bit = day_of_month_bit(F.greatest("first_day", "month_start"))
    last_bit = day_of_month_bit(F.least("last_day", F.last_day("month_start")))
    in_range_bits = F.col("day_bits").bitwiseAND(
        (last_bit - first_bit).bitwiseOR(last_bit)
    )
    days = F.filter("days", lambda day: _in_range(day["period"]))
    trimmed_cols = {
        "days": days,
        "day_bits": in_range_bits,
        "total": F.aggregate(days, F.lit(0.0), lambda total, day: total + day["value"]),
        "peak": F.array_min(
            F.transform(days, lambda day: _peak_struct(day["period"], day["value"]))
        ),
    }
    is_fully_covered = in_range_bits == F.col("day_bits")
    block_cols = {
        name: F.when(is_fully_covered, F.col(name)).otherwise(expr)
        for name, expr in trimmed_cols.items()
    }
    return joined_blocks.filter(in_range_bits != 0).withColumns(block_cols)


def _name_filtered_blocks(selections: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join selections that have a name filter to their monthly blocks, trimmed to the date range."""
    name_months = _explode_months(selections.withColumn("name", F.explode("names")))
    return _trim_blocks_to_range(
        salted_join(name_months, blocks, ["name", "month_start"])
    )


def _name_filtered_totals(
    selections: DataFrame, series: DataFrame, key: str
) -> DataFrame:
    joined_blocks = _name_filtered_blocks(
        selections, _build_monthly_blocks(series, key)
    )
    return joined_blocks.groupBy("selection", "name").agg(F.sum("total").alias("total"))


def _all_names_ranges(selections: DataFrame) -> DataFrame:
    return selections.filter(F.col("names").isNull()).select(
        "selection", "first_day", "last_day"
    )


def _all_names_days(selections: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join selections with no name filter to the in-range rows of ``daily_df``, which has one row per calendar day."""
    selection_months = _explode_months(selections.filter(F.col("names").isNull()))
    days = F.broadcast(daily_df.select("*", month_start()))
    return selection_months.join(days, "month_start").filter(_in_range(F.col("period")))


def _join_results_to_requests(
    filters: DataFrame, results: DataFrame, result_size: int, how: str = "inner"
) -> DataFrame:
    """Join each selection's result, of up to about ``result_size`` rows, to its requests, salting hot selections."""
    request_keys = filters.select("request_id", "selection")
    return salted_join(
        request_keys,
        results,
        ["selection"],
        _RESULT_ROWS_PER_TASK // result_size + 1,
        how,
    ).drop("selection")


def _daily_figures(series: DataFrame) -> DataFrame:
    """Compute each day's ``total`` and ``peak`` across all names. Joining for the peak's name avoids a full sort."""
    finite_df = finite_values(series)
    daily_df = finite_df.groupBy("period").agg(
        F.sum("value").alias("total"), F.max("value").alias("value")
    )
    return (
        finite_df.join(F.broadcast(daily_df), ["period", "value"])
        .groupBy("period")
        .agg(
            F.max("total").alias("total"),
            F.min(peak_candidate()).alias("peak"),
            F.lit(1).alias("days"),
        )
    )


def key_figures_per_request(
    requests: DataFrame, respondent_series: DataFrame
) -> DataFrame:
    """Compute the key figures for each request's dates and respondents. A request matching no rows gets 0 and nulls."""
    filters = _normalize_filters(requests, respondent_series, "respondent")
    selections = _distinct_selections(filters)
    agg_exprs = (F.sum("total").alias("total"), F.min("peak").alias("peak"))
    name_filtered = (
        _name_filtered_blocks(
            selections, _build_monthly_blocks(respondent_series, "respondent")
        )
        .withColumn("peak", F.col("peak").withField("name", F.col("name")))
        .groupBy("selection", "month_start")
        .agg(*agg_exprs, F.bit_count(F.bit_or("day_bits")).alias("days"))
        .drop("month_start")
    )
    all_names = _all_names_days(selections, _daily_figures(respondent_series)).select(
        *name_filtered.columns
    )
    results = (
        name_filtered.unionByName(all_names)
        .groupBy("selection")
        .agg(*agg_exprs, F.sum("days").alias("days"))
    )
    return _join_results_to_requests(filters, results, 1, "left").select(
        "request_id", *key_figure_columns()
    )


def _has_known_time_group() -> Column:
    return F.coalesce(F.col("time_group").isin(*TIME_GROUPS), F.lit(False))


def unknown_time_groups(requests: DataFrame) -> DataFrame:
    """Return ``(request_id, time_group)`` for requests whose time group :func:`trends_per_request` does not support."""
    return requests.filter(~_has_known_time_group()).select("request_id", "time_group")


def trends_per_request(requests: DataFrame, respondent_series: DataFrame) -> DataFrame:
    """Compute each request's demand trend at its requested time granularity."""
    filters = _normalize_filters(
        requests.filter(_has_known_time_group()),
        respondent_series,
        "respondent",
        "time_group",
    )
    selections = _distinct_selections(filters)
    monthly_total = F.array(
        F.struct(F.col("month_start").alias("period"), F.col("total").alias("value"))
    )
    data_points = F.when(
        F.col("time_group").isin("Monthly", "Yearly"), monthly_total
    ).otherwise(F.col("days"))
    name_filtered = _name_filtered_blocks(
        selections, _build_monthly_blocks(respondent_series, "respondent")
    )
    name_filtered = name_filtered.select(
        "selection", "time_group", F.inline(data_points)
    )
    all_names = _all_names_days(selections, daily_totals(respondent_series)).select(
        *name_filtered.columns
    )
    results = (
        name_filtered.unionByName(all_names)
        .groupBy(
            "selection",
            bucket_start_by_row("period", "time_group").alias("bucket_start"),
        )
        .agg(F.sum("value").alias("total"))
    )
    return _join_results_to_requests(filters, results, _LARGE_RESULT_ROWS)


def region_totals_per_request(
    requests: DataFrame, timezone_series: DataFrame
) -> DataFrame:
    """Compute each request's total per selected timezone, ranked so that ``position`` 1 is the smallest."""
    filters = _normalize_filters(requests, timezone_series, "timezone")
    selections = _distinct_selections(filters)
    all_names = name_totals(_all_names_ranges(selections), timezone_series, "timezone")
    totals = _name_filtered_totals(selections, timezone_series, "timezone").unionByName(
        all_names
    )
    results = with_position(totals, ["total", "name"], ["selection"])
    return _join_results_to_requests(
        filters, results, _LARGE_RESULT_ROWS
    ).withColumnRenamed("name", "timezone")


def market_share_per_request(
    requests: DataFrame, respondent_series: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Compute percentage shares for each request's ``top_n`` respondents, with the rest grouped as ``Others``."""
    spark = requests.sparkSession

    def compute_shares(totals: DataFrame) -> DataFrame:
        return checkpointed(market_share_within(totals, ["selection"], top_n))

    with in_background(
        spark, lambda: TopNIndex.of(respondent_series, "respondent", top_n)
    ) as index_future:
        filters = _normalize_filters(requests, respondent_series, "respondent")
        selections = _distinct_selections(filters)
        name_filtered, all_names = run_in_parallel(
            spark,
            lambda: compute_shares(
                _name_filtered_totals(selections, respondent_series, "respondent")
            ),
            lambda: compute_shares(
                index_future.result().totals(_all_names_ranges(selections))
            ),
        )
    return _join_results_to_requests(
        filters, name_filtered.unionByName(all_names), top_n + 1
    )
