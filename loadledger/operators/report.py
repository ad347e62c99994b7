"""Aggregations for the demand report. Only finite values are included.

Every DataFrame broadcast here has at most ``top_n`` rows per calendar month, or one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import array_literal, sum_or_zero
from loadledger.functions.dates import (
    TIME_GROUPS,
    bucket_start,
    day_literal,
    month_start,
)
from loadledger.functions.labels import day_label, demand_label
from loadledger.operators.ranking import (
    top_n_totals,
    top_n_with_others,
    with_position,
    with_shares,
)
from loadledger.operators.rows import distinct_days
from loadledger.operators.series import date_bounds, finite_values, union_kinds
from loadledger.runtime import checkpointed
from loadledger.schemas import OTHERS, TOP_N

# Display names for the report columns.
REPORT_NAMES = {
    "timezone": "Region",
    "respondent": "Company",
    "period": "Date",
    "value": "Demand_MW",
}


def with_report_names(series: DataFrame) -> DataFrame:
    """Add ``Region`` or ``Company``, ``Date`` and ``Demand_MW`` as copies of their source columns."""
    return series.withColumns(
        {
            title: F.col(name)
            for name, title in REPORT_NAMES.items()
            if name in series.columns
        }
    )


def peak_candidate(key: str = "respondent") -> Column:
    """Build a struct whose minimum is the peak value, breaking ties by earliest day and then ascending name."""
    return F.struct(
        (-F.col("value")).alias("negated"), "period", F.col(key).alias("name")
    )


def key_figure_columns() -> list[Column]:
    """Build the KPI columns from ``total``, ``days`` and ``peak`` (the minimum :func:`peak_candidate`)."""
    return [
        F.coalesce("total", F.lit(0.0)).alias("total_demand"),
        F.try_divide("total", "days").alias("avg_daily_demand"),
        (-F.col("peak.negated")).alias("peak_demand"),
        F.col("peak.period").alias("peak_date"),
        F.col("peak.name").alias("peak_respondent"),
    ]


def key_figures(series: DataFrame, *group_cols: str) -> DataFrame:
    """Compute total demand, the mean daily total, and the peak respondent-day with its date and name."""
    return (
        finite_values(series)
        .groupBy(*group_cols)
        .agg(
            F.sum("value").alias("total"),
            F.size(F.collect_set("period")).alias("days"),
            F.min(peak_candidate()).alias("peak"),
        )
        .select(*group_cols, *key_figure_columns())
    )


def with_key_figure_labels(kpis: DataFrame) -> DataFrame:
    """Add a display label for each KPI."""
    return kpis.withColumns(
        {
            "total_label": demand_label("total_demand"),
            "avg_label": demand_label("avg_daily_demand"),
            "peak_label": demand_label("peak_demand"),
            "date_label": day_label("peak_date"),
        }
    )


def daily_totals(series: DataFrame) -> DataFrame:
    """All names added up, as ``(period, value)``."""
    return finite_values(series).groupBy("period").agg(F.sum("value").alias("value"))


def trend(series: DataFrame, time_group: str) -> DataFrame:
    """Sum demand per day, week, month or year. Partial buckets are kept and empty ones are omitted."""
    bucket = bucket_start("period", time_group).alias("bucket_start")
    return finite_values(series).groupBy(bucket).agg(F.sum("value").alias("total"))


def trend_at_all_levels(series: DataFrame) -> DataFrame:
    """Compute :func:`trend` for every ``time_group``, rolled up from a single pass of daily totals."""
    return (
        daily_totals(series)
        .withColumns({level: bucket_start("period", level) for level in TIME_GROUPS})
        .unpivot("value", list(TIME_GROUPS), "time_group", "bucket_start")
        .groupBy("time_group", "bucket_start")
        .agg(F.sum("value").alias("total"))
    )


def totals(series: DataFrame, key: str, *within: str | Column) -> DataFrame:
    """Compute the ``total`` of each ``name`` in column ``key``, per ``within`` group."""
    return (
        finite_values(series)
        .groupBy(*within, F.col(key).alias("name"))
        .agg(F.sum("value").alias("total"))
    )


def region_totals(timezone_series: DataFrame) -> DataFrame:
    """Rank timezones by total, with ``position`` 1 for the smallest."""
    ranked = with_position(totals(timezone_series, "timezone"), ["total", "name"])
    return ranked.withColumnRenamed("name", "timezone")


def top_respondents(series: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the ``top_n`` respondents across all periods, as ``(position, name, total)``."""
    return top_n_totals(totals(series, "respondent"), top_n)


def split_top_and_rest(series: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Add the respondent's ``position`` to each row, using ``top_n + 1`` for respondents outside the top N."""
    positions = F.broadcast(
        top_respondents(series, top_n).select(
            F.col("name").alias("respondent"), "position"
        )
    )
    return (
        finite_values(series)
        .join(positions, "respondent", "left")
        .fillna({"position": top_n + 1})
    )


def top_and_rest_totals(series: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the totals of the ``top_n`` respondents, plus a remainder row with a null name."""
    # With the null filter on both sides of the join, Spark computes the totals only once.
    name_totals = totals(series.filter(F.col("respondent").isNotNull()), "respondent")
    return (
        name_totals.join(
            F.broadcast(top_n_totals(name_totals, top_n).drop("total")), "name", "left"
        )
        .groupBy(
            "position",
            F.when(F.col("position").isNotNull(), F.col("name")).alias("name"),
        )
        .agg(F.sum("total").alias("total"))
        .fillna({"position": top_n + 1})
    )


def market_share(series: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute percentage shares for the ``top_n`` respondents, plus ``Others`` if the remainder is positive."""
    return with_shares(top_and_rest_totals(series, top_n))


def market_share_within(
    name_totals: DataFrame, within: Sequence[str], top_n: int = TOP_N
) -> DataFrame:
    """Compute :func:`market_share` for each ``within`` group from its per-name :func:`totals`."""
    return with_shares(top_n_with_others(name_totals, within, top_n), within)


def monthly_market_share(series: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute monthly market shares, with each top-N respondent's overall rank in the previous month.

    That rank is computed by counting the respondents ranked at or above it, which avoids a sort.
    """
    monthly_totals = checkpointed(totals(series, "respondent", month_start()))
    shares = checkpointed(market_share_within(monthly_totals, ["month_start"], top_n))
    previous_month = monthly_totals.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.struct((-F.col("total")).alias("negated"), "name").alias("standing"),
    )
    top_ranked = shares.filter(F.col("position") <= top_n).select(
        "month_start", "position", "name"
    )
    rank_thresholds = (
        previous_month.withColumn("name", F.col("standing.name"))
        .join(F.broadcast(top_ranked), ["month_start", "name"])
        .select("month_start", "position", F.col("standing").alias("mark"))
    )
    previous_ranks = (
        previous_month.join(F.broadcast(rank_thresholds), "month_start")
        .groupBy("month_start", "position")
        .agg(
            F.count_if(F.col("standing") <= F.col("mark"))
            .cast("int")
            .alias("previous_position")
        )
    )
    return shares.join(F.broadcast(previous_ranks), ["month_start", "position"], "left")


def contribution_matrix(
    series: DataFrame, names: Sequence[str], top_n: int = TOP_N
) -> DataFrame:
    """Pivot the daily values of ``names`` into ``top_1`` to ``top_<top_n>``, and sum the rest into ``others``.

    Each ``top_`` column stores its respondent in the field metadata, under ``respondent``.
    """
    respondent = F.col("respondent")
    value = F.col("value")
    padded_names = [*names, *[None] * (top_n - len(names))]
    top_cols = [
        F.sum(F.when(respondent == name, value)).alias(
            f"top_{position}", metadata={"respondent": name}
        )
        for position, name in enumerate(padded_names, start=1)
    ]
    others_col = sum_or_zero(F.when(~respondent.isin(list(names)), value)).alias(
        "others"
    )
    return finite_values(series).groupBy("period").agg(*top_cols, others_col)


def top_names(series: DataFrame, top_n: int = TOP_N) -> list[str]:
    """Return the names of the ``top_n`` respondents in descending order of total."""
    top_totals = (
        totals(series, "respondent").orderBy(F.desc("total"), "name").limit(top_n)
    )
    return [row["name"] for row in top_totals.collect()]


def contribution(
    series: DataFrame, names: Sequence[str], top_n: int = TOP_N
) -> DataFrame:
    """Unpivot :func:`contribution_matrix` to ``(period, position, name, value)``, filling missing values with 0."""
    layers = [
        (position, name, f"top_{position}")
        for position, name in enumerate(names, start=1)
    ]
    layers.append((top_n + 1, OTHERS, "others"))
    cells = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("name"),
            F.col(column).alias("value"),
        )
        for position, name, column in layers
    ]
    return (
        contribution_matrix(series, names, top_n)
        .select("period", F.inline(F.array(*cells)))
        .fillna({"value": 0.0})
    )


def stacked_bands(layers: DataFrame) -> DataFrame:
    """Add the lower and upper bounds of each :func:`contribution` row for a stacked area chart."""
    preceding_window = (
        Window.partitionBy("period")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bottom = F.coalesce(F.sum("value").over(preceding_window), F.lit(0.0))
    return layers.withColumn("band_bottom", bottom).withColumn(
        "band_top", F.col("band_bottom") + F.col("value")
    )


class Pivot(NamedTuple):
    """A date-by-name matrix and the dates that its array elements correspond to."""

    matrix: DataFrame
    axis: list[date]


def pivot_series(series: DataFrame, key: str = "respondent") -> Pivot:
    """Pivot to one row per name, with one ``cells`` element for each day on which any name has a value.

    Missing values are null. Names become rows rather than columns because their cardinality is unbounded,
    unlike the calendar's. The axis is also stored in the metadata of ``cells``, so it is preserved in Parquet.
    """
    axis = distinct_days(finite_values(series), "period")
    day_index = series.sparkSession.range(0, 1, numPartitions=1).select(
        F.posexplode(array_literal(axis, "date")).alias("cell", "period")
    )
    entries = F.col("known")

    def repeat_null(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), count)

    def prepend_nulls(entry: Column, index: Column) -> Column:
        previous_cell = F.coalesce(F.get(entries, index - 1)["cell"], F.lit(-1))
        return F.concat(
            repeat_null(entry["cell"] - previous_cell - 1), F.array(entry["value"])
        )

    cells = F.concat(
        F.flatten(F.transform(entries, prepend_nulls)),
        repeat_null(len(axis) - 1 - F.col("last_cell")),
    )
    matrix = (
        finite_values(series)
        .join(F.broadcast(day_index), "period")
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("cell", "value"))).alias("known"),
            F.max("cell").alias("last_cell"),
            F.sum("value").alias("total"),
        )
        .select(
            key,
            cells.alias("cells", metadata={"axis": [str(day) for day in axis]}),
            "total",
        )
    )
    return Pivot(matrix, axis)


def filter_options(
    timezone_series: DataFrame, respondent_series: DataFrame
) -> DataFrame:
    """Return the date bounds of the respondent series, and each kind's names within them in code point order."""
    min_date, max_date = map(day_literal, date_bounds(respondent_series).first())
    all_series = union_kinds(
        {"timezone": timezone_series, "respondent": respondent_series}
    )
    names = (
        all_series.filter(F.col("period").between(min_date, max_date))
        .select("kind", "name")
        .distinct()
    )
    return with_position(names, ["name"], within=["kind"]).withColumns(
        {"min_date": min_date, "max_date": max_date}
    )
