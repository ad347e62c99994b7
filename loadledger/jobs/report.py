"""Report jobs: build a single report from a set of filters, or process a table of report requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.dates import check_time_group
from loadledger.functions.labels import number_label, percent_label
from loadledger.operators import report, requests
from loadledger.operators.ranking import with_shares
from loadledger.operators.rows import stack
from loadledger.operators.series import date_bounds, filter_names, within_dates
from loadledger.runtime import checkpointed, run_in_parallel
from loadledger.schemas import TOP_N
from loadledger.sources.outputs import save

Names = Sequence[str] | DataFrame | None


class DemandReport(NamedTuple):
    """The sections of a report, each containing the values and labels for its chart."""

    key_figures: DataFrame
    trend: DataFrame
    regions: DataFrame
    contribution: DataFrame
    shares: DataFrame

    def as_rows(self) -> DataFrame:
        """Union all sections into one DataFrame of ``(section, period, position, name, value)``."""
        peak_exprs = (
            "peak_date AS period",
            "peak_respondent AS name",
            "peak_demand AS value",
        )
        sections = {
            "total": self.key_figures.selectExpr("total_demand AS value"),
            "average": self.key_figures.selectExpr("avg_daily_demand AS value"),
            "peak": self.key_figures.selectExpr(*peak_exprs),
            "trend": self.trend.selectExpr("bucket_start AS period", "total AS value"),
            "region": self.regions.selectExpr(
                "position", "timezone AS name", "total AS value"
            ),
            "contribution": self.contribution.select(
                "period", "position", "name", "value"
            ),
            "share": self.shares.selectExpr("position", "name", "share_pct AS value"),
        }
        combined_df = stack(
            *(
                df.withColumn("section", F.lit(section))
                for section, df in sections.items()
            )
        )
        return combined_df.select("section", "period", "position", "name", "value")

    def save(self, output_path: str) -> DemandReport:
        """Write each section to a Parquet folder named after it, and return the report read back from storage."""
        write_tasks = (
            partial(save, df, output_path, section)
            for section, df in self._asdict().items()
        )
        return DemandReport(*run_in_parallel(self.trend.sparkSession, *write_tasks))


def run_demand_report(
    timezone_series: DataFrame,
    respondent_series: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    timezones: Names = None,
    respondents: Names = None,
    time_group: str = "Daily",
    top_n: int = TOP_N,
) -> DemandReport:
    """Build the report for one set of filters.

    Unless both ``start_date`` and ``end_date`` are given, the date range of the respondent series is used.
    ``timezones`` filters only the region totals, and ``respondents`` filters all other sections. For both,
    ``None`` selects everything and an empty list selects nothing.
    """
    check_time_group(time_group)
    respondent_df = filter_names(
        within_dates(respondent_series, start_date, end_date), "respondent", respondents
    )

    def build_region_totals() -> DataFrame:
        min_date, max_date = (
            (start_date, end_date)
            if start_date and end_date
            else date_bounds(respondent_series).first()
        )
        timezone_df = filter_names(
            within_dates(timezone_series, min_date, max_date),
            "timezone",
            timezones if min_date else [],
        )
        return report.region_totals(timezone_df).withColumn(
            "label", number_label("total")
        )

    # Contributions have only a few rows per day, and the trend and shares are rolled up from them.
    key_figures, contributions, region_totals = run_in_parallel(
        respondent_df.sparkSession,
        lambda: checkpointed(report.key_figures(respondent_df)),
        lambda: checkpointed(
            report.contribution(
                respondent_df, report.top_names(respondent_df, top_n), top_n
            )
        ),
        build_region_totals,
    )
    top_n_name = F.when(F.col("position") <= top_n, F.col("name")).alias("name")
    shares = with_shares(
        contributions.groupBy("position", top_n_name).agg(F.sum("value").alias("total"))
    )
    return DemandReport(
        key_figures=report.with_key_figure_labels(key_figures),
        trend=report.trend(contributions, time_group),
        regions=region_totals,
        contribution=report.stacked_bands(contributions),
        shares=shares.withColumn("share_label", percent_label("share_pct")),
    )


def run_trend_requests(
    report_requests: DataFrame, respondent_series: DataFrame, output_path: str
) -> DataFrame:
    """Each request's trend. Requests with an unknown level are reported in ``unknown_time_groups``."""
    _, trends = run_in_parallel(
        report_requests.sparkSession,
        lambda: save(
            requests.unknown_time_groups(report_requests),
            output_path,
            "unknown_time_groups",
            "json",
        ),
        lambda: requests.trends_per_request(report_requests, respondent_series),
    )
    return trends


def run_report_requests(
    report_requests: DataFrame,
    timezone_series: DataFrame,
    respondent_series: DataFrame,
    output_path: str,
) -> dict[str, DataFrame]:
    """Write the key figures, trend, region totals and shares of every request, and read them back."""
    sections = {
        "key_figures": requests.key_figures_per_request(
            report_requests, respondent_series
        ),
        "trend": run_trend_requests(report_requests, respondent_series, output_path),
        "regions": requests.region_totals_per_request(report_requests, timezone_series),
        "shares": requests.market_share_per_request(report_requests, respondent_series),
    }
    return {section: save(df, output_path, section) for section, df in sections.items()}
