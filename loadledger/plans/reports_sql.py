"""Reference SQL defining the expected results of the report queries."""

from loadledger.plans import common_sql as sql

_UNITS = {"Daily": "day", "Weekly": "week", "Monthly": "month", "Yearly": "year"}
_BUCKET_CASES = " ".join(
    f"WHEN '{granularity}' THEN {sql.start_of(unit)}"
    for granularity, unit in _UNITS.items()
)


def _filtered_series_sql(key_col: str) -> str:
    return f"""(
        SELECT request_id, time_group, {key_col} AS name, period, value FROM report_requests, {key_col}_series
        WHERE isfinite(value) AND ({key_col}s IS NULL OR list_contains({key_col}s, {key_col}))
          AND (start_date IS NULL OR end_date IS NULL OR period BETWEEN start_date AND end_date))"""


def _filtered_totals_sql(key_col: str) -> str:
    return f"(SELECT request_id, name, sum(value) AS total FROM {_filtered_series_sql(key_col)} GROUP BY ALL)"


JOB_DEMAND_REPORT = f"""
    WITH figures AS {sql.KEY_FIGURES}
    SELECT 'total' AS section, NULL::DATE AS period, NULL::INT AS position, NULL::VARCHAR AS name, total_demand AS value
    FROM figures
    UNION ALL SELECT 'average', NULL, NULL, NULL, avg_daily_demand FROM figures
    UNION ALL SELECT 'peak', peak_date, NULL, peak_respondent, peak_demand FROM figures
    UNION ALL SELECT 'trend', period, NULL, NULL, sum(value) FROM {sql.FINITE_SERIES} GROUP BY period
    UNION ALL SELECT 'region', NULL, (row_number() OVER (ORDER BY sum(value), timezone))::INT, timezone, sum(value)
        FROM timezone_series
        WHERE isfinite(value) AND period >= (SELECT min(period) FROM respondent_series)
          AND period <= (SELECT max(period) FROM respondent_series)
        GROUP BY timezone
    UNION ALL SELECT 'contribution', * FROM {sql.CONTRIBUTION}
    UNION ALL SELECT 'share', NULL, position, name, share_pct FROM {sql.shares(sql.RESPONDENT_TOTALS)}"""

REPORT_KPIS = f"""
    SELECT *, {sql.format_integer("total_demand")} || ' MW' AS total_label,
           {sql.format_integer("avg_daily_demand")} || ' MW' AS avg_label,
           {sql.format_integer("peak_demand")} || ' MW' AS peak_label, peak_date::VARCHAR AS date_label
    FROM {sql.KEY_FIGURES}"""

DEMAND_TREND = " UNION ALL ".join(
    f"""SELECT '{granularity}' AS time_group, {sql.start_of(unit)} AS bucket_start, sum(value) AS total
        FROM {sql.FINITE_SERIES} GROUP BY ALL"""
    for granularity, unit in _UNITS.items()
)

WEEKLY_CONFIRMED_DEMAND = f"""
    SELECT {sql.start_of("week")} AS week_start, sum(value) AS total, count(DISTINCT period) AS days,
           count(DISTINCT respondent) AS respondents
    FROM {sql.latest_by("respondent")} GROUP BY ALL"""

REGION_RANKING = f"""
    SELECT *, (row_number() OVER (ORDER BY total, timezone))::INT AS position,
           {sql.format_integer("total")} AS label
    FROM (SELECT timezone, sum(value) AS total FROM {sql.latest_by("timezone")} GROUP BY ALL)"""

MARKET_SHARE = f"SELECT *, printf('%.1f%%', share_pct) AS share_label FROM {sql.shares(sql.RESPONDENT_TOTALS)}"

CONTRIBUTION_MATRIX = f"""
    SELECT period, {", ".join(f"sum(value) FILTER (position = {n}) AS top_{n}" for n in range(1, 9))},
           coalesce(sum(value) FILTER (position > 8), 0) AS "others"
    FROM {sql.FINITE_SERIES} s JOIN {sql.RANKED_RESPONDENTS} r ON name = respondent GROUP BY period"""

STACKED_CONTRIBUTION = f"""
    SELECT *, sum(value) OVER w - value AS band_bottom, sum(value) OVER w AS band_top
    FROM {sql.CONTRIBUTION} WINDOW w AS (PARTITION BY period ORDER BY position)"""

PIVOT_RESPONDENTS = f"""
    WITH known AS {sql.FINITE_SERIES},
    grid AS (SELECT * FROM (SELECT DISTINCT respondent FROM known), (SELECT DISTINCT period FROM known))
    SELECT respondent, list(value ORDER BY period) AS cells, sum(value) AS total
    FROM grid LEFT JOIN known USING (respondent, period) GROUP BY respondent"""

REPORT_FILTER_OPTIONS = f"""
    SELECT kind, name, (row_number() OVER (PARTITION BY kind ORDER BY name))::INT AS position, min_date, max_date
    FROM {sql.BOTH_SERIES}, (SELECT min(period) AS min_date, max(period) AS max_date FROM respondent_series)
    WHERE period BETWEEN min_date AND max_date GROUP BY kind, name, min_date, max_date"""

MONTHLY_MARKET_SHARE = f"""
    WITH monthly AS (
        SELECT {sql.start_of("month")} AS month_start, respondent AS name, sum(value) AS total
        FROM {sql.FINITE_SERIES} GROUP BY ALL),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY total DESC, name) AS place FROM monthly)
    SELECT s.*, CASE WHEN s.position <= 8 THEN r.place::INT END AS previous_position
    FROM {sql.shares("monthly", "month_start")} s
    LEFT JOIN ranked r ON r.name = s.name AND r.month_start + INTERVAL 1 MONTH = s.month_start"""

TIMEZONE_TOP_RESPONDENTS = f"""
    WITH totals AS (
        SELECT timezone, respondent AS name, sum(value) AS total
        FROM {sql.latest_by("timezone, respondent")} GROUP BY ALL)
    SELECT * FROM {sql.shares("totals", "timezone")}"""

FILTERED_KPIS = f"""
    SELECT request_id, coalesce(sum(value), 0) AS total_demand,
           sum(value) / count(DISTINCT period) AS avg_daily_demand, max(value) AS peak_demand,
           first(period ORDER BY value DESC, period) AS peak_date,
           first(name ORDER BY value DESC, period, name) AS peak_respondent
    FROM report_requests LEFT JOIN {_filtered_series_sql("respondent")} s USING (request_id) GROUP BY request_id"""

FILTERED_TRENDS = f"""
    SELECT request_id, CASE time_group {_BUCKET_CASES} END AS bucket_start, sum(value) AS total
    FROM {_filtered_series_sql("respondent")} WHERE bucket_start IS NOT NULL GROUP BY ALL"""

FILTERED_REGION_TOTALS = f"""
    SELECT request_id, name AS timezone, total,
           (row_number() OVER (PARTITION BY request_id ORDER BY total, name))::INT AS position
    FROM {_filtered_totals_sql("timezone")}"""

FILTERED_MARKET_SHARE = (
    f"SELECT * FROM {sql.shares(_filtered_totals_sql('respondent'), 'request_id')}"
)
