"""Reference SQL defining the expected results of the individual job steps."""

from loadledger.plans import common_sql as sql

_BACKFILL_RECORDS = sql.explode_records(sql.parsed_responses("backfill_responses"))


def _archived_series_sql(kind: str, report_alias: str) -> str:
    return f"""
        SELECT name AS {kind}, period, value, name AS "{report_alias}", period AS "Date", value AS "Demand_MW"
        FROM {sql.SERIES_LINES} WHERE kind = '{kind}'"""


def _upsert_series_sql(kind: str) -> str:
    return f"""
        SELECT {kind}, period, coalesce(n.value, o.value) AS value, snapshot_date,
               if(snapshot_date IS NULL, 'adopted', 'snapshot') AS source
        FROM {kind}_series o FULL JOIN {sql.latest_by(kind)} n USING ({kind}, period)"""


def _exported_series_sql(kind: str) -> str:
    return f"""
        SELECT '{kind}' AS kind, {kind} AS name, period, value,
               (row_number() OVER (PARTITION BY {kind} ORDER BY period))::INT AS line_number
        FROM {sql.latest_by(kind)}"""


def _trend_sql(unit: str) -> str:
    return f"SELECT {sql.start_of(unit)} AS bucket_start, sum(value) AS total FROM {sql.FINITE_SERIES} GROUP BY ALL"


# Ingestion and type casting

SOURCE_BY_DAY = f"""
    SELECT feed_id, snapshot_date AS request_date, {sql.KEY}, value, note
    FROM {sql.loaded_rows("backfill_responses", "request_date")}"""

SOURCE_RECENT_WINDOW = (
    "SELECT * FROM raw_snapshots WHERE snapshot_date - period BETWEEN 0 AND 2"
)

SOURCE_JSON_ENVELOPE = f"""
    SELECT response_id, period_text AS period, respondent, timezone, type, value, note
    FROM {sql.explode_records(sql.parsed_responses("daily_responses"))}"""

PARSE_DATE = f"SELECT period_text AS text, count(*) AS records, period FROM {_BACKFILL_RECORDS} GROUP BY ALL"

COERCE_NUMERIC = f"""
    SELECT feed_id, count(*) AS records, count(value) AS numbers, sum(value) AS total
    FROM {_BACKFILL_RECORDS} GROUP BY ALL"""

UNION_BATCHES = f"""
    SELECT feed_id, snapshot_date AS request_date, {sql.KEY}, value, note, NULL::DATE AS run_date
    FROM {sql.loaded_rows("backfill_responses", "request_date")}
    UNION ALL
    SELECT feed_id, NULL, {sql.KEY}, value, note, snapshot_date FROM {sql.loaded_rows("daily_responses", "run_date")}"""

SCAN_PREVIOUS_SNAPSHOT = f"""
    SELECT * FROM raw_snapshots WHERE snapshot_date = (SELECT max(previous_date) FROM {sql.snapshot_date_pairs()})"""

HARMONISE_SCHEMA = f"SELECT * FROM {sql.SNAPSHOT_LINES}"

SCAN_ALL_SNAPSHOTS = f"""
    SELECT snapshot_date, {sql.KEY}, value FROM {sql.SNAPSHOT_LINES} WHERE NOT bad_period
    UNION ALL SELECT * EXCLUDE (note) FROM raw_snapshots"""

KEY_FROM_FILENAME = f"""
    SELECT file_path, kind, name FROM series_files LEFT JOIN {sql.SERIES_FILE_NAMES} n USING (file_path)"""

SCAN_TIMEZONE_SERIES = _archived_series_sql("timezone", "Region")

SCAN_RESPONDENT_SERIES = _archived_series_sql("respondent", "Company")

# Building series from snapshots

DROP_MISSING_VALUES = "SELECT * FROM raw_snapshots WHERE isfinite(value)"

FILTER_CONFIRMED_DEMAND = f"SELECT * FROM {sql.CONFIRMED_ROWS}"

DISTINCT_PERIODS = f"SELECT DISTINCT snapshot_date, period FROM {sql.CONFIRMED_ROWS}"

SHIFT_DATE = (
    "SELECT DISTINCT feed_id, run_date, run_date - 2 AS first_day FROM daily_responses"
)

DAILY_BY_TIMEZONE = f"SELECT * EXCLUDE (row_count) FROM {sql.sums_by('timezone')}"

DAILY_BY_RESPONDENT = f"SELECT * EXCLUDE (row_count) FROM {sql.sums_by('respondent')}"

UNION_STORED_AND_NEW = f"""
    SELECT *, false AS is_incoming, NULL::DATE AS snapshot_date FROM respondent_series
    UNION ALL SELECT respondent, period, value, true, snapshot_date FROM {sql.sums_by("respondent")}"""

DEDUPE_KEEP_LATEST = f"""
    SELECT * FROM ({UNION_STORED_AND_NEW})
    QUALIFY row_number() OVER (PARTITION BY respondent, period ORDER BY snapshot_date DESC NULLS LAST) = 1"""

JOIN_SNAPSHOTS = f"SELECT * FROM {sql.matches()}"

DETECT_REVISIONS = f"{JOIN_SNAPSHOTS} WHERE value_old <> value_new"

# Sinks and upserts

SINK_RAW_SNAPSHOT = "SELECT * FROM raw_snapshots"

SINK_REVISION_LOG = f"""
    WITH loaded AS {sql.loaded_rows("daily_responses", "run_date")}
    SELECT * FROM {sql.matches("loaded")} WHERE value_old <> value_new"""

UPSERT_TIMEZONE_SERIES = _upsert_series_sql("timezone")

UPSERT_RESPONDENT_SERIES = _upsert_series_sql("respondent")

SINK_BY_TIMEZONE = _exported_series_sql("timezone")

SINK_BY_RESPONDENT = _exported_series_sql("respondent")

SINK_CLEAN_PARQUET = (
    f"SELECT * EXCLUDE (action) FROM {sql.cleaned_series(sql.latest_by('respondent'))}"
)

SINK_CLEANING_LOG = sql.cleaning_log(sql.latest_by("timezone"), "timezone")

# Cleaning

SORT_BY_PERIOD = """
    SELECT *, (row_number() OVER (PARTITION BY respondent ORDER BY period))::INT AS position FROM respondent_series"""

DATE_SPINE = f"SELECT * FROM {sql.date_spine('respondent_series', 'respondent')}"

REINDEX_DAILY = f"SELECT * FROM ({DATE_SPINE}) d LEFT JOIN respondent_series USING (respondent, period)"

FLAG_MISSING = f"""
    SELECT *, value IS NULL AS is_missing
    FROM ({DATE_SPINE}) d LEFT JOIN {sql.FINITE_SERIES} s USING (respondent, period)"""

ZSCORE = f"SELECT * FROM {sql.with_zscore(sql.latest_by('respondent'), 'respondent')}"

MASK_OUTLIERS = f"""
    SELECT respondent, period, if(is_outlier, NULL, s.value) AS value, is_outlier, s.value AS value_raw
    FROM {sql.with_zscore("respondent_series", "respondent")} s"""

INTERPOLATE_LINEAR = f"""
    SELECT respondent, period, value, is_missing, action FROM {sql.cleaned_series("respondent_series", sound="true")}"""

# Report filters

PROJECT_REPORT_COLUMNS = """
    SELECT *, respondent AS "Company", period AS "Date", value AS "Demand_MW" FROM respondent_series"""

DATE_BOUNDS = (
    "SELECT min(period) AS min_date, max(period) AS max_date FROM respondent_series"
)

DISTINCT_KEYS = f"SELECT DISTINCT kind, name FROM {sql.BOTH_SERIES}"

FILTER_DATE_RANGE = f"""
    SELECT * FROM {sql.BOTH_SERIES} WHERE (SELECT max(period) FROM respondent_series) - period BETWEEN 0 AND 364"""

FILTER_TIMEZONES = f"""
    SELECT * FROM {sql.latest_by("timezone")} WHERE timezone IN (SELECT unnest(timezones) FROM report_requests)"""

FILTER_RESPONDENTS = """
    SELECT * FROM respondent_series WHERE respondent IN (SELECT unnest(respondents) FROM report_requests)"""

SELECT_SERIES = f"""
    SELECT period, value FROM respondent_series JOIN {sql.RANKED_RESPONDENTS} r ON name = respondent
    WHERE position = 1"""

# Report metrics

PERIOD_START = f"""
    SELECT *, {sql.start_of("week")} AS week_start, {sql.start_of("month")} AS month_start,
           {sql.start_of("year")} AS year_start
    FROM respondent_series"""

TREND_DAILY = _trend_sql("day")

TREND_WEEKLY = _trend_sql("week")

TREND_MONTHLY = _trend_sql("month")

TREND_YEARLY = _trend_sql("year")

KPI_TOTAL_DEMAND = f"SELECT total_demand FROM {sql.KEY_FIGURES}"

KPI_AVG_DAILY_DEMAND = f"SELECT avg(total) AS avg_daily_demand FROM ({TREND_DAILY})"

KPI_PEAK_DEMAND = f"SELECT peak_demand FROM {sql.KEY_FIGURES}"

KPI_PEAK_DATE = f"SELECT peak_date, peak_respondent FROM {sql.KEY_FIGURES}"

TOTAL_BY_TIMEZONE = f"SELECT timezone AS name, sum(value) AS total FROM {sql.latest_by('timezone')} GROUP BY ALL"

RANK_TIMEZONES = f"""
    SELECT timezone, sum(value) AS total, (row_number() OVER (ORDER BY sum(value), timezone))::INT AS position
    FROM ({SCAN_TIMEZONE_SERIES}) WHERE value IS NOT NULL GROUP BY timezone"""

TOTAL_BY_RESPONDENT = f"SELECT * FROM {sql.RESPONDENT_TOTALS}"

TOP_RESPONDENTS = f"SELECT * FROM {sql.RANKED_RESPONDENTS} WHERE position <= 8"

SPLIT_TOP_AND_REST = f"""
    SELECT s.*, least(position, 9) AS position
    FROM {sql.FINITE_SERIES} s JOIN {sql.RANKED_RESPONDENTS} r ON name = respondent"""

REST_AFTER_TOP = f"SELECT coalesce(sum(total), 0) AS total FROM {sql.RANKED_RESPONDENTS} WHERE position > 8"

TOTALS_WITH_OTHERS = (
    f"SELECT position, name, total FROM {sql.shares(sql.RESPONDENT_TOTALS)}"
)

CONTRIBUTION_WITH_OTHERS = f"SELECT * FROM {sql.CONTRIBUTION}"

FORMAT_DATE = """
    SELECT respondent, min(period)::VARCHAR AS min_date, max(period)::VARCHAR AS max_date
    FROM respondent_series GROUP BY ALL"""

FORMAT_DEMAND = f"SELECT *, {sql.format_integer('total')} || ' MW' AS label FROM {sql.RESPONDENT_TOTALS}"

FORMAT_PERCENT = f"""
    SELECT name, 100 * total / nullif(sum(total) OVER (), 0) AS share_pct, printf('%.1f%%', share_pct) AS label
    FROM {sql.RESPONDENT_TOTALS}"""
