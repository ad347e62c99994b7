"""Reference SQL for the cleaning and data quality queries."""

from loadledger.plans import common_sql as sql

JOB_CLEAN_SERIES = (
    f"SELECT * EXCLUDE (action) FROM {sql.cleaned_series('respondent_series')}"
)

JOB_CLEAN_SNAPSHOTS = f"SELECT * EXCLUDE (action) FROM {sql.cleaned_series(sql.latest_by('respondent', sql.SNAPSHOT_LINES))}"

CLEANING_LOG = sql.cleaning_log("respondent_series")

SERIES_ZSCORES = f"SELECT * FROM {sql.with_zscore(sql.BOTH_SERIES, 'kind, name')}"

CLEANED_MONTHLY_TREND = f"""
    SELECT {sql.start_of("month")} AS month_start, coalesce(sum(value_raw), 0) AS raw_total,
           coalesce(sum(value), 0) AS clean_total, count(*) FILTER (is_missing) AS missing_days,
           count(*) FILTER (is_outlier) AS outlier_days
    FROM {sql.cleaned_series("respondent_series")} GROUP BY ALL"""

SERIES_GAPS = f"""
    SELECT respondent, period + 1 AS gap_start, lead(period) OVER w - 1 AS gap_end,
           (lead(period) OVER w - period - 1)::INT AS days, value AS value_before, lead(value) OVER w AS value_after
    FROM {sql.FINITE_SERIES} WINDOW w AS (PARTITION BY respondent ORDER BY period) QUALIFY days > 0"""

SERIES_COMPLETENESS = f"""
    SELECT kind, name, min(period) AS first_period, max(period) AS last_period,
           count(*) FILTER (isfinite(value)) AS present_days,
           last_period - first_period + 1 - present_days AS missing_days,
           count(*) FILTER (isfinite(value) AND value <= 0) AS non_positive_days,
           (max(newest) - max(period) FILTER (isfinite(value)))::INT AS days_behind
    FROM (SELECT *, max(period) OVER (PARTITION BY kind) AS newest FROM {sql.BOTH_SERIES}) GROUP BY kind, name"""

STUCK_VALUE_RUNS = f"""
    SELECT respondent, min(period) AS run_start, max(period) AS run_end, count(*)::INT AS days, value
    FROM (
        SELECT *, period - (row_number() OVER (PARTITION BY respondent, value ORDER BY period))::INT AS island
        FROM {sql.FINITE_SERIES})
    GROUP BY respondent, value, island HAVING count(*) >= 3"""

SNAPSHOT_WINDOW_COVERAGE = f"""
    WITH runs AS (
        SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS run_date
        FROM raw_snapshots),
    cells AS (
        SELECT run_date, run_date - unnest([0, 1, 2]) AS period, NULL AS type, NULL AS value FROM runs
        UNION ALL SELECT snapshot_date, period, type, value FROM {sql.VALID_ROWS})
    SELECT run_date, period, run_date - period BETWEEN 0 AND 2 AS in_window, count(value) AS row_count,
           count(*) FILTER (type = 'D') AS confirmed_rows
    FROM cells GROUP BY ALL"""

DUPLICATE_KEY_AUDIT = f"""
    SELECT snapshot_date, {sql.KEY}, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
           min(value) AS min_value, max(value) AS max_value, sum(value) AS summed_value
    FROM raw_snapshots WHERE isfinite(value) GROUP BY ALL HAVING count(*) > 1"""

SERIES_RECONCILIATION = f"""
    SELECT period, coalesce(sum(value) FILTER (kind = 'timezone'), 0) AS timezone_total,
           coalesce(sum(value) FILTER (kind = 'respondent'), 0) AS respondent_total,
           count(*) FILTER (kind = 'timezone') AS timezones, count(*) FILTER (kind = 'respondent') AS respondents,
           timezone_total / nullif(respondent_total, 0) AS ratio
    FROM {sql.latest_by_kind()} GROUP BY period"""

TIMEZONE_DOUBLE_COUNT = f"""
    WITH newest AS (
        SELECT * FROM {sql.CONFIRMED_ROWS} WHERE respondent IS NOT NULL
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY respondent, period)),
    per_zone AS (SELECT respondent, period, timezone, sum(value) AS value FROM newest GROUP BY ALL),
    per_day AS (
        SELECT respondent, period, count(*) AS zones, sum(value) AS summed, max(value) AS largest
        FROM per_zone GROUP BY ALL)
    SELECT respondent, count(*) AS days, count(*) FILTER (zones > 1) AS multi_zone_days, max(zones) AS max_timezones,
           sum(summed) AS summed_total, sum(largest) AS single_zone_total
    FROM per_day GROUP BY respondent HAVING max(zones) > 1"""

ROBUST_OUTLIERS = f"""
    WITH centred AS (SELECT *, median(value) OVER (PARTITION BY respondent) AS center FROM {sql.FINITE_SERIES}),
    scaled AS (SELECT *, 1.4826 * median(abs(value - center)) OVER (PARTITION BY respondent) AS spread FROM centred)
    SELECT *, (value - center) / spread AS score FROM scaled WHERE spread > 0 AND abs(score) > 4"""

REPEATED_OUTLIER_CLIPPING = f"""
    WITH RECURSIVE passes AS (
        SELECT respondent, period, value, 0 AS clip_round, 0::DOUBLE AS zscore, true AS found FROM {sql.FINITE_SERIES}
        UNION ALL
        SELECT *, bool_or(abs(zscore) > 4) OVER (PARTITION BY respondent)
        FROM (
            SELECT respondent, period, value, clip_round + 1,
                   (value - avg(value) OVER w) / nullif(stddev_samp(value) OVER w, 0) AS zscore
            FROM passes p WHERE found AND abs(p.zscore) <= 4 WINDOW w AS (PARTITION BY respondent)))
    SELECT * EXCLUDE (found) FROM passes WHERE abs(zscore) > 4"""
