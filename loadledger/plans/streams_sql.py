"""SQL equivalents of the streaming output tables after all input has been processed."""

from loadledger.plans import common_sql as sql

STREAM_INGEST = f"SELECT * FROM {sql.latest_by_kind()}"

STREAM_REVISIONS = f"SELECT * EXCLUDE (note_old, note_new) FROM {sql.matches()} WHERE value_old <> value_new"

STREAM_LATEST_OBSERVATIONS = f"""
    SELECT {sql.KEY}, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
           arg_min(value, snapshot_date) AS value_first, arg_max(value, snapshot_date) AS value_latest
    FROM {sql.READINGS} GROUP BY ALL"""

STREAM_MONTHLY_KPIS = f"""
    SELECT {sql.start_of("month")} AS month_start, sum(value) AS total_demand,
           sum(value) / count(DISTINCT period) AS avg_daily_demand, max(value) AS peak_demand,
           first(period ORDER BY value DESC, period) AS peak_date,
           first(respondent ORDER BY value DESC, period, respondent) AS peak_respondent
    FROM {sql.latest_by("respondent")} GROUP BY month_start"""

STREAM_OUTLIER_ALERTS = f"""
    WITH norms AS (
        SELECT respondent, avg(value) AS mean, stddev_samp(value) AS deviation FROM {sql.FINITE_SERIES}
        GROUP BY ALL HAVING count(DISTINCT value) > 1),
    scores AS (
        SELECT *, (value - mean) / deviation AS zscore,
               first(abs(zscore) > 4) OVER (PARTITION BY respondent, period ORDER BY snapshot_date DESC) AS still_open
        FROM {sql.sums_by("respondent")} s JOIN norms USING (respondent))
    SELECT respondent, period, snapshot_date AS raised_on, value, zscore, still_open FROM scores WHERE abs(zscore) > 4
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY respondent, period)"""

STREAM_LAND_RESPONSES = f"""
    SELECT feed_id, run_date, response_id, count(value) AS stored_records,
           coalesce(sum(value) FILTER (type = 'D'), 0) AS confirmed_total
    FROM {sql.explode_records(sql.latest_good_responses("daily_responses", "run_date"))} GROUP BY ALL"""

STREAM_FETCH_HEALTH = f"""
    SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INT AS fetch_hour, count(*) AS responses,
           count(*) FILTER (r.records IS NULL) AS failed, count(*) FILTER (len(r.records) = 0) AS "empty",
           count(*) FILTER (len(r.records) >= row_cap) AS capped, coalesce(sum(len(r.records)), 0)::BIGINT AS records
    FROM {sql.parsed_responses("(SELECT DISTINCT * FROM daily_responses)")} r GROUP BY ALL"""
