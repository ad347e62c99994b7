"""Reference SQL defining the expected results of the revision queries."""

from loadledger.plans import common_sql as sql

JOB_REVISION_AUDIT = f"SELECT * FROM {sql.matches()} WHERE value_old <> value_new"

SNAPSHOT_DIFF_COUNTS = f"""
    WITH pairs AS (SELECT * FROM {sql.snapshot_date_pairs()} WHERE previous_date IS NOT NULL),
    sides AS (
        SELECT p.snapshot_date, {sql.KEY}, max(value) FILTER (r.snapshot_date = p.previous_date) AS older,
               max(value) FILTER (r.snapshot_date = p.snapshot_date) AS newer
        FROM pairs p JOIN {sql.READINGS} r ON r.snapshot_date BETWEEN p.previous_date AND p.snapshot_date
        GROUP BY ALL),
    shared AS (
        SELECT * FROM sides WINDOW w AS (PARTITION BY snapshot_date, period)
        QUALIFY count(older) OVER w > 0 AND count(newer) OVER w > 0)
    SELECT snapshot_date, previous_date, count(DISTINCT period) AS shared_days,
           count(*) FILTER (older = newer) AS unchanged, count(*) FILTER (older <> newer) AS revised,
           count(newer) FILTER (older IS NULL) AS appeared, count(older) FILTER (newer IS NULL) AS withdrawn
    FROM pairs LEFT JOIN shared USING (snapshot_date) GROUP BY ALL"""

REVISIONS_BY_RESPONDENT = f"""
    SELECT respondent, type, count(DISTINCT (period, timezone)) AS observations,
           count(DISTINCT (period, timezone)) FILTER (value <> value_old) AS revised_observations,
           count(value_old) AS comparisons, count(*) FILTER (value <> value_old) AS changes,
           coalesce(sum(value - value_old), 0) AS net_change, coalesce(max(abs(value - value_old)), 0) AS largest_change
    FROM {sql.READINGS_WITH_PREVIOUS} GROUP BY respondent, type"""

REVISIONS_BY_AGE = f"""
    SELECT type, age_days, comparisons, changes, changes / comparisons AS change_rate, mean_abs_change,
           sum(changes) OVER (PARTITION BY type ORDER BY age_days)
               / nullif(sum(changes) OVER (PARTITION BY type), 0) AS caught_share
    FROM (
        SELECT type, (snapshot_date - period)::INT AS age_days, count(*) AS comparisons,
               count(*) FILTER (value <> value_old) AS changes,
               avg(abs(value - value_old)) FILTER (value <> value_old) AS mean_abs_change
        FROM {sql.READINGS_WITH_PREVIOUS} WHERE value_old IS NOT NULL GROUP BY ALL)"""

MISSED_REVISIONS = f"""
    SELECT snapshot_date AS revision_date, r.previous_date, {sql.KEY}, value_old, value AS value_new
    FROM {sql.READINGS_WITH_PREVIOUS} r JOIN {sql.snapshot_date_pairs()} n USING (snapshot_date)
    WHERE value <> value_old AND r.previous_date < n.previous_date"""

OBSERVATION_VERSIONS = f"""
    WITH numbered AS (
        SELECT *, (count_if(value IS DISTINCT FROM value_old)
                   OVER (PARTITION BY {sql.KEY} ORDER BY snapshot_date))::INT AS version
        FROM {sql.READINGS_WITH_PREVIOUS})
    SELECT *, lead(valid_from) OVER (PARTITION BY {sql.KEY} ORDER BY version) AS valid_to
    FROM (
        SELECT {sql.KEY}, version, value, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_seen
        FROM numbered GROUP BY ALL)"""

SERIES_AS_OF = f"""
    SELECT as_of, respondent, period, arg_max(value, snapshot_date) AS value, max(snapshot_date) AS snapshot_date
    FROM (SELECT max(snapshot_date) AS as_of FROM raw_snapshots GROUP BY date_trunc('month', snapshot_date)) m
    JOIN {sql.sums_by("respondent")} s ON snapshot_date <= as_of GROUP BY ALL"""

FIRST_VS_LATEST_TOTALS = f"""
    SELECT respondent, {sql.start_of("month")} AS month_start, count(*) AS days,
           count(*) FILTER (abs(newest - oldest) > 0.001) AS revised_days, sum(oldest) AS first_total,
           sum(newest) AS latest_total, sum(newest) / nullif(sum(oldest), 0) AS latest_ratio
    FROM (
        SELECT respondent, period, arg_min(value, snapshot_date) AS oldest, arg_max(value, snapshot_date) AS newest
        FROM {sql.sums_by("respondent")} GROUP BY ALL)
    GROUP BY ALL"""

PUBLICATION_DELAY = f"""
    SELECT respondent, count(*) AS days, count(*) FILTER (delay <= 0) AS same_day,
           count(*) FILTER (delay > 2) AS beyond_window, avg(delay) AS mean_delay, max(delay)::INT AS max_delay
    FROM (SELECT respondent, period, min(snapshot_date - period) AS delay FROM {sql.sums_by("respondent")} GROUP BY ALL)
    GROUP BY ALL"""

PUBLISHED_FORECAST_ACCURACY = f"""
    WITH ends AS (
        SELECT {sql.KEY}, arg_min(value, snapshot_date) AS oldest, arg_max(value, snapshot_date) AS newest
        FROM {sql.READINGS} GROUP BY ALL)
    SELECT f.respondent, count(*) AS pairs, avg(f.oldest - d.newest) AS mean_error,
           avg(abs(f.oldest - d.newest)) AS mean_abs_error,
           100 * sum(abs(f.oldest - d.newest)) / nullif(sum(abs(d.newest)), 0) AS error_pct
    FROM ends f JOIN ends d
      ON f.period = d.period AND f.respondent = d.respondent AND f.timezone IS NOT DISTINCT FROM d.timezone
    WHERE f.type = 'F' AND d.type = 'D' GROUP BY ALL"""
