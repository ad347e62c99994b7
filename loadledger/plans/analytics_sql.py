"""Reference SQL for the descriptive queries. Approximations and models are omitted as they have no exact result."""

from loadledger.plans import common_sql as sql

ROLLING_DEMAND = f"""
    SELECT *, avg(value) OVER one_week AS mean_7d, avg(value) OVER four_weeks AS mean_28d,
           max(value) OVER four_weeks AS peak_28d, count(*) OVER four_weeks AS days_28d,
           value - max(value) OVER day_before AS day_change
    FROM {sql.FINITE_SERIES}
    WINDOW one_week AS (PARTITION BY respondent ORDER BY period RANGE INTERVAL 6 DAYS PRECEDING),
           four_weeks AS (PARTITION BY respondent ORDER BY period RANGE INTERVAL 27 DAYS PRECEDING),
           day_before AS (PARTITION BY respondent ORDER BY period
                          RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

YEAR_OVER_YEAR = f"""
    WITH months AS (
        SELECT respondent, {sql.start_of("month")} AS month_start, count(*) AS days, avg(value) AS mean_demand
        FROM {sql.FINITE_SERIES} GROUP BY ALL)
    SELECT m.*, p.days AS prior_days, p.mean_demand AS prior_mean,
           m.mean_demand / nullif(p.mean_demand, 0) AS growth_ratio
    FROM months m
    LEFT JOIN months p ON p.respondent = m.respondent AND p.month_start + INTERVAL 1 YEAR = m.month_start"""

MONTHLY_RESPONDENT_KPIS = f"""
    SELECT respondent, {sql.start_of("month")} AS month_start, sum(value) AS total_demand,
           avg(value) AS avg_daily_demand, max(value) AS peak_demand,
           first(period ORDER BY value DESC, period) AS peak_date,
           CASE WHEN max(value) > 0 THEN avg(value) / max(value) END AS load_factor
    FROM {sql.FINITE_SERIES} GROUP BY respondent, month_start"""

COINCIDENT_PEAK = f"""
    WITH known AS (SELECT *, {sql.start_of("month")} AS month_start FROM {sql.FINITE_SERIES}),
    peaks AS (
        SELECT month_start, period AS peak_date, sum(value) AS system_peak FROM known GROUP BY month_start, period
        QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY sum(value) DESC, period) = 1)
    SELECT m.month_start, m.respondent, peak_date, system_peak, value, 100 * value / nullif(system_peak, 0) AS share_pct
    FROM (SELECT DISTINCT month_start, respondent FROM known) m JOIN peaks USING (month_start)
    LEFT JOIN known k ON k.respondent = m.respondent AND k.period = peak_date"""

WEEKLY_DECOMPOSITION = f"""
    WITH trends AS (
        SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(value) OVER w END AS trend FROM {sql.FINITE_SERIES}
        WINDOW w AS (PARTITION BY respondent ORDER BY period
                     RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING))
    SELECT *, median(CASE WHEN trend > 0 THEN value / trend END)
                  OVER (PARTITION BY respondent, dayofweek(period)) AS weekday_factor,
           value / nullif(weekday_factor, 0) AS adjusted
    FROM trends"""
