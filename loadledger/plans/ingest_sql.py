"""Reference SQL for the ingestion queries."""

from loadledger.plans import common_sql as sql

_DAILY_ROWS = sql.loaded_rows("daily_responses", "run_date")
_BACKFILL_ROWS = sql.loaded_rows("backfill_responses", "request_date")


def _upsert_sql(incoming: str) -> str:
    return f"""(
        SELECT kind, name, period, coalesce(n.value, o.value) AS value, o.value AS value_before, n.snapshot_date,
               CASE WHEN o.period IS NULL THEN 'inserted' WHEN n.period IS NULL THEN 'kept'
                    WHEN o.value = n.value THEN 'unchanged' ELSE 'updated' END AS action
        FROM {sql.BOTH_SERIES} o FULL JOIN {sql.latest_by_kind(incoming)} n USING (kind, name, period))"""


JOB_DAILY_INGEST = f"""
    WITH loaded AS {_DAILY_ROWS}
    SELECT kind, name, period, value, snapshot_date AS run_date FROM {_upsert_sql("loaded")}"""

JOB_BACKFILL = f"""
    WITH loaded AS (
        SELECT * REPLACE (DATE '0001-01-01' AS snapshot_date)
        FROM {_BACKFILL_ROWS} h WHERE year(h.snapshot_date) = 2024)
    SELECT kind, name, period, value, snapshot_date IS NOT NULL AS backfilled FROM {_upsert_sql("loaded")}"""

JOB_BOOTSTRAP_THEN_DAILY = f"""
    WITH loaded AS (
        SELECT * REPLACE (DATE '0001-01-01' AS snapshot_date) FROM {_BACKFILL_ROWS}
        UNION ALL SELECT * FROM {_DAILY_ROWS})
    SELECT kind, name, {sql.start_of("week")} AS week_start, count(*) AS days, sum(value) AS total
    FROM {sql.latest_by_kind("loaded")} GROUP BY ALL"""

BUILD_RAW_SNAPSHOTS = f"SELECT * FROM {_DAILY_ROWS}"

REJECTED_RECORDS = f"""
    SELECT response_id, record_number, feed_id, run_date,
           CASE WHEN period_text IS NOT NULL AND period IS NULL THEN 'bad_period'
                WHEN value_text IS NULL OR trim(value_text, ' ') = '' THEN 'missing_value'
                WHEN value IS NULL THEN 'bad_value'
                WHEN period IS NULL OR respondent IS NULL OR timezone IS NULL OR type IS NULL THEN 'missing_key'
           END AS reason,
           coalesce(record::VARCHAR, 'null') AS record
    FROM {sql.explode_records(sql.parsed_responses("(SELECT DISTINCT * FROM daily_responses)"))}
    WHERE reason IS NOT NULL"""

BACKFILL_DAY_STATUS = f"""
    WITH days AS (
        SELECT feed_id, DATE '2024-01-01' + unnest(range(366))::INT AS request_date
        FROM (SELECT DISTINCT feed_id FROM backfill_responses)),
    tried AS (
        SELECT feed_id, request_date, count(DISTINCT response_id) AS attempts,
               last(CASE WHEN len(records) = 0 THEN 'empty' WHEN len(records) >= row_cap THEN 'capped' ELSE 'failed' END
                    ORDER BY fetched_at, response_id) AS ending
        FROM {sql.parsed_responses("backfill_responses")} GROUP BY ALL)
    SELECT feed_id, request_date, coalesce(attempts, 0) AS attempts,
           CASE WHEN good THEN 'loaded' ELSE coalesce(ending, 'absent') END AS status,
           response_id, len(records) AS records
    FROM days LEFT JOIN tried USING (feed_id, request_date)
    LEFT JOIN {sql.latest_good_responses("backfill_responses", "request_date")} w USING (feed_id, request_date)"""

IMPORT_SNAPSHOT_FILES = f"""
    SELECT file_path, snapshot_date, {sql.KEY}, value FROM {sql.SNAPSHOT_LINES} WHERE NOT bad_period"""

IMPORT_SERIES_FILES = f"SELECT * FROM {sql.SERIES_LINES}"

EXPORT_SERIES_CSV = f"""
    SELECT *, (row_number() OVER (PARTITION BY kind, name ORDER BY period))::INT AS line_number
    FROM {sql.BOTH_SERIES}"""

SNAPSHOT_DAILY_SUMS = f"""
    SELECT snapshot_date, 'timezone' AS kind, timezone AS name, period, value, row_count FROM {sql.sums_by("timezone")}
    UNION ALL
    SELECT snapshot_date, 'respondent', respondent, period, value, row_count FROM {sql.sums_by("respondent")}"""

UPSERT_SERIES = f"SELECT * FROM {_upsert_sql('raw_snapshots')}"

SERIES_RETENTION = """
    SELECT respondent, count(*) FILTER (NOT kept) AS removed_rows, count(*) FILTER (kept) AS kept_rows,
           min(period) FILTER (kept) AS first_kept
    FROM (SELECT *, max(period) OVER () - period < 365 AS kept FROM respondent_series) GROUP BY ALL"""

ROWS_ON_CONFIRMED_DAYS = f"""
    SELECT * EXCLUDE (note) FROM {sql.VALID_ROWS} u SEMI JOIN {sql.CONFIRMED_ROWS} c USING (snapshot_date, period)"""


def _paged_rows_sql(predicate: str, snapshot_date: str) -> str:
    valid_pages = f"(SELECT * FROM {sql.pages_with_status(f'(FROM source_pages WHERE {predicate})')} WHERE status = 'good')"
    return f"SELECT {snapshot_date} AS snapshot_date, {sql.KEY}, value FROM {sql.explode_records(valid_pages)}"


def _series_lines_sql(table: str) -> str:
    return rf"""
        SELECT file_path, line_number,
               split_part(file_path, '/', 1) AS kind, split_part(file_path, '/', 2) AS file_name,
               {sql.parse_date("period_text")} AS period, {sql.parse_number("value_text")} AS value
        FROM {sql.csv_lines(table, {"period": "'period'", "value": "'value'"})}
        WHERE regexp_full_match(file_path, '(timezone|respondent)/[^/]+\.csv') AND period IS NOT NULL"""


FETCH_SOURCE_DAYS = f"""
    WITH landed AS (
        SELECT 'pages' AS source, page_id AS attempt_id, feed_id, start_date, end_date, page_number,
               row_cap, fetched_at, http_status, body
        FROM source_pages
        UNION ALL
        SELECT 'daily', response_id, feed_id, run_date - 2, run_date, 1, row_cap, fetched_at, http_status, body
        FROM daily_responses
        UNION ALL
        SELECT 'backfill', response_id, feed_id, request_date, request_date, 1, row_cap, fetched_at, http_status, body
        FROM backfill_responses)
    SELECT source, attempt_id, feed_id, start_date, end_date, page_number,
           (row_number() OVER (PARTITION BY source, feed_id, start_date, end_date, page_number
                               ORDER BY fetched_at, attempt_id))::INT AS attempt_number,
           http_status,
           CASE WHEN body IS NULL THEN 'no_answer' WHEN r.records IS NULL THEN 'failed'
                WHEN has_bad_period THEN 'bad_period' WHEN len(r.records) = 0 THEN 'empty'
                WHEN len(r.records) >= row_cap THEN 'full' ELSE 'ok' END AS status,
           len(r.records) AS records
    FROM {sql.validated_responses("landed")} r"""

_REQUEST_KEY = "feed_id, start_date, end_date"

JOB_RESUME_FETCH = f"""
    WITH requests AS (
        SELECT feed_id, DATE '2024-01-01' + n::INT AS start_date, start_date AS end_date FROM feeds, range(366) t(n)
        UNION ALL
        SELECT feed_id, DATE '2024-12-30' + n::INT, DATE '2025-01-01' + n::INT FROM feeds, range(35) t(n)),
    sound AS (
        SELECT {_REQUEST_KEY}, page_number, row_cap, fetched_at, page_id, len(records) AS size
        FROM {sql.validated_responses("source_pages")} p SEMI JOIN requests USING ({_REQUEST_KEY})
        WHERE size <= row_cap AND NOT has_bad_period),
    openings AS (
        FROM sound WHERE page_number = 1 AND size > 0
        QUALIFY row_number() OVER (PARTITION BY {_REQUEST_KEY} ORDER BY fetched_at DESC, page_id DESC) = 1),
    counting AS (
        FROM openings
        UNION ALL
        SELECT s.* FROM sound s JOIN openings o USING ({_REQUEST_KEY}, row_cap)
        WHERE s.page_number > 1 AND s.fetched_at >= o.fetched_at
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {_REQUEST_KEY}, s.page_number ORDER BY s.fetched_at DESC, s.page_id DESC))
    SELECT {_REQUEST_KEY}, page_number + 1 AS first_page, lead(page_number) OVER in_order - 1 AS last_page, row_cap
    FROM counting WINDOW in_order AS (PARTITION BY {_REQUEST_KEY} ORDER BY page_number)
    QUALIFY bool_and(size = row_cap) OVER in_order AND last_page IS DISTINCT FROM page_number
    UNION ALL
    SELECT *, 1, NULL, 5000 FROM requests ANTI JOIN (FROM sound WHERE page_number = 1) s USING ({_REQUEST_KEY})"""

SERIES_PROVENANCE = f"""
    WITH loaded AS (
        SELECT response_id, 'backfill' AS source, feed_id, NULL::DATE AS run_date, {sql.KEY}, value
        FROM {sql.explode_records(sql.latest_good_responses("backfill_responses", "request_date"))}
        UNION ALL
        SELECT response_id, 'daily', feed_id, run_date, {sql.KEY}, value
        FROM {sql.explode_records(sql.latest_good_responses("daily_responses", "run_date"))}),
    parts AS (
        SELECT kind, name, period, response_id, source, feed_id, run_date, count(*) AS records, sum(value) AS amount
        FROM (SELECT *, unnest(['timezone', 'respondent']) AS kind, unnest([timezone, respondent]) AS name FROM loaded)
        WHERE type = 'D' AND name IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
    SELECT *, sum(amount) OVER (PARTITION BY kind, name, period, run_date) AS value FROM parts
    QUALIFY run_date IS NOT DISTINCT FROM max(run_date) OVER (PARTITION BY kind, name, period)"""

JOB_INGEST_PAGES = f"""
    WITH loaded AS (
        {_paged_rows_sql("start_date = end_date", "DATE '0001-01-01'")}
        UNION ALL {_paged_rows_sql("start_date < end_date", "end_date")})
    SELECT kind, name, period, value FROM {sql.latest_by_kind("loaded")}"""

JOB_ADOPT_SERIES_FILES = f"""
    SELECT kind, replace(file_name, '.csv', '') AS name, period, value
    FROM (SELECT *, 0 AS archive FROM ({_series_lines_sql("series_files")})
          UNION ALL SELECT *, 1 FROM ({_series_lines_sql("current_series_files")}))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY kind, name, period ORDER BY archive DESC, file_path DESC, line_number DESC)"""

JOB_UPDATE_SERIES_FILES = f"""
    WITH stored AS (
        SELECT kind, file_name[:-5] AS name, period, value FROM ({_series_lines_sql("current_series_files")})
        QUALIFY 1 = row_number() OVER (PARTITION BY file_path, period ORDER BY line_number DESC))
    SELECT kind, name, period, coalesce(n.value, o.value) AS value,
           CASE WHEN count(n.value) OVER (PARTITION BY kind, name) > 0
                THEN (row_number() OVER (PARTITION BY kind, name ORDER BY period))::INT END AS line_number
    FROM stored o FULL JOIN {sql.latest_by_kind()} n USING (kind, name, period)"""

_TEXT_KEY = "nullif(respondent, '') AS respondent, nullif(timezone, '') AS timezone, nullif(type, '') AS type"
_OLD_AND_NEW_FIELDS = ", ".join(
    f"nullif(note_{side} ->> '{field}', '') AS {field.replace('-', '_')}_{side}"
    for field in ("respondent-name", "value-units", "note")
    for side in ("old", "new")
)

JOB_PUBLISH_REVISIONS = f"""
    WITH loaded AS (
        SELECT run_date AS snapshot_date, {sql.KEY}, value, record AS note
        FROM {sql.explode_records(sql.latest_good_responses("daily_responses", "run_date"))} WHERE value IS NOT NULL)
    SELECT revision_date, previous_date, period, {_TEXT_KEY}, value_old, value_new, {_OLD_AND_NEW_FIELDS}
    FROM {sql.matches("loaded")} WHERE value_old <> value_new"""

EXPORT_SNAPSHOTS_CSV = f"SELECT snapshot_date, period, {_TEXT_KEY}, value, nullif(note, '') AS note FROM raw_snapshots"

JOB_ARCHIVE_SNAPSHOTS = f"""
    WITH archived AS (
        SELECT snapshot_date, {sql.KEY}, value, extras FROM {sql.SNAPSHOT_LINES_WITH_EXTRAS} WHERE NOT bad_period
        UNION ALL
        SELECT run_date, {sql.KEY}, value, map_entries(try_cast(record AS MAP(VARCHAR, VARCHAR)))
        FROM {sql.explode_records(sql.latest_good_responses("daily_responses", "run_date"))}),
    listed AS (
        SELECT *, list_sort([e FOR e IN extras IF e.value <> ''
                             AND e.key NOT IN ('period', 'respondent', 'timezone', 'type', 'value')]) AS fields
        FROM archived WHERE value IS NOT NULL)
    SELECT snapshot_date, period, {_TEXT_KEY}, value,
           [f.key FOR f IN fields] AS extra_names, [f.value FOR f IN fields] AS extra_values
    FROM listed"""
