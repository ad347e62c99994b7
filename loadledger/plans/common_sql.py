"""SQL fragments shared by the reference queries. They favour readability over performance."""

KEY = "period, respondent, timezone, type"

FINITE_SERIES = "(SELECT * FROM respondent_series WHERE isfinite(value))"
VALID_ROWS = (
    "(SELECT * FROM raw_snapshots WHERE period IS NOT NULL AND isfinite(value))"
)
CONFIRMED_ROWS = f"(SELECT * FROM {VALID_ROWS} WHERE type = 'D')"
RESPONDENT_TOTALS = f"(SELECT respondent AS name, sum(value) AS total FROM {FINITE_SERIES} GROUP BY ALL)"

BOTH_SERIES = """(
    SELECT 'timezone' AS kind, timezone AS name, period, value FROM timezone_series
    UNION ALL SELECT 'respondent', respondent, period, value FROM respondent_series)"""

READINGS = (
    f"(SELECT snapshot_date, {KEY}, max(value) AS value FROM {VALID_ROWS} GROUP BY ALL)"
)

READINGS_WITH_PREVIOUS = f"""(
    SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(value) OVER w AS value_old
    FROM {READINGS} WINDOW w AS (PARTITION BY {KEY} ORDER BY snapshot_date))"""

RANKED_RESPONDENTS = f"""(
    SELECT (row_number() OVER (ORDER BY total DESC, name))::INT AS position, name, total FROM {RESPONDENT_TOTALS})"""

CONTRIBUTION = f"""(
    WITH layers AS (SELECT position, name FROM {RANKED_RESPONDENTS} WHERE position <= 8 UNION ALL SELECT 9, 'Others'),
    cells AS (
        SELECT period, least(position, 9) AS position, sum(value) AS value
        FROM {FINITE_SERIES} s JOIN {RANKED_RESPONDENTS} r ON name = respondent GROUP BY ALL),
    grid AS (SELECT * FROM (SELECT DISTINCT period FROM cells), layers)
    SELECT period, position, name, coalesce(value, 0) AS value FROM grid LEFT JOIN cells USING (period, position))"""

KEY_FIGURES = f"""(
    SELECT coalesce(sum(value), 0) AS total_demand, sum(value) / count(DISTINCT period) AS avg_daily_demand,
           max(value) AS peak_demand, first(period ORDER BY value DESC, period) AS peak_date,
           first(respondent ORDER BY value DESC, period, respondent) AS peak_respondent
    FROM {FINITE_SERIES})"""


def start_of(unit: str, date_col: str = "period") -> str:
    """Truncate ``date_col`` to the first day of the calendar ``unit``."""
    return f"date_trunc('{unit}', {date_col})::DATE"


def parse_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date; invalid input becomes null."""
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


def parse_number(text: str) -> str:
    """Parse a decimal number; invalid or non-finite input becomes null."""
    return rf"""CASE WHEN regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def format_integer(number: str) -> str:
    """Format a number as an integer with comma thousands separators, rounding half to even."""
    return f"format('{{:,}}', round_even({number}, 0)::BIGINT)"


def snapshot_date_pairs(snapshots: str = "raw_snapshots") -> str:
    """Pair each snapshot date with the previous one."""
    return f"""(
        SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
        FROM (SELECT DISTINCT snapshot_date FROM {snapshots}))"""


def matches(snapshots: str = "raw_snapshots") -> str:
    """Join consecutive snapshots on the key (null-safe), keeping rows where both values are finite."""
    join_condition = " AND ".join(
        f"n.{column} IS NOT DISTINCT FROM o.{column}" for column in KEY.split(", ")
    )
    return f"""(
        SELECT n.snapshot_date AS revision_date, p.previous_date, n.period, n.respondent, n.timezone, n.type,
               o.value AS value_old, n.value AS value_new, o.note AS note_old, n.note AS note_new
        FROM {snapshot_date_pairs(snapshots)} p
        JOIN {snapshots} n ON n.snapshot_date = p.snapshot_date
        JOIN {snapshots} o ON o.snapshot_date = p.previous_date AND {join_condition}
        WHERE isfinite(o.value) AND isfinite(n.value))"""


def sums_by(group_cols: str, snapshots: str = "raw_snapshots") -> str:
    """Sum confirmed demand by snapshot, period and the comma-separated ``group_cols``."""
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in group_cols.split(", ")
    )
    return f"""(
        SELECT snapshot_date, {group_cols}, period, sum(value) AS value, count(*) AS row_count FROM {snapshots}
        WHERE type = 'D' AND period IS NOT NULL AND isfinite(value) AND {not_null_filter} GROUP BY ALL)"""


def latest_by(group_cols: str, snapshots: str = "raw_snapshots") -> str:
    """Select the latest :func:`sums_by` row for each group and period."""
    return f"""(
        SELECT {group_cols}, period, value, snapshot_date FROM {sums_by(group_cols, snapshots)}
        QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY {group_cols}, period))"""


def latest_by_kind(snapshots: str = "raw_snapshots") -> str:
    """Union the :func:`latest_by` results for timezone and respondent."""
    return f"""(
        SELECT 'timezone' AS kind, timezone AS name, period, value, snapshot_date
        FROM {latest_by("timezone", snapshots)}
        UNION ALL SELECT 'respondent', * FROM {latest_by("respondent", snapshots)})"""


def parsed_responses(table: str) -> str:
    """Parse each response body into ``records`` and add a ``good`` validity flag."""
    return f"""(
        SELECT *, coalesce(len(records) BETWEEN 1 AND row_cap - 1 AND len(
            [p FOR p IN [r ->> 'period' FOR r IN records] IF p IS NOT NULL AND {parse_date("p")} IS NULL]
        ) = 0, false) AS good
        FROM (
            SELECT *, CASE WHEN json_type(document, '$.response.data') = 'ARRAY'
                           THEN json_extract(document, '$.response.data[*]') END AS records
            FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM {table})))"""


def latest_good_responses(table: str, date_col: str) -> str:
    """Select the latest valid response for each feed and date."""
    return f"""(
        SELECT * FROM {parsed_responses(table)} WHERE good
        QUALIFY row_number() OVER (PARTITION BY feed_id, {date_col} ORDER BY fetched_at DESC, response_id DESC) = 1)"""


def validated_responses(table: str) -> str:
    """Deduplicate responses, parse their ``records`` and add a ``has_bad_period`` flag."""
    return f"""(
        SELECT *, len([p FOR p IN [r ->> 'period' FOR r IN records] IF p IS NOT NULL AND {parse_date("p")} IS NULL]) > 0
                  AS has_bad_period
        FROM {parsed_responses(f"(SELECT DISTINCT * FROM {table})")})"""


def pages_with_status(pages: str = "source_pages") -> str:
    """Deduplicate pages, parse their ``records`` and assign each page a ``status``."""
    return f"""(
        WITH parsed AS (
            SELECT *, NOT has_bad_period AND len(records) BETWEEN (page_number = 1)::INT AND row_cap AS preferred
            FROM {validated_responses(pages)}),
        opened AS (
            SELECT *, (SELECT max(struct_pack(o.fetched_at, o.page_id, o.row_cap)) FROM parsed o
                       WHERE (o.feed_id, o.start_date, o.end_date) = (p.feed_id, p.start_date, p.end_date)
                         AND o.page_number = 1 AND o.preferred AND o.fetched_at <= p.fetched_at) AS opening
            FROM parsed p WHERE records IS NOT NULL),
        answers AS (SELECT *, opening.fetched_at AS began FROM opened WHERE coalesce(row_cap = opening.row_cap, true)),
        latest AS (
            SELECT * FROM answers QUALIFY 1 = row_number() OVER (
                PARTITION BY feed_id, start_date, end_date, began, page_number
                ORDER BY preferred DESC, fetched_at DESC, page_id DESC)),
        needed AS (
            SELECT *, min(page_number) FILTER (len(records) < row_cap)
                      OVER (PARTITION BY feed_id, start_date, end_date, began) AS last_page
            FROM latest QUALIFY last_page IS NULL OR page_number <= last_page),
        passes AS (
            SELECT feed_id, start_date, end_date, began, list(page_id) AS page_ids,
                   CASE WHEN count(*) IS DISTINCT FROM max(last_page) THEN 'capped'
                        WHEN bool_or(has_bad_period) THEN 'bad_period'
                        WHEN sum(len(records)) = 0 THEN 'empty' ELSE 'good' END AS verdict
            FROM needed GROUP BY feed_id, start_date, end_date, began),
        standing AS (
            SELECT * FROM passes QUALIFY verdict <> 'good' OR 1 = row_number() OVER (
                PARTITION BY feed_id, end_date, verdict ORDER BY began DESC, start_date DESC))
        SELECT parsed.*, if(records IS NULL, 'failed', coalesce(verdict, 'superseded')) AS status
        FROM parsed LEFT JOIN (SELECT unnest(page_ids) AS page_id, verdict FROM standing) s USING (page_id))"""


def explode_records(responses: str) -> str:
    """Explode ``responses`` into one row per record, with both raw text and typed fields."""
    return f"""(
        SELECT *, {parse_date("period_text")} AS period, {parse_number("value_text")} AS value
        FROM (
            SELECT *, record ->> 'period' AS period_text, record ->> 'respondent' AS respondent,
                   record ->> 'timezone' AS timezone, record ->> 'type' AS type,
                   record ->> 'value' AS value_text, record ->> 'note' AS note
            FROM (
                SELECT * EXCLUDE (records, body, document), unnest(records) AS record,
                       generate_subscripts(records, 1)::INT AS record_number
                FROM {responses})))"""


def loaded_rows(table: str, date_col: str) -> str:
    """Extract observations from the latest valid responses, using ``date_col`` as ``snapshot_date``."""
    return f"""(
        SELECT {date_col} AS snapshot_date, feed_id, {KEY}, value, note
        FROM {explode_records(latest_good_responses(table, date_col))} WHERE value IS NOT NULL)"""


def csv_lines(files: str, column_aliases: dict[str, str]) -> str:
    """Parse CSV data rows, adding a ``<column>_text`` field for each column, matched by its header aliases."""
    select_list = ", ".join(
        f"nullif(cells[list_position([lower(trim(h)) IN ({aliases}) FOR h IN header], true)], '') AS {column}_text"
        for column, aliases in column_aliases.items()
    )
    return rf"""(
        SELECT file_path, line_number, [lower(trim(h)) FOR h IN header] AS titles, cells, {select_list}
        FROM (
            SELECT *, first(cells) OVER (PARTITION BY file_path ORDER BY line_number) AS header
            FROM (
                SELECT *, [CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END
                           FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
                FROM (
                    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1)::INT - 1 AS line_number
                    FROM (
                        SELECT file_path, [l FOR l IN regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n')
                                           IF trim(l) <> ''] AS lines
                        FROM {files}))))
        WHERE line_number > 0)"""


_SNAPSHOT_COLUMNS = {
    "period": "'period', 'date'",
    "respondent": "'respondent', 'company'",
    "timezone": "'timezone', 'region'",
    "type": "'type'",
    "value": "'value', 'demand_mw'",
}

SNAPSHOT_LINES_WITH_EXTRAS = rf"""(
    SELECT file_path, line_number, {parse_date("file_day")} AS snapshot_date, {parse_date("period_text")} AS period,
           respondent_text AS respondent, timezone_text AS timezone, type_text AS type,
           {parse_number("value_text")} AS value,
           period_text IS NOT NULL AND period IS NULL AS bad_period,
           value_text IS NOT NULL AND value IS NULL AS bad_value,
           [struct_pack(key := titles[i], value := cells[i]) FOR i IN generate_series(1, len(titles))
            IF titles[i] NOT IN ({", ".join(_SNAPSHOT_COLUMNS.values())}) AND list_position(titles, titles[i]) = i
           ] AS extras
    FROM (SELECT *, regexp_extract(file_path, '(?:^|/)raw_([^/]*)\.csv$', 1) AS file_day
          FROM {csv_lines("snapshot_files", _SNAPSHOT_COLUMNS)})
    WHERE snapshot_date IS NOT NULL)"""

SNAPSHOT_LINES = f"(SELECT * EXCLUDE (extras) FROM {SNAPSHOT_LINES_WITH_EXTRAS})"

SERIES_FILE_NAMES = r"""(
    SELECT file_path, split_part(file_path, '/', 1) AS kind, replace(split_part(file_path, '/', 2), '.csv', '') AS name
    FROM series_files WHERE regexp_full_match(file_path, '(timezone|respondent)/[^/]+\.csv'))"""

SERIES_LINES = f"""(
    SELECT kind, name, {parse_date("period_text")} AS period, {parse_number("value_text")} AS value
    FROM {csv_lines("series_files", {"period": "'period'", "value": "'value'"})} l
    JOIN {SERIES_FILE_NAMES} n USING (file_path)
    WHERE period IS NOT NULL)"""


def with_zscore(series: str, key: str) -> str:
    """Add ``zscore`` and ``is_outlier`` columns, computed per ``key``."""
    return f"""(
        SELECT *, coalesce(abs(zscore) > 4, false) AS is_outlier
        FROM (
            SELECT *, CASE WHEN min(value) OVER w < max(value) OVER w
                           THEN (value - avg(value) OVER w) / stddev_samp(value) OVER w END AS zscore
            FROM (SELECT {key}, period, CASE WHEN isfinite(value) THEN value END AS value FROM {series})
            WINDOW w AS (PARTITION BY {key})))"""


def date_spine(series: str, key: str) -> str:
    """Generate one row per day from the first to the last period of each series."""
    return f"""(
        SELECT {key}, unnest(generate_series(min(period), max(period), INTERVAL 1 DAY))::DATE AS period
        FROM {series} GROUP BY {key})"""


def cleaned_series(
    series: str, key: str = "respondent", sound: str = "NOT is_outlier"
) -> str:
    """Join a series to its date spine and interpolate between values that satisfy the ``sound`` predicate."""
    return f"""(
        WITH scores AS {with_zscore(series, key)},
        sound AS (SELECT * FROM scores WHERE value IS NOT NULL AND {sound})
        SELECT d.{key}, d.period,
               CASE WHEN a.period > b.period
                    THEN b.value + (a.value - b.value) * (d.period - b.period) / (a.period - b.period)
                    ELSE b.value END AS value,
               s.value AS value_raw, s.value IS NULL AS is_missing, coalesce(s.is_outlier, false) AS is_outlier,
               CASE WHEN b.period IS NULL THEN 'left_null' WHEN a.period IS NULL THEN 'carried_forward'
                    WHEN a.period > b.period THEN 'interpolated' END AS action
        FROM {date_spine("scores", key)} d
        LEFT JOIN scores s ON s.{key} = d.{key} AND s.period = d.period
        ASOF LEFT JOIN sound b ON b.{key} = d.{key} AND b.period <= d.period
        ASOF LEFT JOIN sound a ON a.{key} = d.{key} AND a.period >= d.period)"""


def cleaning_log(series: str, key: str = "respondent") -> str:
    """List the missing days and outliers in a series, with the cleaning action for each."""
    return f"""
        SELECT {key}, period, if(is_missing, 'missing', 'outlier') AS issue, action, value_raw, value
        FROM {cleaned_series(series, key)} WHERE is_missing OR is_outlier"""


def shares(totals: str, group_cols: str = "") -> str:
    """Compute shares per ``group_cols`` for the top eight ``(name, total)`` rows, plus "Others" if positive."""
    group_prefix, partition = (
        (f"{group_cols},", f"PARTITION BY {group_cols}") if group_cols else ("", "")
    )
    return f"""(
        SELECT *, 100 * total / nullif(sum(total) OVER ({partition}), 0) AS share_pct
        FROM (
            SELECT {group_prefix} least(place, 9)::INT AS position, if(place <= 8, name, 'Others') AS name, sum(total) AS total
            FROM (SELECT *, row_number() OVER ({partition} ORDER BY total DESC, name) AS place FROM {totals})
            GROUP BY ALL)
        WHERE position <= 8 OR total > 0)"""
