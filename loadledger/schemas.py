"""Data model: shared constants, defaults and input table schemas."""

# An observation is identified by its day, grid operator, reporting timezone label and type.
OBSERVATION_KEY = ("period", "respondent", "timezone", "type")

# Daily series are aggregated along two dimensions.
KINDS = ("timezone", "respondent")

# Observation types: confirmed demand and the publisher's own forecast.
CONFIRMED = "D"
FORECAST = "F"

# Statuses for a loadable response and for a page replaced by a later response.
GOOD = "good"
SUPERSEDED = "superseded"

# Source of a stored value: a migration, the backfill or a daily run. Streams use their own names.
ADOPTED = "adopted"
BACKFILL = "backfill"
SNAPSHOT = "snapshot"
SERIES_ENTRY_SCHEMA = "value double, snapshot_date date, source string"
SERIES_STATE_SCHEMA = f"{SERIES_ENTRY_SCHEMA}, fallback struct<{SERIES_ENTRY_SCHEMA}>"

# Defaults: daily fetch lookback, maximum records per request, outlier threshold in standard
# deviations, number of names a report lists individually, and the label for the remaining names.
LOOKBACK_DAYS = 2
ROW_CAP = 5000
OUTLIER_SIGMAS = 4.0
TOP_N = 8
OTHERS = "Others"


def response_schema(day_column: str) -> str:
    """Return the fetch attempt schema. ``day_column`` is ``run_date`` for daily runs, ``request_date`` for backfills."""
    return (
        f"response_id bigint, feed_id bigint, {day_column} date, fetched_at timestamp_ntz, "
        "row_cap int, http_status int, body string"
    )


INPUT_TABLES = {
    "raw_snapshots": (
        "snapshot_date date, period date, respondent string, timezone string, type string, value double, note string"
    ),
    "respondent_series": "respondent string, period date, value double",
    "timezone_series": "timezone string, period date, value double",
    "daily_responses": response_schema("run_date"),
    "backfill_responses": response_schema("request_date"),
    "feeds": "feed_id bigint, respondents array<string>",
    "source_pages": (
        "page_id bigint, feed_id bigint, start_date date, end_date date, page_number int, row_cap int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "snapshot_files": "file_path string, content string",
    "series_files": "file_path string, content string",
    "current_series_files": "file_path string, content string",
    "day_reviews": "respondent string, period date, verdict string",
    "report_requests": (
        "request_id bigint, start_date date, end_date date, timezones array<string>, "
        "respondents array<string>, time_group string"
    ),
}
