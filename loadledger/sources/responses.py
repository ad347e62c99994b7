"""Validate raw API responses, select the latest good response, and parse its records into typed rows.

A body looks like ``{"response": {"data": [{"period": ..., "respondent": ..., "value": ...}, ...]}}``.
"""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import is_one_of, get_last_map_value, evaluate_once
from loadledger.functions.parsing import is_invalid_date, parse_decimal, require_day
from loadledger.operators.rows import keep_latest, stack
from loadledger.runtime import broadcast_if_small, checkpointed
from loadledger.schemas import BACKFILL, GOOD, OBSERVATION_KEY, SUPERSEDED
from loadledger.sources.paging import is_paged, resolve_page_statuses

ATTEMPT_ORDER = ("fetched_at", "response_id")
RECORD_FIELDS = (*OBSERVATION_KEY, "value", "note")

# Every field is read as a string, because ``value`` can be either quoted or unquoted.
_KNOWN_FIELDS_SCHEMA = (
    "struct<" + ",".join(f"{field}:string" for field in RECORD_FIELDS) + ">"
)
_ALL_FIELDS_SCHEMA = "map<string,string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Capture either a JSON object key or the enclosing quotes of a string value.
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_QUOTES_PATTERN = (
    rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")'
)
_END_SENTINEL = secrets.randbits(63)


def _parse_with_sentinel(element_schema: str, body: Column | str = "body") -> Column:
    """Parse the body as the first element of a JSON array that ends with a sentinel.

    Spark returns partial results on a syntax error and ignores trailing text. The sentinel is random so that no body
    can forge it, and it is parsed as the second element only if the body is exactly one JSON value.
    """
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(f',{{"end_mark":{_END_SENTINEL}}}]')
    )
    return F.from_json(
        wrapped_json,
        f"array<struct<response:struct<data:array<{element_schema}>>,end_mark:bigint>>",
        _STRICT_JSON_OPTIONS,
    )


def _extract_response(envelope: Column) -> Column:
    return F.when(
        F.get(envelope, 1)["end_mark"] == _END_SENTINEL, F.get(envelope, 0)["response"]
    )


def _parse_data_array(element_schema: str, body: Column | str = "body") -> Column:
    """Return the ``response.data`` array, or null if it is missing or the body is not a single valid JSON value."""
    return F.transform(
        F.array(_parse_with_sentinel(element_schema, body)),
        lambda envelope: _extract_response(envelope)["data"],
    )[0]


def record_count() -> Column:
    """Return the length of the body's data array, or null if there is none."""
    return F.array_size(_parse_data_array("string"))


def _extract_mixed_json_records() -> Column:
    """Return each element of the data array as JSON text, including non-object elements."""
    # Spark strips the quotes from string elements. Blanking all string values identifies the elements to requote.
    blanked_elements = _parse_data_array(
        "string", F.regexp_replace("body", _KEY_OR_QUOTES_PATTERN, "$1$2$3")
    )

    def restore_quotes(text: Column, blanked_text: Column) -> Column:
        return F.when(
            blanked_text == "", F.btrim(F.to_json(F.array(text)), F.lit("[]"))
        ).otherwise(text)

    return F.zip_with(_parse_data_array("string"), blanked_elements, restore_quotes)


def extract_json_records() -> Column:
    """Return each element of the body's data array as JSON text, or null if there is no data array."""
    has_only_objects = _parse_data_array("struct<period:string>").isNotNull()
    return F.when(has_only_objects, _parse_data_array("string")).otherwise(
        _extract_mixed_json_records()
    )


def _get_field(record: Column, name: str, is_map: bool) -> Column:
    return get_last_map_value(record, name) if is_map else record[name]


def parse_bodies(responses: DataFrame, keep_extras: bool = False) -> DataFrame:
    """Add ``records``, ``record_count`` and ``has_bad_period``, all null if the body has no data array.

    Both valid and malformed bodies are parsed once. Only a well-formed response whose data is not an array of objects
    is parsed again, because a non-object element is treated as a record with no fields.
    """
    element_schema = _ALL_FIELDS_SCHEMA if keep_extras else _KNOWN_FIELDS_SCHEMA
    response = _extract_response(F.col("_frame"))
    fallback_records = F.transform(
        _extract_mixed_json_records(), lambda text: F.from_json(text, element_schema)
    )
    records = F.when(
        response.isNotNull(), F.coalesce(response["data"], fallback_records)
    )
    periods = (
        F.transform("records", lambda record: get_last_map_value(record, "period"))
        if keep_extras
        else "records.period"
    )
    return (
        responses.withColumn(
            "_frame", evaluate_once(_parse_with_sentinel(element_schema))
        )
        .select(*responses.columns, evaluate_once(records).alias("records"))
        .withColumn("record_count", F.array_size("records"))
        .withColumn(
            "has_bad_period",
            evaluate_once(
                F.exists(
                    F.array_distinct(periods), lambda period: is_invalid_date(period)
                )
            ),
        )
    )


def _with_page_statuses(parsed: DataFrame) -> DataFrame:
    """Deduplicate pages and resolve their status per response. Only duplicate or non-good pages are joined."""
    pages = checkpointed(parsed.withColumn("row", F.monotonically_increasing_id()))
    flagged_pages = resolve_page_statuses(pages).filter(
        (F.col("status") != GOOD) | (F.col("copies") > 1)
    )
    joined = pages.drop("status").join(
        broadcast_if_small(flagged_pages), "response_id", "left"
    )
    return (
        joined.filter(F.col("row") == F.coalesce("first_row", "row"))
        .fillna({"status": GOOD})
        .select(parsed.columns)
    )


def parse_responses(responses: DataFrame, keep_extras: bool = False) -> DataFrame:
    """Add each response's ``records`` and ``status``.

    ``status`` is ``failed`` (no data array), ``empty``, ``capped`` (a full page, which may be truncated),
    ``bad_period`` or ``good``. The HTTP status is ignored. The pages of a paginated response are validated
    together; see :func:`resolve_page_statuses`. ``body`` is retained only for responses that are not good.
    Undeclared record fields are dropped unless ``keep_extras`` is set. A duplicate field takes its last value.
    """
    count = F.col("record_count")
    status = (
        F.when(count.isNull(), "failed")
        .when(count == 0, "empty")
        .when(count >= F.col("row_cap"), "capped")
        .when(F.col("has_bad_period"), "bad_period")
        .otherwise(GOOD)
    )
    parsed = parse_bodies(responses, keep_extras).withColumn("status", status)
    if is_paged(responses):
        parsed = _with_page_statuses(parsed)
    body = F.when(F.col("status") != GOOD, F.col("body"))
    return parsed.withColumn("body", body).drop("record_count", "has_bad_period")


def get_latest_good_responses(parsed: DataFrame, day_column: str) -> DataFrame:
    """Return the latest good response, or its pages, per feed and day. A failed rerun does not supersede it."""
    good_responses = parsed.filter(F.col("status") == GOOD)
    return (
        good_responses
        if is_paged(parsed)
        else keep_latest(good_responses, ["feed_id", day_column], ATTEMPT_ORDER)
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the distinct responses that cannot be loaded, with their body and ``status``."""
    return (
        parsed.filter(~F.col("status").isin(GOOD, SUPERSEDED))
        .drop("records")
        .distinct()
    )


def explode_records(parsed: DataFrame, *passthrough_columns: str | Column) -> DataFrame:
    """Return one row per record, with its fields as strings and the response's ``passthrough_columns``.

    If the responses were parsed with ``keep_extras``, undeclared fields are added as the map column ``extras``.
    """
    record = F.col("record")
    is_map = parsed.schema["records"].dataType.elementType.typeName() == "map"
    fields = {field: _get_field(record, field, is_map) for field in RECORD_FIELDS}
    if is_map:
        fields["extras"] = F.map_filter(
            record, lambda field, _: ~is_one_of(field, RECORD_FIELDS)
        )
    return (
        parsed.select(*passthrough_columns, F.explode("records").alias("record"))
        .withColumns(fields)
        .drop("record")
    )


def observations(
    good_responses: DataFrame, *passthrough_columns: str | Column
) -> DataFrame:
    """Return the typed records of good responses, dropping those without a finite decimal value."""
    return (
        explode_records(good_responses, *passthrough_columns)
        .withColumn("value", evaluate_once(parse_decimal("value")))
        .dropna(subset="value")
        .withColumn("period", require_day("period"))
    )


def build_snapshot_rows(good_responses: DataFrame) -> DataFrame:
    """Return the observations of good daily responses, using the run date as ``snapshot_date``."""
    return observations(
        good_responses, F.col("run_date").alias("snapshot_date"), "feed_id"
    )


def get_observations_with_lineage(
    backfill_responses: DataFrame, daily_responses: DataFrame
) -> DataFrame:
    """Union backfill and daily observations, each with its response ID, ``source``, feed and run date."""
    latest_backfill = get_latest_good_responses(
        parse_responses(backfill_responses), "request_date"
    )
    latest_daily = get_latest_good_responses(
        parse_responses(daily_responses), "run_date"
    )
    return stack(
        observations(
            latest_backfill, "response_id", F.lit(BACKFILL).alias("source"), "feed_id"
        ),
        observations(
            latest_daily,
            "response_id",
            F.lit("daily").alias("source"),
            "feed_id",
            "run_date",
        ),
    )


def find_invalid_records(
    responses: DataFrame, day_column: str = "run_date"
) -> DataFrame:
    """Return records with an invalid period, value or key, with their position and first rejection reason."""
    fields = F.col("fields")
    reason = (
        F.when(is_invalid_date(fields["period"]), "bad_period")
        .when(F.coalesce(F.trim(fields["value"]), F.lit("")) == "", "missing_value")
        .when(parse_decimal(fields["value"]).isNull(), "bad_value")
        .when(
            F.concat(*(fields[name] for name in OBSERVATION_KEY)).isNull(),
            "missing_key",
        )
    )
    return (
        responses.select(
            "response_id",
            "feed_id",
            day_column,
            F.posexplode(extract_json_records()).alias("index", "record"),
        )
        .withColumn(
            "fields", evaluate_once(F.from_json("record", _KNOWN_FIELDS_SCHEMA))
        )
        .select(
            "response_id",
            (F.col("index") + 1).alias("record_number"),
            "feed_id",
            day_column,
            reason.alias("reason"),
            F.coalesce("record", F.lit("null")).alias("record"),
        )
        .dropna(subset="reason")
        .distinct()
    )


def get_backfill_day_status(
    parsed: DataFrame, feeds: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the backfill status for every ``feed_id`` in ``feeds`` and every day in the inclusive date range.

    ``status`` is ``loaded`` if any attempt is good, ``absent`` if there are no attempts, and otherwise the
    outcome of the latest attempt: ``empty``, ``capped`` or ``failed``.
    """
    if start_date > end_date:
        raise ValueError(f"The range starts on {start_date}, after its end {end_date}")
    attempt = F.struct(*ATTEMPT_ORDER, "status", "records")
    outcomes = (
        parsed.select(
            "feed_id",
            "request_date",
            *ATTEMPT_ORDER,
            "status",
            F.array_size("records").alias("records"),
        )
        .distinct()
        .groupBy("feed_id", "request_date")
        .agg(
            F.count("*").alias("attempts"),
            F.max(attempt).alias("last"),
            F.max(F.when(F.col("status") == GOOD, attempt)).alias("loaded"),
        )
    )
    days = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    date_spine = feeds.select("feed_id").distinct().withColumn("request_date", days)
    status = (
        F.when(F.col("attempts").isNull(), "absent")
        .when(F.col("loaded").isNotNull(), "loaded")
        .when(F.col("last.status").isin("empty", "capped"), F.col("last.status"))
        .otherwise("failed")
    )
    return date_spine.join(outcomes, ["feed_id", "request_date"], "left").select(
        "feed_id",
        "request_date",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        status.alias("status"),
        "loaded.response_id",
        F.col("loaded.records").cast("bigint").alias("records"),
    )
