"""Parse snapshot and series CSV archives supplied as ``(file_path, content)`` rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import evaluate_once
from loadledger.functions.file_names import (
    series_file_kind,
    series_file_name,
    snapshot_file_date,
)
from loadledger.functions.parsing import parse_day, parse_decimal
from loadledger.sources.csv_text import parse_csv

# Accepted header aliases for each column, in lowercase.
SNAPSHOT_HEADERS = {
    "period": ("period", "date"),
    "respondent": ("respondent", "company"),
    "timezone": ("timezone", "region"),
    "type": ("type",),
    "value": ("value", "demand_mw"),
}
SERIES_HEADERS = {"period": ("period",), "value": ("value",)}


def _cast_and_validate(lines_df: DataFrame) -> DataFrame:
    """Cast ``period`` and ``value``, and flag rows where either is non-null but cannot be parsed.

    The raw ``line`` is kept only when either column is null after casting.
    """
    parsed_fields = F.struct(
        parse_day("period").alias("period"), parse_decimal("value").alias("value")
    )
    return (
        lines_df.withColumn("typed", evaluate_once(parsed_fields))
        .withColumns(
            {
                "bad_period": F.col("period").isNotNull()
                & F.col("typed.period").isNull(),
                "bad_value": F.col("value").isNotNull() & F.col("typed.value").isNull(),
                "period": F.col("typed.period"),
                "value": F.col("typed.value"),
                "line": F.when(
                    F.isnull("typed.period") | F.isnull("typed.value"), F.col("line")
                ),
            }
        )
        .drop("typed")
    )


def parse_snapshot_files(files_df: DataFrame, keep_extras: bool = False) -> DataFrame:
    """Parse files named ``raw_<yyyy-MM-dd>.csv`` into rows with normalized column names and types.

    With ``keep_extras``, each row also includes ``note`` and an ``extras`` map of any other columns in its file.
    """
    dated_df = files_df.withColumn(
        "snapshot_date", evaluate_once(snapshot_file_date("file_path"))
    ).dropna(subset="snapshot_date")
    return _cast_and_validate(
        parse_csv(
            dated_df,
            SNAPSHOT_HEADERS | ({"note": ("note",)} if keep_extras else {}),
            keep_extras,
        )
    )


def find_skipped_snapshot_files(files_df: DataFrame) -> DataFrame:
    """Return the paths that :func:`parse_snapshot_files` skips, such as copies with non-matching file names."""
    return files_df.filter(snapshot_file_date("file_path").isNull()).select("file_path")


def parse_series_files(
    files_df: DataFrame, extract_name: Callable[[str], Column] = series_file_name
) -> DataFrame:
    """Parse ``<kind>/<name>.csv`` files and exported series into typed rows with ``kind`` and ``name`` columns."""
    named_df = files_df.withColumns(
        {"kind": series_file_kind("file_path"), "name": extract_name("file_path")}
    )
    return _cast_and_validate(parse_csv(named_df.dropna(subset="kind"), SERIES_HEADERS))


def find_skipped_series_files(files_df: DataFrame) -> DataFrame:
    """Return the paths that :func:`parse_series_files` skips."""
    return files_df.filter(series_file_kind("file_path").isNull()).select("file_path")
