"""Parse CSV files stored one per row, resolving columns from each file's own header.

Spark's CSV reader applies one column order to all files, but the order varies in archives written over many years.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import is_one_of, evaluate_once

# A quoted cell may contain commas, line breaks and doubled quotes. Quotes elsewhere are treated as literals.
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_CELL_PATTERN}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_LINE_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
_CELL_AND_COMMA_PATTERN = rf"({_QUOTED_CELL_PATTERN}|[^,]*+),"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _split_lines(content: Column) -> Column:
    quote_aware_lines = F.regexp_extract_all(content, F.lit(_LINE_PATTERN), 1)
    lines = F.when(content.contains('"'), quote_aware_lines).otherwise(
        F.split(content, r"\r?\n")
    )
    return F.filter(lines, lambda line: F.btrim(line, F.lit(" \t\r")) != "")


def _split_cells(line: Column) -> Column:
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_AND_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def _text(cell: Column) -> Column:
    """Return the unquoted cell value, or null if it is empty."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.like('"%"'), unquoted)
        .otherwise(cell)
    )


def _find_extra_columns(known_headers: Sequence[str]) -> Column:
    """Return the name (``title``) and first index (``place``) of each ``header`` entry not in ``known_headers``."""
    columns = F.transform(
        "header",
        lambda name, index: F.struct(name.alias("title"), index.alias("place")),
    )

    def is_extra_column(column: Column) -> Column:
        return ~is_one_of(column["title"], known_headers) & (
            F.array_position("header", column["title"]) > column["place"]
        )

    return F.filter(columns, is_extra_column)


def _build_extras_map() -> Column:
    cells = F.transform(
        "unknown", lambda column: _text(F.get("cells", column["place"]))
    )
    return F.map_filter(
        F.map_from_arrays("unknown.title", cells), lambda _, value: value.isNotNull()
    )


def parse_csv(
    files_df: DataFrame,
    header_aliases: Mapping[str, Sequence[str]],
    keep_extras: bool = False,
    exact_headers: bool = False,
) -> DataFrame:
    """Parse the ``content`` column into one row per data line, preserving the other input columns.

    ``header_aliases`` maps each output column to its accepted headers. Headers may appear in any order, and the first
    match is used. They are trimmed and lowercased unless ``exact_headers`` is set. The result contains these columns
    as strings (null if missing or empty), the raw ``line``, and ``line_number``, starting at 1 after the header.
    Blank lines are skipped and not counted. With ``keep_extras``, non-empty cells from all other columns are
    returned in the ``extras`` map, keyed by header. The header is resolved once per file rather than per line.
    """
    metadata_cols = [name for name in files_df.columns if name != "content"]
    content = F.col("content")
    content = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)

    def normalize_header(cell: Column) -> Column:
        text = F.coalesce(_text(cell), F.lit(""))
        return (
            text
            if exact_headers
            else F.lower(F.btrim(text, F.lit(f" \t\r{_BYTE_ORDER_MARK}")))
        )

    def find_column_index(column: str) -> Column:
        matches = F.transform(
            "header", lambda name: is_one_of(name, header_aliases[column])
        )
        return (F.array_position(matches, True) - 1).cast("int").alias(column)

    layout = {"places": F.struct(*map(find_column_index, header_aliases))}
    fields = {
        column: _text(F.get("cells", F.col("places")[column]))
        for column in header_aliases
    }
    if keep_extras:
        layout["unknown"] = _find_extra_columns(
            [alias for aliases in header_aliases.values() for alias in aliases]
        )
        fields["extras"] = _build_extras_map()
    return (
        files_df.select(
            *metadata_cols, evaluate_once(_split_lines(content)).alias("lines")
        )
        .withColumn(
            "header", F.transform(_split_cells(F.get("lines", 0)), normalize_header)
        )
        .withColumns(layout)
        .select(
            *metadata_cols, *layout, F.posexplode("lines").alias("line_number", "line")
        )
        .filter(F.col("line_number") > 0)
        .withColumn("cells", evaluate_once(_split_cells(F.col("line"))))
        .withColumns(fields)
        .drop(*layout, "cells")
    )
