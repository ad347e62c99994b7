"""Parse and build the paths of snapshot and series CSV files. Unrecognised paths parse to null.

A series is stored at ``<kind>/<name>.csv`` or, in the encoded layout, under
``series/kind=<kind>/shard=<number>/name=<encoded name>/``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.functions.columns import ColumnOrName
from loadledger.functions.parsing import parse_day

MAX_FOLDER_NAME_LENGTH = 200
# Placeholder for the partition levels that a short name does not use. Encoded names never contain "@".
UNUSED_LEVEL = "@"

_SNAPSHOT_FILE_PATTERN = r"(?:^|/)raw_(\d{4}-\d{2}-\d{2})\.csv\z"
_SERIES_FILE_PATTERN = r"^(timezone|respondent)/([^/]+)\.csv\z"
_ENCODED_FILE_PATTERN = (
    r"(?:^|/)kind=(timezone|respondent)/shard=\d+((?:/name\d*=[^/]*)+)/[^/]+\.csv\z"
)
_MAX_FILE_NAME_BYTES = 255


def _extract_group(path: ColumnOrName, pattern: str, index: int) -> Column:
    return F.nullif(F.regexp_extract(path, pattern, index), F.lit(""))


def snapshot_file_date(path: ColumnOrName) -> Column:
    """Extract the date from a snapshot file name."""
    return parse_day(_extract_group(path, _SNAPSHOT_FILE_PATTERN, 1))


def encoded_name(name: Column) -> Column:
    """URL-encode a name as ASCII with ``~`` for ``%``, adding a hash suffix to avoid case-insensitive collisions."""
    escaped = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    return F.concat(
        F.translate(escaped, "%", "~"), F.lit("."), F.substring(F.md5(name), 1, 8)
    )


def _decoded_name(path: ColumnOrName) -> Column:
    name_with_hash = F.regexp_replace(
        _extract_group(path, _ENCODED_FILE_PATTERN, 2), rf"/name\d*=|{UNUSED_LEVEL}", ""
    )
    return F.url_decode(
        F.translate(F.regexp_replace(name_with_hash, r"\.\w+\z", ""), "~", "%")
    )


def series_file_kind(path: ColumnOrName) -> Column:
    """Extract the kind, ``timezone`` or ``respondent``, from a series file path."""
    return F.coalesce(
        _extract_group(path, _SERIES_FILE_PATTERN, 1),
        _extract_group(path, _ENCODED_FILE_PATTERN, 1),
    )


def exact_series_name(path: ColumnOrName) -> Column:
    """Extract the series name, stripping only the final ``.csv``. Names are decoded only in the encoded layout."""
    return F.coalesce(
        _extract_group(path, _SERIES_FILE_PATTERN, 2), _decoded_name(path)
    )


def series_file_name(path: ColumnOrName) -> Column:
    """Like :func:`exact_series_name`, but strip every ``.csv``, so an archive's ``A.csv.csv`` is series ``A``."""
    return F.coalesce(
        F.replace(_extract_group(path, _SERIES_FILE_PATTERN, 2), F.lit(".csv")),
        _decoded_name(path),
    )


def _literal_path(kind: Column, name: Column) -> Column:
    """Return ``<kind>/<name>.csv``, or null if ``name`` is not valid as a file name."""
    is_valid_name = F.octet_length(name).between(
        1, _MAX_FILE_NAME_BYTES - len(".csv")
    ) & ~name.rlike(r"[/\x00]")
    return F.when(is_valid_name, F.concat(kind, F.lit("/"), name, F.lit(".csv")))


def series_file_path(kind: Column, name: Column) -> Column:
    """Return the path for a new series: literal if the name round-trips through both name parsers, else encoded."""
    name_dirs = F.regexp_replace(
        encoded_name(name), f".{{1,{MAX_FOLDER_NAME_LENGTH}}}", "/name=$0"
    )
    encoded_path = F.concat(
        F.lit("series/kind="), kind, F.lit("/shard=0"), name_dirs, F.lit("/series.csv")
    )
    return F.coalesce(
        F.when(~name.contains(".csv"), _literal_path(kind, name)), encoded_path
    )


def possible_series_paths(kind: Column, name: Column) -> Column:
    """Return the candidate paths for a series in a working folder: its literal path and :func:`series_file_path`."""
    return F.array_distinct(
        F.array_compact(
            F.array(_literal_path(kind, name), series_file_path(kind, name))
        )
    )
