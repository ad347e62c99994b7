"""Read all or selected series from a working folder of ``<kind>/<name>.csv`` files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.columns import array_literal
from loadledger.functions.file_names import (
    exact_series_name,
    possible_series_paths,
    series_file_kind,
)
from loadledger.operators.rows import keep_latest
from loadledger.operators.series import select_kind
from loadledger.runtime import checkpointed
from loadledger.sources.archives import parse_series_files
from loadledger.sources.folders import HadoopFileSystem
from loadledger.sources.text_files import list_files, read_files

SERIES = ["kind", "name"]

# The length of a series is bounded by its date range, so this limits the rows sorted per task.
_SERIES_PER_TASK = 1024


def _candidate_paths() -> Column:
    return possible_series_paths(F.col("kind"), F.col("name"))


def with_series_names(files: DataFrame) -> DataFrame:
    """Filter to series files and add the ``kind`` and ``name`` parsed from ``file_path``."""
    key_columns = {
        "kind": series_file_kind("file_path"),
        "name": exact_series_name("file_path"),
    }
    return files.withColumns(key_columns).dropna(subset="kind")


def look_up_files(series: DataFrame, folder: str) -> DataFrame:
    """Read ``(file_path, content)`` for the given ``(kind, name)`` rows. Paths are computed to avoid a file listing."""
    paths = (
        series.select(*SERIES)
        .distinct()
        .select(F.explode(_candidate_paths()).alias("file_path"))
    )
    return read_files(paths, folder, missing_ok=True)


def _days_in(files: DataFrame, series_count: int) -> DataFrame:
    """Parse series files, keeping the last line per period and preferring working files over exports in the folder."""
    lines = parse_series_files(files, exact_series_name).dropna(subset="period")
    lines = lines.withColumn(
        "is_working", F.array_contains(_candidate_paths(), F.col("file_path"))
    )
    task_count = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(series_count / _SERIES_PER_TASK),
    )
    deduplicated = keep_latest(
        lines.repartition(task_count, *SERIES),
        [*SERIES, "period"],
        ["is_working", "file_path", "line_number"],
    )
    return deduplicated.select(*SERIES, "period", "value", "line_number")


def read_series_folder(
    spark: SparkSession, folder: str, kind: str | None = None
) -> DataFrame:
    """``(kind, name, period, value, line_number)`` of one ``kind`` or of both. No other file is opened."""
    paths = with_series_names(list_files(spark, folder))
    paths = checkpointed(paths.filter(F.col("kind") == kind) if kind else paths)
    return _days_in(read_files(paths, folder), paths.count())


def read_series_table(
    spark: SparkSession, folder: str, kind: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read the series of one ``kind``, keyed by a column of that name. If ``names`` is given, read only their files."""
    if not HadoopFileSystem(spark, folder).exists(folder):
        raise FileNotFoundError(f"There is no folder of series files at {folder}")
    if names is None:
        return select_kind(read_series_folder(spark, folder, kind), kind)
    key_columns = F.lit(kind).alias("kind"), F.explode(
        array_literal(names, "string")
    ).alias("name")
    return select_kind(
        _days_in(
            look_up_files(spark.range(1, numPartitions=1).select(*key_columns), folder),
            len(names),
        ),
        kind,
    )
