"""Export series as one date-ordered ``period,value`` CSV file each, and read such an export back.

A series lies in ``<folder>/series/kind=<kind>/shard=<number>/name=<encoded name>.<tag>/``. The name is
URL-encoded with ``~`` in place of ``%``, so that any name is a plain ASCII folder name. The tag, a hash of
the name, keeps ``Ab`` and ``AB`` apart on file systems that ignore case. A name too long for one folder
name continues in nested folders ``name2=``, ``name3=`` and so on.

There are about as many shards as series per shard, so no folder has to hold every series. Executors write,
list and read the files themselves: Spark's file source takes far longer over a small file than over its
lines, and keeps the list of all files in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.file_names import (
    MAX_FOLDER_NAME_LENGTH,
    UNUSED_LEVEL,
    encoded_name,
    exact_series_name,
    series_file_kind,
)
from loadledger.operators.series import repartition_by_series
from loadledger.sources.archives import SERIES_HEADERS
from loadledger.sources.csv_text import parse_csv
from loadledger.sources.folders import HadoopFileSystem
from loadledger.sources.text_files import list_files, overwrite_with_files, read_files


def _line(day: Column) -> Column:
    return F.concat_ws(
        "",
        day["period"].cast("string"),
        F.lit(","),
        day["value"].cast("string"),
        F.lit("\n"),
    )


def export_series(series: DataFrame, folder: str) -> None:
    """Write ``(kind, name, period, value)`` rows under ``folder``, in place of an earlier export."""
    encoded = encoded_name(F.col("name"))
    name_count, max_name_length = (
        series.select("name")
        .distinct()
        .agg(F.count("*"), F.max(F.length(encoded)))
        .first()
    )
    shard_count = math.isqrt(name_count) + 1
    levels = {
        "kind": F.url_encode("kind"),
        "shard": F.pmod(F.hash("name"), F.lit(shard_count)),
    }
    for level in range(math.ceil((max_name_length or 1) / MAX_FOLDER_NAME_LENGTH)):
        segment = F.substring(
            encoded, level * MAX_FOLDER_NAME_LENGTH + 1, MAX_FOLDER_NAME_LENGTH
        )
        levels[f"name{level + 1}" if level else "name"] = F.when(
            segment != "", segment
        ).otherwise(UNUSED_LEVEL)
    path = F.format_string(
        "".join(f"{level}=%s/" for level in levels) + "part-00000.csv", *levels.values()
    )
    lines = F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("period", "value"))), _line),
        "",
    )
    repartitioned = repartition_by_series(series, "kind", "name")
    files = repartitioned.groupBy("kind", "name").agg(
        F.concat(F.lit("period,value\n"), lines).alias("content")
    )
    overwrite_with_files(files.withColumn("file_path", path), f"{folder}/series")


def read_exported_series(spark: SparkSession, folder: str) -> DataFrame:
    """An export as ``(kind, name, period, value, line_number)``, the names recovered from the paths."""
    invalid_path_error = F.raise_error(
        F.concat(F.lit("Not a file of a series export: "), "path")
    )
    root = f"{folder}/series"
    if not HadoopFileSystem(spark, root).exists(root):
        raise FileNotFoundError(f"There is no series export at {folder}")
    visible_paths = list_files(spark, root).filter(
        ~F.col("file_path").rlike(r"(^|/)[_.]")
    )
    files = read_files(visible_paths, root).withColumn(
        "path", F.concat(F.lit(f"{root}/"), "file_path")
    )
    files = files.select(
        F.coalesce(series_file_kind("path"), invalid_path_error).alias("kind"),
        F.coalesce(exact_series_name("path"), invalid_path_error).alias("name"),
        F.col("content").cast("string"),
    )
    lines = parse_csv(files, SERIES_HEADERS)
    return lines.select(
        "kind",
        "name",
        F.col("period").cast("date"),
        F.col("value").cast("double"),
        "line_number",
    )
