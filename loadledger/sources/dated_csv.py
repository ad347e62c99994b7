"""Read and write date-partitioned CSV (``<folder>/<column>=<date>/``) for tools that cannot read the store."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadledger.functions.columns import array_literal, get_last_map_value
from loadledger.operators.rows import stack
from loadledger.runtime import checkpointed, run_in_parallel, get_default_task_count
from loadledger.sources.csv_text import parse_csv
from loadledger.sources.folders import HadoopFileSystem

# Standard CSV options that preserve text exactly and represent null as an empty cell.
_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}
# Column limit of common spreadsheet applications.
_MAX_COLUMNS = 16_384
_FILE_BYTES = 32 << 20


def _overwrite_date_partitions(
    partitioned_df: DataFrame,
    folder: str,
    day_column: str,
    empty_dates: Iterable[date],
    header: bool,
) -> None:
    writer = partitioned_df.write.partitionBy(day_column).mode("overwrite")
    writer.options(
        **_FORMAT | {"header": header}, emptyValue="", partitionOverwriteMode="dynamic"
    ).csv(folder)
    empty_writer = (
        partitioned_df.limit(0)
        .write.partitionBy(day_column)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    partitions_to_truncate = {f"{day_column}={day}" for day in empty_dates}
    for name in partitions_to_truncate.intersection(
        HadoopFileSystem(partitioned_df.sparkSession, folder).names(folder)
    ):
        empty_writer.csv(f"{folder}/{name}")


def write_dated_csv(
    rows: DataFrame, folder: str, day_column: str, empty_dates: Iterable[date] = ()
) -> None:
    """Overwrite the date partitions in ``rows`` and truncate those in ``empty_dates``, leaving others unchanged."""
    _overwrite_date_partitions(
        rows.hint("rebalance", day_column), folder, day_column, empty_dates, header=True
    )


def _plan_output_files(
    spark: SparkSession, sizes: dict[date, int], day_column: str
) -> tuple[DataFrame, int]:
    """Return each date's file count (``files``) and starting task offset (``first``), plus the total task count."""
    plan, file_offset = [], 0
    for day, size in sorted(sizes.items()):
        plan.append(
            {
                day_column: day,
                "first": file_offset,
                "files": math.ceil(size / _FILE_BYTES),
            }
        )
        file_offset += plan[-1]["files"]
    plan_rows = F.inline(
        array_literal(plan, f"struct<{day_column}:date,first:int,files:int>")
    )
    num_tasks = max(
        get_default_task_count(spark), math.ceil(sum(sizes.values()) / _FILE_BYTES)
    )
    return spark.range(1, numPartitions=1).select(plan_rows), num_tasks


def write_wide_csv(
    rows: DataFrame, folder: str, day_column: str, replaced_dates: Iterable[date] = ()
) -> None:
    """Like :func:`write_dated_csv`, but flatten the ``extras`` map into one column per key, preserving key names exactly.

    Partitions in ``replaced_dates`` with no data in ``rows`` are truncated. Map keys may collide as Spark column names,
    so the header is written as a data row: each file for a date is written by a separate task, which sorts it first.
    """
    spark = rows.sparkSession
    fixed_cols = [name for name in rows.columns if name not in (day_column, "extras")]
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    extra_keys = (
        rows.select(F.explode(F.map_keys("extras"))).distinct().limit(_MAX_COLUMNS)
    )
    sizes = rows.groupBy(day_column).agg(
        F.sum(F.octet_length(F.struct(*fixed_cols, "extras").cast("string"))),
        F.count("*"),
    )
    extra_keys, sizes = run_in_parallel(spark, extra_keys.collect, sizes.collect)
    extra_keys = sorted(name for (name,) in extra_keys)
    if len(fixed_cols + extra_keys) > _MAX_COLUMNS:
        raise ValueError(
            f"These rows have more different fields than the {_MAX_COLUMNS} columns of a CSV file"
        )
    sizes = {day: size + count * len(extra_keys) for day, size, count in sizes}

    plan_df, num_tasks = _plan_output_files(spark, sizes, day_column)
    cells = [
        *(F.col(name).cast("string") for name in fixed_cols),
        *(get_last_map_value("extras", name) for name in extra_keys),
    ]
    records_df = rows.join(F.broadcast(plan_df), day_column).withColumn(
        "file", F.pmod(F.xxhash64("row"), "files")
    )
    headers_df = plan_df.withColumn(
        "file", F.explode(F.sequence(F.lit(0), F.col("files") - 1))
    )
    task_id = ((F.col("first") + F.col("file")) % num_tasks).cast("int").alias("task")
    line_dfs = (
        df.select(
            day_column,
            task_id,
            F.lit(order).alias("order"),
            *(value.alias(f"c{i}") for i, value in enumerate(values)),
        )
        for order, (df, values) in enumerate(
            [(headers_df, map(F.lit, fixed_cols + extra_keys)), (records_df, cells)]
        )
    )
    partitioned_df = (
        stack(*line_dfs)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(day_column, "order")
    )
    _overwrite_date_partitions(
        partitioned_df.drop("task", "order"),
        folder,
        day_column,
        set(replaced_dates) - sizes.keys(),
        header=False,
    )


def read_dated_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_dated_csv` from ``folder``, taking the date from the partition paths."""
    return (
        spark.read.schema(schema)
        .options(**_FORMAT, multiLine=True)
        .csv(folder)
        .select(schema.names)
    )


def read_wide_csv(
    spark: SparkSession, folder: str, schema: StructType, day_column: str
) -> DataFrame:
    """Read the output of :func:`write_wide_csv` using each file's own header. Empty cells are omitted from ``extras``."""
    partition_date = F.regexp_extract(
        "_metadata.file_path", r"=([^/]*)/[^/]*\z", 1
    ).alias(day_column)
    files_df = spark.read.text(folder, wholetext=True).select(
        F.col("value").alias("content"), partition_date
    )
    header_aliases = {
        name: (name,) for name in schema.names if name not in (day_column, "extras")
    }
    lines_df = parse_csv(files_df, header_aliases, keep_extras=True, exact_headers=True)
    return lines_df.select(
        *(F.col(field.name).cast(field.dataType.simpleString()) for field in schema)
    )
