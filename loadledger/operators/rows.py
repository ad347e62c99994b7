"""Generic row-level DataFrame helpers with no domain logic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import ColumnOrName
from loadledger.runtime import get_default_task_count

_REPEATS_PER_ROW = 10_000


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming rows, adding an ``is_incoming`` flag."""
    return stack(
        stored.withColumn("is_incoming", F.lit(False)),
        incoming.withColumn("is_incoming", F.lit(True)),
    )


def keep_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the latest row by ``order_by`` and treating nulls as oldest.

    Spark also applies the window group limit before the shuffle, so each task emits only one row for a hot key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, order_by))
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``, distributing large counts across tasks."""
    chunk_offset = F.explode(
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_REPEATS_PER_ROW))
    )
    chunk_size = F.least(
        F.col(count_col) - F.col("_done"), F.lit(_REPEATS_PER_ROW)
    ).cast("int")
    return (
        df.withColumn("_done", chunk_offset)
        .repartition(get_default_task_count(df.sparkSession), *df.columns, "_done")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count_col, "_done", "_copy")
    )


def distinct_days(df: DataFrame, date_col: ColumnOrName) -> list[date]:
    """Collect a column's distinct dates into a sorted list. With at most one entry per calendar day, it stays small."""
    return df.agg(F.sort_array(F.collect_set(date_col))).first()[0]
