"""Distributed ranking of high-cardinality names. No single task holds all the names of a group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import array_literal
from loadledger.runtime import checkpointed
from loadledger.schemas import OTHERS, TOP_N

_RANKING_SALTS = 512


def with_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a global, 1-based ``row_number``, sorted ascending by ``order_by``.

    Rows are range-partitioned and sorted, numbered within each partition, then offset by the sizes of
    the preceding partitions. The checkpoint pins the sampled range bounds, so task retries are consistent.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = checkpointed(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_cols)
    )
    stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    for (partition_id, first_id, _), rows_before in zip(
        stats, accumulate((size for _, _, size in stats), initial=0)
    ):
        offsets[partition_id] = rows_before + 1 - first_id
    row_number = F.col("_row") + array_literal(offsets, "bigint")[F.col("_range")]
    return sorted_df.select(*df.columns, row_number.alias("row_number"))


def with_position(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` per ``within`` group, sorted ascending by ``order_by``. Groups can be of any size."""
    # Checkpoint first: a recomputed float sum can differ in its last bit and cross a range partition boundary.
    numbered = with_row_number(checkpointed(df), [*within, *order_by])
    position = F.col("row_number")
    if within:
        numbered = numbered.join(
            numbered.groupBy(*within).agg(F.min(position).alias("_start")), list(within)
        )
        position = position - F.col("_start") + 1
    return numbered.select(*df.columns, position.cast("int").alias("position"))


def top_n_totals(totals: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the ``top_n`` largest ``(name, total)`` rows with their ``position``, breaking ties by ascending name."""
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("total")).alias("rank"), "name", "total"))
    )
    return (
        totals.orderBy(F.desc("total"), "name")
        .limit(top_n)
        .agg(ranked.alias("ranked"))
        .select(F.posexplode("ranked").alias("index", "leader"))
        .select((F.col("index") + 1).alias("position"), "leader.name", "leader.total")
    )


def _collapse_others(totals: DataFrame, within: Sequence[str], top_n: int) -> DataFrame:
    """Keep each group's ``top_n`` named rows and sum the rest into one row with a null name."""
    position = F.row_number().over(
        Window.partitionBy(*within).orderBy(F.isnull("name"), F.desc("total"), "name")
    )
    is_top_n = (F.col("position") <= top_n) & F.col("name").isNotNull()
    return (
        totals.withColumn("position", position)
        .groupBy(
            *within,
            F.when(is_top_n, F.col("position")).otherwise(top_n + 1).alias("position"),
            F.when(is_top_n, F.col("name")).alias("name"),
        )
        .agg(F.sum("total").alias("total"))
    )


def top_n_with_others(
    totals: DataFrame, within: Sequence[str], top_n: int = TOP_N
) -> DataFrame:
    """Return each group's ``top_n`` largest ``(name, total)`` rows, plus a remainder row with a null name.

    Each group is first reduced within salted buckets, so the final ranking processes a bounded number of rows.
    The remainder is summed directly rather than derived by subtraction, so a zero remainder is exactly 0.
    """
    salted = totals.withColumn(
        "_salt", F.pmod(F.xxhash64("name"), F.lit(_RANKING_SALTS))
    )
    return _collapse_others(
        _collapse_others(salted, [*within, "_salt"], top_n), within, top_n
    )


def with_shares(ranked_totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``share_pct`` to the top-N and remainder rows, as a percentage of each group's displayed total.

    The remainder is labelled ``Others`` and included only if it is positive.
    """
    displayed = ranked_totals.filter(F.col("name").isNotNull() | (F.col("total") > 0))
    entry = F.struct(
        "position", F.coalesce("name", F.lit(OTHERS)).alias("name"), "total"
    )
    return (
        displayed.groupBy(*within)
        .agg(F.collect_list(entry).alias("pieces"), F.sum("total").alias("whole"))
        .select(*within, F.inline("pieces"), "whole")
        .withColumn("share_pct", F.try_divide(100 * F.col("total"), "whole"))
        .drop("whole")
    )
