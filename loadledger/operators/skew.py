"""Skew handling for windows and joins, so that a hot key (one with very many rows) cannot overload a task.

Nearly every key has few rows, so pre-aggregating or salting all keys would shuffle the table twice for no
benefit. Instead, a counting pass detects the hot keys, and only their rows get the extra processing.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadledger.operators.rows import repeat_rows
from loadledger.runtime import broadcast_if_small, checkpointed, get_default_task_count

KEY_HASH = "_key_hash"
CROWD_ROWS = 200

_BUCKETS = 4096
_FLOOD_ROWS = 10_000
_ROWS_PER_TASK = 1_000_000


def _split_and_count_hot_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    bucket = F.pmod(F.xxhash64(*key), F.lit(_BUCKETS)).cast("int")
    histogram = rows.groupBy(bucket.alias("bucket")).count().toArrow().to_pydict()
    median_size = statistics.median(
        histogram["count"] + [0] * (_BUCKETS - len(histogram["count"]))
    )
    threshold = median_size + 20 * math.sqrt(median_size) + _FLOOD_ROWS
    hot_buckets = [
        bucket_id
        for bucket_id, size in zip(histogram["bucket"], histogram["count"])
        if size > threshold
    ]
    if not hot_buckets:
        return rows, None, sum(histogram["count"])
    return (
        rows.filter(~bucket.isin(hot_buckets)),
        rows.filter(bucket.isin(hot_buckets)),
        sum(histogram["count"]),
    )


def split_hot_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed rows and rows that may belong to a hot key (``None`` if there are none).

    Keys are hashed into a fixed number of buckets. Non-skewed keys are distributed evenly, so a bucket that is
    significantly larger than expected contains a hot key.
    """
    return _split_and_count_hot_keys(rows, key)[:2]


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition ``rows`` by ``key`` to a fixed target size, first reducing hot keys with ``pre_aggregate``."""
    rows, skewed_df, row_count = _split_and_count_hot_keys(rows, key)
    if skewed_df is not None:
        rows = rows.unionByName(pre_aggregate(skewed_df))
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_TASK),
    )
    return rows.repartition(num_partitions, *key)


def key_hash(key: Sequence[str]) -> Column:
    """Return the ``KEY_HASH`` column. Placed before a composite key, it lets a sort compare integers, not strings."""
    return F.xxhash64(*key).alias(KEY_HASH)


def repartition_for_key_window(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by ``key`` and add the hash column required by :func:`key_window`."""
    return rows.repartition(*key).select("*", key_hash(key))


def key_window(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``KEY_HASH`` and ``key``."""
    return Window.partitionBy(KEY_HASH, *key)


def prefilter_candidates(
    rows: DataFrame, key: Sequence[str], is_candidate: Callable[[WindowSpec], Column]
) -> DataFrame:
    """Cheaply prefilter ``rows`` before expensive work, keeping keys that satisfy ``is_candidate`` or may be hot."""
    non_skewed_df, skewed_df = split_hot_keys(rows, key)
    flagged_df = repartition_for_key_window(non_skewed_df, key).withColumn(
        "_passes", is_candidate(key_window(key))
    )
    candidates = flagged_df.filter("_passes").select(*rows.columns)
    return candidates if skewed_df is None else candidates.unionByName(skewed_df)


def _sort_merge_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    # Repartition explicitly: AQE sizes partitions by input and would coalesce a high-fan-out join into one task.
    left, right = (
        df.repartition(get_default_task_count(df.sparkSession), *key)
        for df in (left, right)
    )
    return left.join(right.hint("merge"), list(key), how)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    flood_rows: int = _FLOOD_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` on ``key`` to ``lookup_df``, which must have a bounded number of rows per key.

    Each hot key is salted into buckets of about ``flood_rows`` rows, and its ``lookup_df`` rows are replicated for
    every salt value.
    """
    num_salts = F.least(
        F.ceil(F.count("*") / flood_rows),
        F.lit(get_default_task_count(skewed_df.sparkSession)),
    ).alias("_shares")
    hot_keys = skewed_df.groupBy(*key).agg(num_salts).filter(F.col("_shares") > 1)
    if hot_keys.isEmpty():
        return skewed_df.join(lookup_df.hint("merge"), list(key), how)

    hot_keys = broadcast_if_small(hot_keys)
    num_salts = F.coalesce("_shares", F.lit(1))
    salted_df = skewed_df.join(hot_keys, list(key), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*skewed_df.columns), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, list(key), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _sort_merge_join(
        salted_df.drop("_shares"), replicated_df.drop("_shares"), [*key, "_salt"], how
    ).drop("_salt")


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, predicate: Column
) -> DataFrame:
    """Collapse duplicates, join with both sides salted into a grid of tiles, then filter and restore the duplicates."""
    sides = [checkpointed(df.groupBy(*df.columns).count()) for df in (left, right)]
    num_salts = F.least(
        F.ceil(F.count("*") / CROWD_ROWS),
        F.lit(get_default_task_count(left.sparkSession)),
    )
    left_salts, right_salts = (
        df.groupBy(KEY_HASH).agg(num_salts.alias(f"_strips{side}"))
        for side, df in enumerate(sides)
    )
    salt_counts = broadcast_if_small(left_salts.join(right_salts, KEY_HASH))

    def salt_and_replicate(side: int, other_side: int) -> DataFrame:
        return (
            sides[side]
            .join(salt_counts, KEY_HASH)
            .withColumn(
                f"_strip{side}",
                F.pmod(F.xxhash64(*sides[side].columns), F.col(f"_strips{side}")),
            )
            .withColumn(
                f"_strip{other_side}",
                F.explode(F.sequence(F.lit(0), F.col(f"_strips{other_side}") - 1)),
            )
            .withColumnRenamed("count", f"_copies{side}")
            .drop("_strips0", "_strips1")
        )

    joined = _sort_merge_join(
        salt_and_replicate(0, 1),
        salt_and_replicate(1, 0),
        [KEY_HASH, "_strip0", "_strip1", key],
    ).filter(predicate)
    pair_counts = joined.withColumn("_copies", F.col("_copies0") * F.col("_copies1"))
    return repeat_rows(
        pair_counts.drop("_strip0", "_strip1", "_copies0", "_copies1"), "_copies"
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    predicate: Column,
    check_skew: bool = True,
) -> DataFrame:
    """Inner join on column ``key`` and filter by ``predicate``, allowing any number of rows per key on both sides.

    Non-skewed keys use a regular join. A hot key's row pairs are distributed across tasks without dropping any. Set
    ``check_skew`` to false to skip counting when no key is known to exceed ``CROWD_ROWS`` rows after an earlier count.
    """
    sides = [df.select("*", key_hash([key])) for df in (left, right)]

    def join_unsalted(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(right_df.hint("merge"), [KEY_HASH, key]).filter(predicate)

    key_counts = (
        sides[0]
        .select(KEY_HASH)
        .union(sides[1].select(KEY_HASH))
        .groupBy(KEY_HASH)
        .count()
    )
    hot_keys = key_counts.filter(F.col("count") > CROWD_ROWS).select(KEY_HASH)
    if not check_skew or hot_keys.isEmpty():
        return join_unsalted(*sides).drop(KEY_HASH)
    hot_keys = broadcast_if_small(hot_keys)
    non_skewed_matches = join_unsalted(
        *(df.join(hot_keys, KEY_HASH, "left_anti") for df in sides)
    )
    skewed_matches = _tiled_join(
        *(df.join(hot_keys, KEY_HASH, "left_semi") for df in sides), key, predicate
    )
    return non_skewed_matches.unionByName(skewed_matches).drop(KEY_HASH)
