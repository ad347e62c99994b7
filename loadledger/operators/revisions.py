"""Compare consecutive snapshots row by row to detect the publisher's revisions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.columns import array_literal
from loadledger.operators.key_filter import probably_among
from loadledger.operators.rows import union_with_incoming
from loadledger.operators.series import finite_values
from loadledger.operators.skew import (
    CROWD_ROWS,
    KEY_HASH,
    many_to_many_join,
    key_hash,
    salted_join,
)
from loadledger.runtime import (
    BROADCAST_ROWS,
    broadcast_if_small,
    checkpointed,
    checkpointed_with,
    estimate_task_count,
)
from loadledger.schemas import OBSERVATION_KEY
from loadledger.task_sizes import small_tasks

SnapshotPair = tuple[date, date]

_SIDES = ("old", "new")


def neighbouring_pairs(snapshot_dates: Iterable[date]) -> list[SnapshotPair]:
    """Return consecutive distinct snapshot dates as ``(previous date, date)`` pairs."""
    return list(pairwise(sorted(set(snapshot_dates))))


def pair_table(spark: SparkSession, pairs: Sequence[SnapshotPair]) -> DataFrame:
    """Convert ``pairs`` to a ``(previous_date, revision_date)`` table. At most one row per day, so safe to broadcast."""
    rows = [{"previous_date": older, "revision_date": newer} for older, newer in pairs]
    pairs_literal = array_literal(rows, "struct<previous_date:date,revision_date:date>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(pairs_literal))


def previous_snapshot(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return the latest snapshot before ``as_of``, or an empty DataFrame if there is none."""
    previous_date = (
        snapshots.filter(F.col("snapshot_date") < as_of)
        .agg(F.max("snapshot_date"))
        .first()[0]
    )
    return snapshots.filter(F.col("snapshot_date") == previous_date)


def _select_comparable_rows(snapshots: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select rows with finite values. Any ``extras`` column is serialised to JSON, as Spark cannot group by a map."""
    extras = (
        [F.to_json("extras").alias("extras")] if "extras" in snapshots.columns else []
    )
    return finite_values(snapshots).select(
        "snapshot_date", *OBSERVATION_KEY, "value", "note", *extras, *passthrough_cols
    )


def _filter_changed_keys(rows: DataFrame, readings: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``rows`` of keys with more than one distinct value, and the largest row count among those keys.

    Most keys never change, so they are filtered out before the join. Changes are detected in ``readings``, which need
    only a key hash and a value and are aggregated map-side, even for hot keys. If there are too many changed keys to
    broadcast, a probabilistic filter is used instead. Its few false positives yield no revisions, so removing them
    is worth a shuffle only if one could be a hot key.
    """
    row_count = F.col("size")
    has_changed = F.col("varies")
    agg_exprs = F.count("*").alias("size"), (F.min("value") != F.max("value")).alias(
        "varies"
    )
    keys = (
        finite_values(readings)
        .groupBy(KEY_HASH)
        .agg(*agg_exprs)
        .filter(has_changed | (row_count > CROWD_ROWS))
    )
    metrics = F.array(
        F.count_if(has_changed),
        F.coalesce(F.max(F.when(has_changed, row_count)), F.lit(0)),
        F.count_if(~has_changed),
    )
    # A task holds every key it reads in memory, and a default-sized split with tens of millions of keys would spill.
    with small_tasks(readings.sparkSession, estimate_task_count(readings)):
        keys, (num_changed_keys, max_rows_per_key, num_unchanged_hot_keys) = (
            checkpointed_with(keys, metrics)
        )
    hashed_df = rows.select("*", key_hash(OBSERVATION_KEY))
    keys = keys.filter(has_changed).select(KEY_HASH)
    if num_changed_keys <= BROADCAST_ROWS:
        changed_df = hashed_df.join(F.broadcast(keys), KEY_HASH)
    elif not num_unchanged_hot_keys:
        changed_df = probably_among(hashed_df, keys, num_changed_keys)
    else:
        candidates = probably_among(hashed_df, keys, num_changed_keys).withColumn(
            "row", F.monotonically_increasing_id()
        )
        changed_df = salted_join(candidates, keys, [KEY_HASH])
    return checkpointed(changed_df.select(rows.columns)), max_rows_per_key


def _matches(
    rows: DataFrame, pairs: Sequence[SnapshotPair], keep: Column, may_crowd: bool = True
) -> DataFrame:
    """Join the comparable rows of each snapshot pair on the observation key and filter by the ``keep`` predicate."""
    fields = [
        name for name in rows.columns if name not in ("snapshot_date", *OBSERVATION_KEY)
    ]
    join_key = F.struct("revision_date", *OBSERVATION_KEY).alias("key")
    old_cols, new_cols = (
        [F.col(name).alias(f"{name}_{side}") for name in fields] for side in _SIDES
    )
    pairs_df = F.broadcast(pair_table(rows.sparkSession, pairs))
    old_df = rows.withColumnRenamed("snapshot_date", "previous_date").join(
        pairs_df, "previous_date"
    )
    new_df = rows.withColumnRenamed("snapshot_date", "revision_date")
    sides = old_df.select(join_key, "previous_date", *old_cols), new_df.select(
        join_key, *new_cols
    )
    matches = many_to_many_join(*sides, "key", keep, may_crowd).select(
        "key.revision_date",
        "previous_date",
        *(f"key.{name}" for name in OBSERVATION_KEY),
        *(f"{name}_{side}" for name in fields for side in _SIDES),
    )
    extras = [f"extras_{side}" for side in _SIDES if "extras" in fields]
    return matches.withColumns(
        {name: F.from_json(name, "map<string,string>") for name in extras}
    )


def match_snapshots(snapshots: DataFrame, pairs: Sequence[SnapshotPair]) -> DataFrame:
    """Inner join each snapshot pair on the observation key, suffixing the compared columns with ``_old`` and ``_new``.

    These columns are ``value``, ``note`` and, if present, ``extras``. All types are included and the join is null-safe.
    Rows without a finite value are excluded, and duplicate keys produce every combination of old and new rows.
    """
    return _matches(_select_comparable_rows(snapshots), pairs, F.lit(True))


def detect_revisions(
    snapshots: DataFrame, pairs: Sequence[SnapshotPair] | None = None
) -> DataFrame:
    """Return the rows of :func:`match_snapshots` whose values differ by any amount.

    By default, all consecutive snapshots are compared. The snapshots are scanned twice: to find the changed keys, and
    to read their rows. The first scan also collects the snapshot dates and the largest row count of any changed key.
    """
    readings = snapshots.select(key_hash(OBSERVATION_KEY), "value", "snapshot_date")
    dates_observation = Observation()
    if pairs is None:
        readings = readings.observe(
            dates_observation, F.collect_set("snapshot_date").alias("dates")
        )
    changed_df, max_rows_per_key = _filter_changed_keys(
        _select_comparable_rows(snapshots), readings
    )
    if pairs is None:
        # Adaptive query execution (AQE) eliminates an empty stage along with its observed metrics.
        pairs = (
            neighbouring_pairs(dates_observation.get["dates"])
            if max_rows_per_key
            else []
        )
    return _matches(
        changed_df,
        pairs,
        F.col("value_old") != F.col("value_new"),
        max_rows_per_key > CROWD_ROWS,
    )


def added_revisions(
    stored: DataFrame, incoming: DataFrame, pairs: Sequence[SnapshotPair]
) -> DataFrame:
    """Return the new revisions introduced by appending ``incoming`` to ``stored``.

    Stored rows are shuffled only if their key appears in ``incoming``.
    """
    incoming_keys = broadcast_if_small(
        finite_values(incoming).select(key_hash(OBSERVATION_KEY))
    )
    affected_df = stored.select("*", key_hash(OBSERVATION_KEY)).join(
        incoming_keys, KEY_HASH, "left_semi"
    )
    comparable = checkpointed(
        _select_comparable_rows(
            union_with_incoming(affected_df, incoming), "is_incoming"
        )
    )
    changed_df, max_rows_per_key = _filter_changed_keys(
        comparable, comparable.select(key_hash(OBSERVATION_KEY), "value")
    )
    is_added = (F.col("value_old") != F.col("value_new")) & (
        F.col("is_incoming_old") | F.col("is_incoming_new")
    )
    return _matches(changed_df, pairs, is_added, max_rows_per_key > CROWD_ROWS).drop(
        "is_incoming_old", "is_incoming_new"
    )
