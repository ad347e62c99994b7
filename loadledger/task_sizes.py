"""Limit task size for shuffles that take no explicit partition count, such as aggregations and table writes."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}

_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def _build_partition_settings(
    spark: SparkSession, shuffle_parts: int
) -> dict[str, int]:
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        name: min(parse_bytes(spark.conf.get(name)), limit)
        for name, limit in _PARTITION_BYTE_LIMITS.items()
    }
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return settings | {_INITIAL_PARTITIONS_KEY: max(int(num_partitions), shuffle_parts)}


@contextmanager
def small_tasks(spark: SparkSession, shuffle_parts: int) -> Iterator[None]:
    """Temporarily use at least ``shuffle_parts`` initial shuffle partitions and a few compressed megabytes per task.

    Stricter session settings are preserved. The original settings are restored when the session's last active
    context exits.
    """
    with _lock:
        settings = _build_partition_settings(spark, shuffle_parts)
        _original_settings.setdefault(
            spark, {name: spark.conf.get(name, None) for name in settings}
        )
        _active_context_counts[spark] += 1
        for name, value in settings.items():
            spark.conf.set(name, str(value))
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for name, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)
