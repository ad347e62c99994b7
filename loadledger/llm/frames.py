"""DataFrame helpers shared by the text operators: input normalisation, materialisation and skew-tolerant joins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.runtime import new_temp_folder, register_pickle_by_value

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 16 << 20
_HOT_KEYS = 20_000
_ROWS_PER_SALT = 128
_BROADCAST_IDS = 1_000_000
_BROADCAST_KEYS = 150_000

_cleanup_lock = Lock()
_cleanup_settings: dict[str, list[str]] = defaultdict(list)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)`` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one row per non-null id, as required by all operators that reference rows by id.

    Rows with a null id cannot be referenced and are dropped. Rows that share an id are treated as one document, and
    the row whose text sorts last is kept. The initial check for duplicates shuffles only the ids.
    """
    rows = rows.filter(F.col(id_column).isNotNull())
    if (
        rows.select(F.col(id_column).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .count()
        == 0
    ):
        return rows
    max_text_row = F.max_by(F.struct("*"), text_or_empty(text_column)).alias("row")
    return rows.groupBy(F.col(id_column).alias("id")).agg(max_text_row).select("row.*")


def map_batches(rows: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, without requiring this package to be installed on the executors."""
    register_pickle_by_value()
    return rows.mapInArrow(lambda batches: function(batches), schema)


def column_function(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF, marked nondeterministic so the optimizer never duplicates the costly call."""
    register_pickle_by_value()
    return F.arrow_udf(
        lambda values: function(values), return_type
    ).asNondeterministic()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup. With concurrent threads, the last to exit restores the original setting."""
    with _cleanup_lock:
        previous_settings = _cleanup_settings[spark._jsparkSession.sessionUUID()]
        previous_settings.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_settings.pop())


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, so the result survives executor loss.

    The upstream shuffle files will not be read again, so Spark is configured to delete them immediately.
    """
    spark = rows.sparkSession
    path = new_temp_folder(spark, label)
    with _eager_shuffle_cleanup(spark):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a materialised table of fixed-width rows and hint a broadcast join if small, else a sort-merge join."""
    return F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids.hint("merge")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one to ``table`` on ``key``, salting hot keys to handle skew.

    Rows with a hot key are salted by a hash of ``salt_by``, and the matching ``table`` row is replicated per salt.
    The number of hot keys is capped so they can be broadcast; any key beyond the cap accounts for at most 1/20,000
    of the rows. ``rows`` is scanned twice unless ``counts`` provides each key's ``count``.
    """
    num_salts = F.least(
        F.ceil(F.col("count") / _ROWS_PER_SALT),
        F.lit(2 * shuffle_partitions(rows.sparkSession)),
    )
    frequent_keys = (rows.groupBy(key).count() if counts is None else counts).filter(
        F.col("count") > _ROWS_PER_SALT
    )
    hot_keys = F.broadcast(
        frequent_keys.orderBy(F.desc("count"), key)
        .limit(_HOT_KEYS)
        .select(key, num_salts.alias("_salts"))
    )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )


def broadcast_or_salted_join(
    rows: DataFrame, key_counts: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``key_counts`` to avoid a shuffle if it is small; otherwise use :func:`salted_join`.

    ``key_counts`` must be a materialised table of a few fixed-width columns, including each key's row ``count``.
    """
    if key_counts.count() <= _BROADCAST_KEYS:
        return rows.join(F.broadcast(key_counts), key, how)
    return salted_join(rows, key_counts, key, salt_by, how, counts=key_counts)
