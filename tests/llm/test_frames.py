"""Test the DataFrame helpers shared by the operators."""

from pyspark.sql import functions as F

from loadledger.llm import frames
from loadledger.llm.frames import salted_join, deduplicate_by_id
from tests.builders import rows_of
from tests.llm.corpora import documents


def test_deduplicate_by_id_drops_null_ids_and_keeps_max_text(spark):
    docs = documents(
        spark, [(None, "x"), (1, "a"), (1, "b"), (1, None), (2, None), (2, None)]
    )
    assert deduplicate_by_id(docs).columns == docs.columns
    assert rows_of(deduplicate_by_id(docs), "doc_id", "text") == [(1, "b"), (2, None)]


def test_salted_join_spreads_skewed_key_across_partitions_without_losing_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, NULLIF(id, 1)) AS key"
    )
    lookup_df = session.range(20_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 4000
    )


def test_overlapping_shuffle_cleanup_contexts_restore_original_config(spark):
    session = spark.newSession()
    session.conf.set(frames._SHUFFLE_CLEANUP, "false")
    first = frames._eager_shuffle_cleanup(session)
    second = frames._eager_shuffle_cleanup(session)
    conf_values = []
    for context in (first, second):
        context.__enter__()
    for context in (first, second):
        context.__exit__(None, None, None)
        conf_values.append(session.conf.get(frames._SHUFFLE_CLEANUP))
    assert conf_values == ["true", "false"]
