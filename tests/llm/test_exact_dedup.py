"""Test exact deduplication against a pure-Python reference implementation."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loadledger.llm import exact_dedup
from tests.builders import rows_of
from tests.llm.brute_force import lower_ascii
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    documents,
    prose,
)

TEXTS = EDGE_CASE_TEXTS | {
    n: "a third of ALL rows" if n % 3 == 0 else prose(n % 700, 5) for n in range(900)
}
TEXTS |= {1000: "é", 1001: "É", 1002: "one "}


def expected_rows():
    normalized = {doc_id: lower_ascii(text) for doc_id, text in TEXTS.items()}
    groups = {
        doc_id: [other_id for other_id in normalized if normalized[other_id] == text]
        for doc_id, text in normalized.items()
    }
    return sorted(
        (d, max(g), len(g), d == max(g), sha256(normalized[d].encode()).digest())
        for d, g in groups.items()
    )


@pytest.mark.parametrize("max_filter_bytes", [8, exact_dedup.MAX_FILTER_BYTES])
def test_duplicate_groups_are_exact_regardless_of_filter_saturation(
    spark, max_filter_bytes
):
    docs = documents(spark, [*TEXTS.items(), *NULL_AND_DUPLICATE_ID_ROWS])
    assert (
        rows_of(exact_dedup.mark_exact_duplicates(docs, max_filter_bytes))
        == expected_rows()
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(spark, [*TEXTS.items(), *NULL_AND_DUPLICATE_ID_ROWS])
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (doc_id, TEXTS[doc_id])
        for doc_id, _, _, is_canonical, _ in expected_rows()
        if is_canonical
    ]


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    digests = spark.range(20_100, numPartitions=5).selectExpr(
        "id", "unhex(sha2(string(id % 20000), 256)) AS digest"
    )
    candidates_df = digests.filter(
        exact_dedup._build_duplicate_predicate(digests, exact_dedup.MAX_FILTER_BYTES)(
            F.col("digest")
        )
    )
    candidate_ids = {row_id for (row_id,) in candidates_df.select("id").collect()}
    assert (
        candidate_ids >= {*range(100), *range(20_000, 20_100)}
        and len(candidate_ids) < 260
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.mark_exact_duplicates(documents(spark, [])).count() == 0
