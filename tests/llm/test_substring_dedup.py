"""Test substring deduplication against a brute-force reference that stores every sliding window in a set."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.llm import substring_dedup
from loadledger.llm.frames import select_id_and_text
from loadledger.llm.suffix_array import longest_previous_factors
from tests.builders import rows_of
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    documents,
    prose,
)

COMMON_LINE = "the line that many documents have, each in its own context"


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 4))
def test_longest_previous_factors_match_the_definition(text, min_length):
    suffixes = np.array(
        [
            list(text[start:].encode().ljust(len(text), b"\0"))
            for start in range(len(text))
        ],
        np.uint8,
    )
    factors = [
        max((len(commonprefix([text[a:], text[b:]])) for a in range(b)), default=0)
        for b in range(len(text))
    ]
    actual = longest_previous_factors(suffixes, np.arange(len(text)), min_length)
    assert actual.tolist() == [
        factor if factor >= min_length else 0 for factor in factors
    ]


def corpus():
    rng = random.Random(0)
    source = prose("source", 500)
    texts = EDGE_CASE_TEXTS | {
        900: "ab" * 40_000,
        901: "ba" * 100,
        902: "\0" * 70,
        903: "\0" * 60,
    }
    texts[904] = EDGE_CASE_TEXTS[2**40][999:]
    for doc_id in rng.sample(range(800), 300):
        excerpts = (
            source[start:][: rng.choice([20, 44, 48, 60, 300])]
            for start in rng.sample(range(len(source)), 3)
        )
        texts[doc_id] = prose(doc_id, 9).join(
            [*excerpts, f"{doc_id}{COMMON_LINE[: 38 + doc_id % 21]}{doc_id}"]
        )
    return texts


def test_keeps_first_occurrence_and_respects_min_length_boundary(spark):
    passage = "".join(map(chr, range(65, 115)))
    texts = {
        1: f"{passage}-{passage}",
        2: f"({passage[1:]})",
        3: f"<{passage}{passage}>",
    }
    texts |= {4: passage[:25], 5: passage[25:]}
    actual = rows_of(
        substring_dedup.remove_repeated_passages(documents(spark, texts)),
        "doc_id",
        "removed",
        "kept",
    )
    assert actual == [
        (3, [(1, 101)], b"<>") if doc_id == 3 else (doc_id, [], text.encode())
        for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize(
    ("min_length", "sizes"),
    [(50, {}), (50, {"bucket_bytes": 30_000, "fan_out": 4}), (8, {}), (101, {})],
)
def test_matches_brute_force_with_single_or_multi_stage_shuffle(
    spark, monkeypatch, min_length, sizes
):
    monkeypatch.setattr(substring_dedup, "_CUT_BYTES", 70_001)
    docs = documents(spark, [*corpus().items(), *NULL_AND_DUPLICATE_ID_ROWS])
    actual = rows_of(
        substring_dedup.remove_repeated_passages(docs, min_length, **sizes)
    )
    assert actual == remove_repeated_substrings(corpus(), min_length)


def test_partitioning_hot_anchors_by_window_matches_brute_force(spark):
    texts = {
        n: f"{prose(n % 2900, 6)} {COMMON_LINE[:40]} {prose(-n, 6)}"
        for n in range(3000)
    }
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    docs = documents(session, texts)
    assert (
        len(
            substring_dedup._find_hot_anchors(
                select_id_and_text(docs), 50, fragments_per_bucket=1000
            )
        )
        > 0
    )
    assert rows_of(
        substring_dedup.remove_repeated_passages(docs)
    ) == remove_repeated_substrings(texts, 50)


def test_empty_input_returns_no_rows(spark):
    assert substring_dedup.remove_repeated_passages(documents(spark, [])).count() == 0
