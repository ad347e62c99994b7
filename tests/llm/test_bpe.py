"""Test byte-pair encoding against a naive lowest-rank merge loop and the ``tokenizers`` library."""

import os
import random
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadledger.llm import bpe, merge_trees
from loadledger.llm.merge_trees import MergeRules, RankTrees, merge_pieces
from tests.builders import make_df, rows_of
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, NULL_AND_DUPLICATE_ID_ROWS, documents

FRAGMENTS = [
    *"'stremvldS1. \n\t\x85\xa0　\x1c電é́\U0001f600",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    )


def reference_token_ids(tokenizer, texts):
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_root_is_leftmost_minimum_leaf_after_random_updates():
    rng = np.random.default_rng(0)
    tree_ids = np.arange(9)
    ranks = rng.integers(6, size=(9, 16))
    forest = RankTrees(ranks)
    for _ in range(200):
        leaves = rng.integers(16, size=9)
        new_ranks = rng.integers(6, size=9)
        ranks[tree_ids, leaves] = new_ranks
        forest.update(tree_ids, leaves, new_ranks)
        assert np.array_equal(
            forest.lowest(tree_ids), [ranks.min(axis=1), ranks.argmin(axis=1)]
        )


def test_single_tree_update_maintains_root_without_affecting_other_trees():
    rng = np.random.default_rng(1)
    ranks = rng.integers(6, size=(3, 16))
    forest = RankTrees(ranks)
    tree = forest.single(1)
    for leaf, rank in rng.integers((16, 6), size=(500, 2)).tolist():
        ranks[1, leaf] = rank
        tree.update(leaf, rank)
        assert tree.lowest() == (ranks[1].min(), ranks[1].argmin())
    assert np.array_equal(
        forest.lowest(np.arange(3)), [ranks.min(axis=1), ranks.argmin(axis=1)]
    )


@pytest.mark.parametrize("few_trees", [0, 16, 1000])
@pytest.mark.parametrize("seed", range(5))
def test_merge_pieces_matches_naive_merge_for_any_rule_order(
    seed, few_trees, monkeypatch
):
    monkeypatch.setattr(merge_trees, "_FEW_TREES", few_trees)
    rng = random.Random(seed)
    merges = rng.sample(
        [
            (rng.randrange(merged_id), rng.randrange(merged_id), merged_id)
            for merged_id in [*range(2, 8)] * 4
        ],
        24,
    )
    rules = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }

    def naive_merge(tokens):
        while candidates := [
            (rules[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in rules
        ]:
            (_, merged_id), pos = min(candidates)
            tokens = [*tokens[:pos], merged_id, *tokens[pos + 2 :]]
        return tokens

    pieces = [rng.choices([0, 0, 1], k=length) for length in [*range(70), 255, 256]]
    tokens, lengths = merge_pieces(
        np.array(sum(pieces, [])), np.array([*map(len, pieces)]), MergeRules.of(merges)
    )
    assert [
        part.tolist() for part in np.split(tokens, np.cumsum(lengths)[:-1])
    ] == list(map(naive_merge, pieces))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=9),
        max_size=6,
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, library, texts
):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == reference_token_ids(library, texts)
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_unicode_character_classes_match_reference_tokenizer(vocabulary, library):
    code_points = [
        cp
        for cp in (*range(0x34000), *range(0xE0000, 0xE0200), sys.maxunicode)
        if cp >> 11 != 0x1B
    ]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[start : start + 999])
        for start in range(0, len(code_points), 999)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_long_pieces_avoid_vectorized_update_per_merge(
    vocabulary, library, monkeypatch
):
    monkeypatch.delattr(RankTrees, "update")
    texts = ["".join(random.Random(0).choices("acgt", k=300_000)), "=" * 100_001]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(0)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_400), 50_256])
            for _ in range(9)
        ]
        for _ in range(300)
    ]
    ids_df = make_df(
        spark,
        "number int, ids array<int>",
        [*enumerate([*id_lists, None, [], [None, 64, -1]])],
    )
    decoded = [
        text
        for _, text in rows_of(
            bpe.decode_documents(ids_df, vocabulary), "number", "text"
        )
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
        "a",
    ]


def test_edge_case_rows_round_trip_and_preserve_other_columns(
    spark, vocabulary, library
):
    rows = [
        *EDGE_CASE_TEXTS.items(),
        *NULL_AND_DUPLICATE_ID_ROWS,
        (1, "a" * 20_001),
        (2, " " * 300_000 + "x"),
        (3, "電力" * 3000),
    ]
    docs = documents(spark, rows)
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs, vocabulary), vocabulary
    )
    assert sorted(decoded_df.columns) == sorted(docs.columns)
    expected = [
        (doc_id, ids, text or "")
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(library, [text for _, text in rows])
        )
    ]
    assert_same_rows(decoded_df.select("doc_id", "ids", "text").collect(), expected)
    assert bpe.encode_documents(documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    encoded_df = bpe.encode_documents(
        spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text"), vocabulary
    )
    assert bpe.decode_documents(encoded_df, vocabulary).first().text == "a�b"


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
