"""Test near-duplicate detection against brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from loadledger.llm import frames, near_dedup
from loadledger.llm.components import connected_components
from loadledger.llm.setsketch import estimate_jaccard, merge_sketches, sketch_sets
from tests.builders import make_df, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    documents,
    prose,
)


@pytest.fixture(params=["broadcast", "shuffled"])
def join_plan(request, monkeypatch):
    """Run with both join strategies. Disabling the broadcast thresholds forces shuffle joins on small inputs."""
    for threshold_name in (
        ("_BROADCAST_IDS", "_BROADCAST_KEYS") if request.param == "shuffled" else ()
    ):
        monkeypatch.setattr(frames, threshold_name, -1)


def sketch(*sets):
    return sketch_sets(np.concatenate(sets), np.array([*map(len, sets)]), 200)


def apply_word_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"new{seed}"
    return " ".join(words)


def test_sketches_are_mergeable_and_independent_of_batching():
    hashes = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    small_sketch, large_sketch, empty_sketch = sketch(
        hashes[:3], hashes[2:], hashes[:0]
    )
    assert (
        merge_sketches(small_sketch, large_sketch) == sketch(hashes)[0]
    ).all() and not empty_sketch.any()


@pytest.mark.parametrize(
    ("shared", "own"), [(0, 50), (4, 1), (500, 250), (1600, 200), (30, 0)]
)
def test_jaccard_estimate_is_close_to_true_similarity(shared, own):
    sets = np.random.default_rng(shared).integers(
        2**64, size=(100, shared + 2 * own), dtype=np.uint64
    )
    sizes = np.full(100, shared + own)
    estimates = estimate_jaccard(
        sketch(*sets[:, own:]), sketch(*sets[:, : shared + own]), sizes, sizes
    )
    errors = estimates - shared / sets.shape[1]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.045


def test_connected_components_on_long_path_and_star_graphs(spark, join_plan):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (7, 7),
        (-1, -2),
        (-2, -1),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = rows_of(connected_components(make_df(spark, "a bigint, b bigint", edges)))
    assert actual == sorted(
        (node, component) for node, component in expected.items() if node != component
    )


@pytest.mark.parametrize(
    ("width", "join_plan"), [(2, "broadcast"), (5, "shuffled")], indirect=["join_plan"]
)
def test_duplicate_groups_match_brute_force(spark, width, join_plan):
    template = prose("template", 120)
    passage = prose("passage", 60)
    chain_words = prose("chain", 160).split()
    unique_words = [f"w{n}" for n in range(99 + width)]
    texts = EDGE_CASE_TEXTS | {
        n: apply_word_edits(template, n % 150, n % 150 % 9) for n in range(200)
    }
    texts |= {
        1000 + n: f"{passage} {prose(n // 2, 6 + n // 2 % 25)} {n % 2}"
        for n in range(240)
    }
    texts |= {2000 - n: " ".join(chain_words[8 * n :][:100]) for n in range(7)}
    texts |= {
        3000: " ".join(unique_words),
        3001: "\n".join(unique_words[20:]).upper(),
        3002: " ".join(unique_words[:-21]),
    }
    actual = rows_of(
        near_dedup.mark_near_duplicates(
            documents(spark, [*texts.items(), *NULL_AND_DUPLICATE_ID_ROWS]), width
        )
    )
    assert actual == brute_force.near_duplicates(texts, width)
    assert [
        component for doc_id, _, component, _ in actual if doc_id in (3001, 3002)
    ] == [3000, 3002]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs compared in each search round."""
    pair_counts = []
    original_links = near_dedup._SimilaritySearch.links

    def links_spy(search, candidates_df):
        pair_counts.append(candidates_df.distinct().count())
        return original_links(search, candidates_df)

    monkeypatch.setattr(near_dedup._SimilaritySearch, "links", links_spy)
    return pair_counts


def test_large_group_with_dissimilar_pivots_avoids_all_pairs_comparison(
    spark, compared
):
    template = prose("template", 200)
    texts = {n: f"{template} {prose(n, 58)}" for n in range(40)} | {
        n: apply_word_edits(template, n, 1) for n in range(40, 640)
    }
    assert rows_of(
        near_dedup.mark_near_duplicates(documents(spark, texts), 2)
    ) == brute_force.near_duplicates(texts, 2)
    assert sum(compared) < 600 * 600 / 8


def test_borderline_documents_are_compared_with_few_members_of_large_group(
    spark, compared
):
    template = prose("template", 150)
    texts = {n: apply_word_edits(template, n, 1 + (n + 1) % 3) for n in range(900)}
    assert rows_of(
        near_dedup.mark_near_duplicates(documents(spark, texts))
    ) == brute_force.near_duplicates(texts, 5)
    assert sum(compared) < 30 * len(texts)


def test_templated_texts_avoid_all_pairs_and_repeated_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    pairs = []
    original_links = near_dedup._SimilaritySearch.links

    def links_spy(search, candidates_df):
        pairs.extend(candidates_df.distinct().collect())
        return original_links(search, candidates_df)

    monkeypatch.setattr(near_dedup._SimilaritySearch, "links", links_spy)
    phrases = [" ".join(f"w{slot}-{word}" for word in range(8)) for slot in range(25)]
    slot_values = [rng.choices(range(8), k=25) for _ in range(800)]
    slot_values += [
        [*slot_values[n][: 10 + n % 5], *rng.choices(range(8), k=25)] for n in range(40)
    ]
    texts = {
        doc_id: " ".join(
            f"{phrase} v{slot}-{values[slot]}" for slot, phrase in enumerate(phrases)
        )
        for doc_id, values in enumerate(slot_values)
    }
    assert rows_of(
        near_dedup.mark_near_duplicates(documents(spark, texts), 2)
    ) == brute_force.near_duplicates(texts, 2)
    assert len(set(pairs)) == len(pairs) < 50 * len(texts)


def test_handles_empty_input_and_rejects_infeasible_lsh_settings(spark):
    assert near_dedup.mark_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="too few"):
        near_dedup.band_rows(0.01, 200)
