"""Test hard negative mining against brute-force scoring of every row for every anchor."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadledger.llm.hard_negatives import mine_hard_negatives
from loadledger.llm.vertical_scan import ColumnBlock
from tests.builders import rows_of
from tests.llm.embeddings import (
    INVALID_ROWS,
    embeddings,
    integer_vectors_by_id,
    make_skewed_rows,
)


def expected_triplets(rows, anchor_interval):
    vectors_by_id = integer_vectors_by_id(row for row in rows if row[2] is not None)
    triplets = []
    for anchor_id, (query, label) in vectors_by_id.items():
        ranked = [
            (vec_id, sum(x * y for x, y in zip(query, vectors_by_id[vec_id][0])))
            for vec_id in vectors_by_id
            if vec_id != anchor_id
        ]
        ranked.sort(key=lambda hit: -hit[1])
        positives, negatives = (
            [hit for hit in ranked if (vectors_by_id[hit[0]][1] == label) == same_label]
            for same_label in (True, False)
        )
        for positive_id, positive_score in (
            positives[:5] if anchor_id % anchor_interval == 0 else ()
        ):
            hard_negatives = [
                hit
                for hit in negatives
                if 50 * positive_score <= 100 * hit[1] <= 95 * positive_score
            ][:3]
            triplets += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in enumerate(hard_negatives, 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize("largest", [2, 150, 10**5, 10**8])
@pytest.mark.parametrize("dimensions", [1, 7, 64])
def test_scan_finds_top_k_per_score_window_at_any_magnitude(largest, dimensions):
    rng = np.random.default_rng(largest + dimensions)
    vectors = rng.integers(-largest, largest + 1, (700, dimensions))
    block = ColumnBlock(vectors, vectors[:30])
    for query in vectors[:30]:
        scores, candidate_mask = vectors @ query, rng.random(700) < rng.choice(
            [0, 0.03, 0.9]
        )
        windows = [*rng.choice(scores, (6, 2)).tolist(), (-(2**63), 2**63 - 1)]
        for (low, high), (top_rows, top_scores) in zip(
            windows, block.best_in_windows(query, candidate_mask, windows, 3)
        ):
            rows_in_window = np.flatnonzero(
                candidate_mask & (scores >= low) & (scores <= high)
            )
            assert (
                top_rows.tolist()
                == sorted(rows_in_window, key=lambda row: -scores[row])[:3]
            )
            assert top_scores.tolist() == scores[top_rows].tolist()


def test_scan_prunes_reads_of_low_magnitude_query_dimensions():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-99, 100, (20_000, 64))
    query = rng.permutation(1 + 2000 * 0.8 ** np.arange(64))
    block = ColumnBlock(vectors, query.astype(int)[None])
    block.best_in_windows(
        query.astype(int), np.ones(20_000, bool), [(200_000, 380_000)], 3
    )
    assert block.values_read < 0.52 * vectors.size


@pytest.mark.parametrize(("tile_values", "partitions"), [(150, 5), (1 << 22, 1)])
def test_triplets_match_brute_force_on_skewed_rows_for_any_tiling(
    spark, tile_values, partitions
):
    rows = make_skewed_rows(0, 300, 6)
    triplets_df = mine_hard_negatives(
        embeddings(spark, rows, partitions),
        F.col("vec_id") % 5 == 0,
        tile_values=tile_values,
    )
    assert (
        len(expected := expected_triplets(rows, 5)) > 300
        and rows_of(triplets_df) == expected
    )


def test_score_window_is_inclusive_and_empty_for_scores_below_zero(spark):
    quantized_rows = {
        0: (1, 0),
        1: (100, 0),
        2: (-100, 0),
        3: (96, 1),
        4: (95, 1),
        5: (50, 1),
        6: (49, 1),
        7: (-70, 1),
    }
    embeddings_df = embeddings(
        spark,
        [
            (vec_id, [value / 256], label)
            for vec_id, (value, label) in quantized_rows.items()
        ],
    )
    assert rows_of(mine_hard_negatives(embeddings_df, F.col("vec_id") == 0)) == [
        (0, 1, 1, 4, 100, 95),
        (0, 1, 2, 5, 100, 50),
    ]


@pytest.mark.parametrize("rows", [[], INVALID_ROWS, [(1, [1.0], 1)]])
def test_empty_invalid_or_single_row_input_returns_no_triplets(spark, rows):
    assert mine_hard_negatives(embeddings(spark, rows), F.lit(True)).collect() == []


def test_rejects_vectors_too_large_for_exact_scores(spark):
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(embeddings(spark, [(1, [1e30], 1)]), F.lit(True))
