"""Test product quantisation against a brute-force comparison of every subvector with every centroid."""

import numpy as np
import pytest

from loadledger.llm.pivot_search import choose_pivots, nearest_entries, pivot_distances
from loadledger.llm.vector_codes import compress_vectors, decode_vector
from tests.builders import rows_of
from tests.llm.embeddings import (
    INVALID_ROWS,
    embeddings,
    integer_vectors_by_id,
    make_skewed_rows,
)


def find_nearest_entries(points, centroids, pivots):
    return nearest_entries(
        points,
        pivot_distances(points, pivots),
        centroids,
        pivot_distances(centroids, pivots),
    )


def trained(subvectors, num_centroids, num_iterations):
    """Return one subspace's k-means codebook and the (squared distance, index) of each subvector's nearest centroid."""
    codebook = subvectors[:num_centroids]

    def find_nearest(subvector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    for _ in range(num_iterations):
        assignments = [find_nearest(subvector)[1] for subvector in subvectors]
        clusters = (
            [
                subvector
                for subvector, cluster_id in zip(subvectors, assignments)
                if cluster_id == index
            ]
            for index in range(len(codebook))
        )
        codebook = [
            [sum(xs) // len(xs) for xs in zip(*cluster)] or centroid
            for centroid, cluster in zip(codebook, clusters)
        ]
    return codebook, list(map(find_nearest, subvectors))


@pytest.mark.parametrize("largest", [1, 4, 150, 10**8])
@pytest.mark.parametrize(("width", "pivots"), [(1, 1), (2, 2), (4, 5), (9, 70)])
def test_pruned_search_matches_brute_force_including_ties(largest, width, pivots):
    points, centroids = np.split(
        np.random.default_rng(width).integers(-largest, largest + 1, (2064, width)),
        [2000],
    )
    actual = find_nearest_entries(
        points, centroids, choose_pivots(points[:64] * 3 + 1, pivots)
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(actual[:2], [distances.argmin(axis=1), distances.min(axis=1)])


def test_pivot_bounds_prune_most_distance_evaluations():
    points = np.random.default_rng(0).normal(0, 32, (5000, 4)).astype(int)
    assert find_nearest_entries(
        points, points[:64], choose_pivots(points[:64], 5)
    ).evaluations < 4 * len(points)


@pytest.mark.parametrize(
    ("count", "dimensions", "partitions"), [(200, 8, 5), (3, 7, 1)]
)
def test_codes_and_codebooks_match_reference_on_edge_case_rows(
    spark, count, dimensions, partitions
):
    rows = make_skewed_rows(1, count, dimensions)
    rows_by_id = {
        vec_id: ([*vector, *[0] * 8][:8], label)
        for vec_id, (vector, label) in integer_vectors_by_id(rows).items()
    }
    subspaces = (
        [vector[start : start + 2] for vector, _ in rows_by_id.values()]
        for start in range(0, 8, 2)
    )
    codebooks, nearest = zip(*(trained(subvectors, 16, 2) for subvectors in subspaces))

    compressed = compress_vectors(
        embeddings(spark, rows, partitions), parts=4, entries=16
    )
    assert compressed.codebooks.tolist() == list(codebooks)
    assert rows_of(compressed.codes) == [
        (
            vec_id,
            rows_by_id[vec_id][1],
            bytes(index for _, index in matches),
            sum(error for error, _ in matches),
        )
        for vec_id, matches in zip(rows_by_id, zip(*nearest))
    ]
    for vec_id, error, decoded in rows_of(
        compressed.codes, "vec_id", "error", decode_vector(compressed.codebooks)
    ):
        assert (
            sum(
                (x - y) ** 2
                for x, y in zip(rows_by_id[vec_id][0], decoded, strict=True)
            )
            == error
        )


@pytest.mark.parametrize("rows", [[], INVALID_ROWS])
def test_empty_or_invalid_input_returns_no_codes(spark, rows):
    compressed = compress_vectors(embeddings(spark, rows))
    assert (compressed.codes.collect(), compressed.codebooks.size) == ([], 0)
