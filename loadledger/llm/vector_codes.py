"""Compress embeddings to one byte per subvector using product quantisation, with codebooks trained on all rows.

Each subspace has a few fixed pivots. Subvector-to-pivot distances are computed once and stored with the vector, so a
training pass needs only the pivot-to-centroid distances to prune most centroids (:mod:`loadledger.llm.pivot_search`).
Vectors are never shuffled: each task computes partial sums per centroid, Spark aggregates them, and the driver collects
only the codebooks, whose size is independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm.arrays import to_binary_array, flatten_binary_array, to_list_array
from loadledger.llm.frames import column_function, map_batches, materialise
from loadledger.llm.pivot_search import (
    DISTANCE_TYPE,
    choose_pivots,
    nearest_entries,
    pivot_distances,
)
from loadledger.llm.vectors import SCALE, as_matrix, integer_vectors

NUM_SUBVECTORS = 16
CODEBOOK_SIZE = 64
TRAINING_PASSES = 2
NUM_PIVOTS = 5

_BATCH_ROWS = 2048


class CompressedVectors(NamedTuple):
    """Materialised ``(vec_id, label, code, error)`` rows and their ``codebooks[subspace, centroid, dimension]``."""

    codes: DataFrame
    codebooks: np.ndarray


def _split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, parts: int, width: int
) -> np.ndarray:
    return as_matrix(vectors, parts * width).reshape(len(vectors), parts, width)


def _iter_subvector_batches(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS)
            yield chunk, _split_subvectors(
                chunk["vector"], len(pivots), pivots.shape[2]
            )


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``to_pivots``, the distances from each subvector to the pivots of its subspace."""

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, subvectors in _iter_subvector_batches(batches, pivots):
            distances = pivot_distances(subvectors, pivots)
            packed_distances = to_binary_array(
                distances.ravel(), np.full(len(batch), distances[0].size)
            )
            yield batch.append_column("to_pivots", packed_distances)

    return materialise(
        map_batches(df, add_distances, f"{df.schema.toDDL()}, to_pivots binary"),
        "pivot-distances",
    )


def _assign_nearest_entries(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, codebooks: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch with its subvectors, their nearest centroid ids and the total squared error per row."""
    from_pivots = list(map(pivot_distances, codebooks, pivots))
    for batch, subvectors in _iter_subvector_batches(batches, pivots):
        to_pivots = flatten_binary_array(batch["to_pivots"], DISTANCE_TYPE)[0].reshape(
            len(batch), len(pivots), -1
        )
        matches = list(
            map(
                nearest_entries,
                subvectors.swapaxes(0, 1),
                to_pivots.swapaxes(0, 1),
                codebooks,
                from_pivots,
            )
        )
        yield batch, subvectors, np.column_stack([m.entries for m in matches]), sum(
            m.errors for m in matches
        )


def _update_codebooks(
    df: DataFrame, pivots: np.ndarray, codebooks: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration: move each centroid to the floored mean of its assigned subvectors, if any."""
    num_subspaces, num_centroids, width = codebooks.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((width + 1, num_subspaces * num_centroids), np.int64)
        for _, subvectors, nearest, _ in _assign_nearest_entries(
            batches, pivots, codebooks
        ):
            flat_indices = (nearest + num_centroids * np.arange(num_subspaces)).ravel()
            for total, values in zip(totals, [*subvectors.reshape(-1, width).T, 1]):
                np.add.at(total, flat_indices, values)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    aggregated = (
        map_batches(df, sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros((width + 1, num_subspaces, num_centroids), np.int64)
    totals.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    sums, counts = np.split(np.moveaxis(totals, 0, 2), [width], axis=2)
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _encode_vectors(
    df: DataFrame, pivots: np.ndarray, codebooks: np.ndarray
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, errors in _assign_nearest_entries(
            batches, pivots, codebooks
        ):
            codes = to_binary_array(
                nearest.astype(np.uint8).ravel(), np.full(len(batch), len(codebooks))
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "label": batch["label"],
                    "code": codes,
                    "error": errors,
                }
            )

    schema = f"{df.select('vec_id', 'label').schema.toDDL()}, code binary, error long"
    return materialise(map_batches(df, encode, schema), "codes")


def compress_vectors(
    embeddings: DataFrame,
    parts: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    num_passes: int = TRAINING_PASSES,
    num_pivots: int = NUM_PIVOTS,
    scale: int = SCALE,
) -> CompressedVectors:
    """Split each integer vector into ``parts`` equal subvectors and encode each as the index of its nearest centroid.

    Each subspace's codebook is initialised from the ``entries`` rows with the smallest ids, or all rows if there are
    fewer, then trained for ``num_passes`` full passes. Ties go to the lower index, and unused centroids are unchanged.
    ``code`` has one byte per subvector and ``error`` is the squared reconstruction error. ``num_pivots`` affects
    performance only, never the result.

    See :func:`integer_vectors` for the handling of null and duplicate ids, invalid vectors, unequal lengths and extra
    columns. Vectors are zero-padded to a multiple of ``parts``. ``label`` is passed through and may be null. Empty
    input produces no codes and empty codebooks.
    """
    if min(parts, entries, num_pivots) < 1 or entries > 256:
        raise ValueError(
            "Expected at least one part and one pivot, and 1 to 256 entries"
        )
    vectors = integer_vectors(embeddings, scale)
    seeds = vectors.rows.orderBy("vec_id").limit(entries).toArrow().sort_by("vec_id")
    codebooks = _split_subvectors(
        seeds["vector"], parts, max(-(-vectors.dimensions // parts), 1)
    ).swapaxes(0, 1)
    pivots = (
        np.stack([choose_pivots(codebook, num_pivots) for codebook in codebooks])
        if len(seeds)
        else codebooks
    )
    with_distances = _with_pivot_distances(vectors.rows, pivots)
    for _ in range(num_passes):
        codebooks = _update_codebooks(
            with_distances.select("vector", "to_pivots"), pivots, codebooks
        )
    return CompressedVectors(
        _encode_vectors(with_distances, pivots, codebooks), codebooks
    )


def decode_vector(codebooks: np.ndarray, code_column: str = "code") -> Column:
    """Reconstruct the integer vector from its code. Null codes decode to null."""

    def decode(codes: pa.Array) -> pa.Array:
        indices, sizes = flatten_binary_array(codes.fill_null(b""))
        components = codebooks[
            np.arange(len(codebooks)), indices.reshape(-1, len(codebooks))
        ]
        return to_list_array(components.ravel(), sizes * codebooks.shape[2])

    return F.when(
        F.col(code_column).isNotNull(),
        column_function(decode, "array<long>")(F.col(code_column)),
    )
