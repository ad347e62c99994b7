"""Find each series' most similar peers with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Random hyperplanes hash a series to a bit signature, and series separated by a small angle tend to share
leading bits (Charikar, 2002). The series are sorted by several such signatures, each sort order is split
into fixed-size blocks, and exact cosine similarity is computed within each block. Blocks are assigned by
rank, not by hash value, so near-identical series cannot skew a single block and the cost scales linearly.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.models.packing import pack_series, unpack_series
from loadledger.operators.outliers import is_inlier
from loadledger.operators.ranking import with_row_number
from loadledger.operators.series import apply_per_series
from loadledger.runtime import checkpointed

PEERS = 5
ORDERS = 8
BLOCK_SIZE = 1024
VECTOR_COLUMNS = "vector binary, codes array<bigint>"


def _hyperplanes(days: np.ndarray, orders: int) -> np.ndarray:
    """Generate 32 pseudorandom bits per day and order. Hashing the day (SplitMix64) keeps them equal across tasks."""
    state = (days.astype(np.int64)[:, None] * orders + np.arange(orders)).astype(
        np.uint64
    )
    state *= np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.unpackbits((state >> np.uint64(32)).astype("<u4").view(np.uint8), axis=1)


def _rescale(values: np.ndarray) -> np.ndarray:
    """Rescale by a power of two, which is exact, so that squaring extreme values does not overflow."""
    return np.ldexp(values, -np.frexp(np.abs(values).max(initial=0))[1])


def _center_and_normalize(values: np.ndarray) -> np.ndarray:
    centered = _rescale(values)
    centered -= centered.mean()
    return centered / np.linalg.norm(centered)


def unit_vector(
    days: np.ndarray, values: np.ndarray, orders: int = ORDERS
) -> list[list]:
    """Drop outliers and encode a series as one row of ``VECTOR_COLUMNS``, or no row if the rest is constant.

    The vector is replicated to one block per sort order. Raw values pack more compactly, so each block normalizes them.
    """
    inlier_mask = is_inlier(_rescale(values))
    days = days[inlier_mask]
    values = values[inlier_mask]
    if len(values) == 0 or values.min() == values.max():
        return [[], []]
    # The centered vector sums to 0, so 0/1 coefficients give the same projection sign as -1/+1.
    signature_bits = _center_and_normalize(values) @ _hyperplanes(days, orders) > 0
    # Adding 0.0 converts -0.0, which has no integer representation, to 0.0.
    return [
        [pack_series(days, values + 0.0)],
        [np.packbits(signature_bits).view(">u4").astype(np.int64)],
    ]


def _nearest_in_block(block: pa.Table, key: str, num_peers: int) -> pa.Table:
    days, values = zip(*map(unpack_series, block["vector"].to_pylist()))
    row_idx = np.repeat(np.arange(len(block)), list(map(len, days)))
    day_idx = np.concatenate(days)
    normalized = np.concatenate(list(map(_center_and_normalize, values)))
    day_idx = day_idx - day_idx.min()
    # Only days shared by at least two series contribute to a cosine similarity.
    is_shared_day = np.bincount(day_idx) > 1
    shared_mask = is_shared_day[day_idx]
    vectors = np.zeros((len(block), is_shared_day.sum()))
    vectors[
        row_idx[shared_mask], (np.cumsum(is_shared_day) - 1)[day_idx[shared_mask]]
    ] = normalized[shared_mask]

    cosines = np.clip(vectors @ vectors.T, -1, 1)
    np.fill_diagonal(cosines, -np.inf)
    top_k = min(num_peers, len(block) - 1)
    rows = np.repeat(np.arange(len(block)), top_k)
    cols = np.argpartition(-cosines, top_k, axis=1)[:, :top_k].ravel()
    return pa.table(
        {
            key: block[key].take(rows),
            "peer": block[key].take(cols),
            "similarity": cosines[rows, cols],
        }
    )


def nearest_peers(
    vectors: DataFrame, key: str, num_peers: int = PEERS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the nearest peers of each :func:`unit_vector`. ``vectors`` is read several times, so checkpoint it."""
    if block_size < 2 * (num_peers + 1):
        raise ValueError(
            "A block must be able to hold a series and its peers twice over"
        )
    num_vectors = max(vectors.count(), 1)
    num_blocks = math.ceil(num_vectors / block_size)

    signatures = vectors.select(key, F.posexplode("codes").alias("order", "code"))
    block_id = F.expr(f"(row_number - 1) * {num_blocks} DIV {num_vectors}").alias(
        "block"
    )
    assignments = with_row_number(signatures, ["order", "code", key]).select(
        key, block_id
    )
    candidates = (
        assignments.join(vectors.select(key, "vector").hint("merge"), key)
        .groupBy("block")
        .applyInArrow(
            lambda block: _nearest_in_block(block, key, num_peers),
            f"{key} string, peer string, similarity double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("similarity"), "peer")
    )
    return (
        candidates.repartition(key)
        .groupBy(key, "peer")
        .agg(F.max("similarity").alias("similarity"))
        .select(key, rank.alias("position"), "peer", "similarity")
        .filter(F.col("position") <= num_peers)
    )


def similar_series(
    series: DataFrame,
    key: str = "respondent",
    num_peers: int = PEERS,
    orders: int = ORDERS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each series' ``num_peers`` most similar peers, as ``position``, ``peer`` and ``similarity``.

    The score is the exact cosine similarity of two series after removing outliers, mean-centering and
    filling missing days with 0. The peer search is approximate; increasing ``orders`` improves recall.
    Constant series are excluded.
    """
    vectors = checkpointed(
        apply_per_series(
            series, key, partial(unit_vector, orders=orders), VECTOR_COLUMNS
        )
    )
    return nearest_peers(vectors, key, num_peers, block_size)
