"""Quantise embeddings to integer vectors so that scores and distances are exact and free of rounding error."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.llm.frames import materialise

SCALE = 256


class IntegerVectors(NamedTuple):
    """Materialised ``(vec_id, label, vector)`` rows with unique ids, plus the row count and maximum vector length."""

    rows: DataFrame
    size: int
    dimensions: int


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> IntegerVectors:
    """Quantise each component ``x`` of ``embeddings(vec_id, embedding, label)`` to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest ``(vector, label)``. Shorter vectors are treated as zero-padded to the maximum length. Other
    columns are ignored. Raises ``ValueError`` if scores could overflow 64 bits.
    """
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda component: F.abs(component) < math.inf
    )
    vector = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    ).alias("vector")
    df = materialise(
        embeddings.filter(is_valid).select(
            F.col("vec_id").cast("long"), "label", vector
        ),
        "vectors",
    )

    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    aggregates = (
        F.count("*"),
        F.count_distinct("vec_id"),
        F.max(F.size("vector")),
        F.max(squared_norm),
    )
    num_rows, num_ids, dimensions, max_squared_norm = (
        value or 0 for value in df.agg(*aggregates).first()
    )
    if max_squared_norm * max(dimensions, 64) >= 2**63:
        raise ValueError(
            f"At scale {scale} these vectors are too large for exact 64-bit arithmetic"
        )
    if num_ids < num_rows:
        deduplicated = df.groupBy("vec_id").agg(
            F.max(F.struct("vector", "label")).alias("row")
        )
        df = materialise(
            deduplicated.select("vec_id", "row.label", "row.vector"), "vectors"
        )
    return IntegerVectors(df, num_ids, dimensions)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
