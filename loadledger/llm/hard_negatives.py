"""Mine training triplets: an anchor, a similar positive with the same label, and hard negatives with other labels.

Two exact searches score the anchors against all rows: one for the positives, then one for the negatives in each
positive's score window. Rows and anchors are hash-partitioned into groups of bounded size, regardless of label or
vector, and each pair of groups is a *tile* scanned by one task (:mod:`loadledger.llm.vertical_scan`). Each tile emits
only its local top-k hits per window. Vectors are never broadcast or collected.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loadledger.llm.frames import materialise
from loadledger.llm.vectors import SCALE, IntegerVectors, as_matrix, integer_vectors
from loadledger.llm.vertical_scan import ColumnBlock
from loadledger.runtime import register_pickle_by_value

POSITIVES = 5
NEGATIVES = 3
WINDOW_PERCENT = (50, 95)
TILE_VALUES = 1 << 22

_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "window", "vec_id", "score"), pa.int64())
)
_FULL_SCORE_RANGE = (-(2**63), 2**63 - 1)


class _Tiling(NamedTuple):
    """A grid with one tile per (row group, anchor group) pair."""

    row_groups: int
    anchor_groups: int

    @staticmethod
    def of(vectors: IntegerVectors, num_anchors: int, tile_values: int) -> _Tiling:
        group_size = max(tile_values // max(vectors.dimensions, 1), 1)
        anchor_groups = max(math.ceil(num_anchors / group_size), 1)
        min_row_groups = math.ceil(
            vectors.rows.sparkSession.sparkContext.defaultParallelism / anchor_groups
        )
        return _Tiling(
            max(math.ceil(vectors.size / group_size), min_row_groups), anchor_groups
        )

    def deal(self, rows: DataFrame, axis: int) -> GroupedData:
        """Replicate each row (``axis`` 0) or anchor (``axis`` 1) to all tiles of its group, then group by tile."""
        group_columns = {
            self._fields[axis]: F.pmod(F.xxhash64("vec_id"), F.lit(self[axis])).cast(
                "int"
            ),
            self._fields[1 - axis]: F.explode(
                F.sequence(F.lit(0), F.lit(self[1 - axis] - 1))
            ),
        }
        tile_id = F.col("row_groups") * self.anchor_groups + F.col("anchor_groups")
        # Use one partition per tile. Hash partitioning would give some tasks several tiles and others none.
        num_tiles = self.row_groups * self.anchor_groups
        return (
            rows.withColumns(group_columns)
            .withColumn("tile", tile_id)
            .repartitionById(num_tiles, "tile")
            .groupBy("tile")
        )


def _scan_tile(
    rows: pa.Table, anchors: pa.Table, dimensions: int, same_label: bool, count: int
) -> pa.Table:
    if not (len(rows) and len(anchors)):
        return _HITS_SCHEMA.empty_table()
    rows = rows.sort_by("vec_id")
    queries = as_matrix(anchors["vector"], dimensions)
    block = ColumnBlock(as_matrix(rows["vector"], dimensions), queries)
    ids = rows["vec_id"].to_numpy()
    labels = (
        pa.concat_arrays([*rows["label"].chunks, *anchors["label"].chunks])
        .dictionary_encode()
        .indices.to_numpy()
    )
    row_labels, anchor_labels = np.split(labels, [len(rows)])

    def find_anchor_hits(
        anchor_id: int, query: np.ndarray, label: int, windows: pa.Scalar
    ) -> np.ndarray:
        window_hits = block.best_in_windows(
            query, (row_labels == label) == same_label, windows.as_py(), count
        )
        hits = [
            (anchor_id, window, ids[row], score)
            for window, top_k in enumerate(window_hits, 1)
            for row, score in zip(*top_k)
        ]
        return np.array(hits, np.int64).reshape(-1, len(_HITS_SCHEMA))

    hits = np.concatenate(
        [
            *map(
                find_anchor_hits,
                anchors["vec_id"].to_numpy(),
                queries,
                anchor_labels,
                anchors["windows"],
            )
        ]
    )
    return pa.table(list(hits.T), _HITS_SCHEMA)


def _search(
    vectors: IntegerVectors,
    anchors: DataFrame,
    tiling: _Tiling,
    same_label: bool,
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows, with ``rank`` and ``score``, per anchor and score ``window`` (1-based)."""
    dimensions = vectors.dimensions
    register_pickle_by_value()
    hits = (
        tiling.deal(vectors.rows, 0)
        .cogroup(tiling.deal(anchors, 1))
        .applyInArrow(
            lambda tile_rows, tile_anchors: _scan_tile(
                tile_rows, tile_anchors, dimensions, same_label, count
            ),
            ", ".join(f"{name} long" for name in _HITS_SCHEMA.names),
        )
    )
    return _top_k_hits(hits, count)


def _top_k_hits(hits: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= count)


def _score_windows(
    positive_hits: DataFrame, window_percent: tuple[int, int]
) -> DataFrame:
    """Return each anchor's integer score ranges: ``window_percent`` of each positive's score, in rank order."""
    low, high = (
        F.col("score").cast("decimal(19,0)") * percent / 100
        for percent in window_percent
    )
    window = F.struct(
        "rank", F.array(F.ceil(low), F.floor(high)).cast("array<long>").alias("ends")
    )
    windows = F.sort_array(F.collect_list(window))["ends"].alias("windows")
    return positive_hits.groupBy(F.col("anchor_id").alias("vec_id")).agg(windows)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    scale: int = SCALE,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return triplets as ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows matching ``is_anchor``, a predicate on ``vec_id`` and ``label``. Rows are ranked by descending
    integer inner product with the anchor, with ties broken by the smaller id. Each anchor is paired with its top
    ``positives`` other rows with the same label. Each positive gets the top ``negatives`` rows with other labels that
    score within the ``window_percent`` range of its own score, so a positive that scores below zero gets none.

    Rows with a null label are excluded. Null and duplicate ids, invalid vectors, mismatched dimensions and other
    columns are handled by :func:`integer_vectors`. Identical vectors with different ids are distinct rows. The result
    is empty if there are no anchors or rows. Each task holds about ``tile_values`` vector components for rows, and at
    most as many for anchors.
    """
    if min(positives, negatives) < 1 or not 0 <= window_percent[0] < window_percent[1]:
        raise ValueError(
            "Expected at least one positive and one negative, and ascending percentages from 0 on"
        )
    vectors = integer_vectors(embeddings.filter(F.col("label").isNotNull()), scale)
    unbounded_windows = F.array(F.array(*map(F.lit, _FULL_SCORE_RANGE)))
    anchors = materialise(
        vectors.rows.filter(is_anchor).withColumn("windows", unbounded_windows),
        "anchors",
    )
    tiling = _Tiling.of(vectors, anchors.count(), tile_values)

    hits_with_self = _search(
        vectors, anchors, tiling, same_label=True, count=positives + 1
    )
    positive_hits = materialise(
        _top_k_hits(
            hits_with_self.filter(F.col("vec_id") != F.col("anchor_id")), positives
        ),
        "positives",
    )
    windowed_anchors = anchors.drop("windows").join(
        _score_windows(positive_hits, window_percent).hint("merge"), "vec_id"
    )
    negative_hits = _search(
        vectors, windowed_anchors, tiling, same_label=False, count=negatives
    )

    negative_hits = negative_hits.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    positive_hits = positive_hits.selectExpr(
        "anchor_id",
        "rank AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    triplets = negative_hits.join(positive_hits.hint("merge"), ["anchor_id", "window"])
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
