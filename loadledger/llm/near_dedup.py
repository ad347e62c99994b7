"""Cluster near-duplicate documents: LSH-band their SetSketch registers, then estimate and verify each candidate pair.

Documents with identical shingle sets are first collapsed into one *node*. Nodes that match on a band of registers
share a bucket, and each bucket is resolved without enumerating all of its pairs:

1. Every member is compared with the bucket's minimum node id. This clusters near duplicates in linear time.
2. In small buckets, the members that are still in different components are compared.
3. Large buckets that still span several components are caused by a shared passage. Their members are re-paired on
   their rarest shingles. This prefix filter has no false negatives and prunes pairs that share only the passage.
4. Where many members share a rare shingle, they are ranked, most typical first, and processed in rounds of growing
   size. One edge connects a node to a cluster, so it is compared with only a few of that cluster's members.

Texts generated from one template have no rare shingles, so each node also has a parity bitmap of its shingles. It
gives a lower bound on the difference between two sets (Sandes et al., 2020) and prunes most pairs inside the join.
No pair is compared twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from loadledger.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_starts,
    split_batches,
    split_words,
)
from loadledger.llm.components import connected_components
from loadledger.llm.frames import (
    broadcast_if_small,
    salted_join,
    broadcast_or_salted_join,
    map_batches,
    deduplicate_by_id,
    materialise,
    select_id_and_text,
)
from loadledger.llm.setsketch import REGISTER_TYPE, estimate_jaccard, sketch_sets

SHINGLE_WORDS = 5
THRESHOLD = 0.8
REGISTERS = 200

_MISS_RATE = 1e-6
_ESTIMATE_SIGMAS = 6
_SMALL_BUCKET_SIZE = 8
_ONE_ROUND_ROWS = 32
_ROUND_GROWTH = 4
_BITMAP_WORDS = 8
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 512
_PREFIX_COLUMNS = ("shingle", "node", "size", "left", "is_indexed")


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes in one flat array, and the number of hashes per text."""
    words, codes, lengths = split_words(texts)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)), np.uint64
    )
    padded = np.insert(
        word_hashes[codes], np.repeat(np.cumsum(lengths), shingle_words), 0
    )
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = ranges(lengths_to_offsets(lengths + shingle_words)[:-1], counts)
    hashes = np.uint64(0)
    for offset in range(shingle_words):
        hashes = mix64(hashes + padded[starts + offset])
    for doc_hashes in np.split(hashes, np.cumsum(counts)):
        doc_hashes.sort()
    doc_indices = lengths_to_segment_ids(counts)
    distinct = run_starts(doc_indices, hashes)
    return hashes[distinct], np.bincount(doc_indices[distinct], minlength=len(texts))


def _shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def sketch_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, registers: int = REGISTERS
) -> DataFrame:
    """Return each row's ``doc_id`` and its shingle set's ``n_shingles``, 128-bit ``fingerprint`` and ``registers``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _BATCH_BYTES):
            for batch in (
                chunk[start:][:_BATCH_ROWS]
                for start in range(0, len(chunk), _BATCH_ROWS)
            ):
                hashes, sizes = _shingle_hashes(batch["text"], shingle_words)
                sketches = sketch_sets(hashes, sizes, registers)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": sizes,
                        "fingerprint": [
                            xxh3_128_digest(doc_hashes)
                            for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
                        ],
                        "registers": to_binary_array(
                            sketches.ravel(), np.full(len(batch), registers)
                        ),
                    }
                )

    return map_batches(
        select_id_and_text(docs),
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, registers binary",
    )


def band_rows(threshold: float, registers: int) -> int:
    """Return the largest LSH band size whose false-negative rate at the threshold is below one in a million."""
    valid_sizes = [
        rows
        for rows in range(1, registers + 1)
        if (1 - threshold**rows) ** (registers // rows) < _MISS_RATE
    ]
    if not valid_sizes:
        raise ValueError(
            f"{registers} registers are too few for a threshold of {threshold}"
        )
    return max(valid_sizes)


def _meets_ratio(value: Column, min_ratio: Fraction, total: Column) -> Column:
    return (
        value * F.lit(min_ratio.denominator).cast("long") >= total * min_ratio.numerator
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


@dataclass(frozen=True)
class _SimilaritySearch:
    """State of a similarity search. ``nodes`` is ``(node, n_shingles, registers)``; ``docs`` is ``(doc_id, text)``."""

    docs: DataFrame
    nodes: DataFrame
    shingle_words: int
    threshold: Fraction
    registers: int
    compared: list[DataFrame] = field(default_factory=list)

    def shared_buckets(self) -> DataFrame:
        """Return ``(bucket, node, pivot, count)`` for the members of every LSH bucket with more than one node."""
        rows_per_band = band_rows(float(self.threshold), self.registers)
        band_bytes = rows_per_band * np.dtype(REGISTER_TYPE).itemsize
        banded = self.nodes.withColumn(
            "band", F.explode(F.lit(list(range(self.registers // rows_per_band))))
        )
        band_values = F.substring(
            "registers", F.col("band") * band_bytes + 1, band_bytes
        )
        members = banded.select(F.xxhash64("band", band_values).alias("bucket"), "node")
        buckets = members.groupBy("bucket").agg(
            F.min("node").alias("pivot"), F.count("*").alias("count")
        )
        buckets = materialise(buckets.filter("count > 1"), "buckets")
        return materialise(
            broadcast_or_salted_join(members, buckets, "bucket", "node"), "members"
        )

    def texts(self, nodes: DataFrame) -> DataFrame:
        """Return ``(node, text)`` for a materialised DataFrame of node ids."""
        return self.docs.toDF("node", "text").join(
            broadcast_if_small(nodes), "node", "left_semi"
        )

    def _likely(self, pairs: DataFrame, degrees: DataFrame) -> DataFrame:
        threshold = float(self.threshold)
        registers = self.registers
        min_estimate = threshold - _ESTIMATE_SIGMAS * math.sqrt(
            max(threshold * (1 - threshold), 0.1) / registers
        )

        def filter_by_estimate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "a_registers", _BATCH_BYTES):
                a, b = (
                    flatten_binary_array(batch[f"{side}_registers"], REGISTER_TYPE)[
                        0
                    ].reshape(-1, registers)
                    for side in "ab"
                )
                sizes = (
                    batch["a_n_shingles"].to_numpy(),
                    batch["b_n_shingles"].to_numpy(),
                )
                yield batch.select(["a", "b"]).filter(
                    estimate_jaccard(a, b, *sizes) >= min_estimate
                )

        return map_batches(
            _join_endpoint_columns(pairs, self.nodes, degrees),
            filter_by_estimate,
            "a long, b long",
        )

    def _verified(self, pairs: DataFrame, degrees: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        threshold = self.threshold

        def is_similar(a_text: pa.Scalar, b_text: pa.Scalar) -> bool:
            a, b = (
                _shingle_set(text.as_buffer().to_pybytes(), shingle_words)
                for text in (a_text, b_text)
            )
            overlap = len(a & b)
            return (
                overlap * threshold.denominator
                >= (len(a) + len(b) - overlap) * threshold.numerator
            )

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                similar_mask = np.fromiter(
                    map(is_similar, batch["a_text"], batch["b_text"]), bool
                )
                yield batch.select(["a", "b"]).filter(similar_mask)

        texts = materialise(self.texts(_pair_endpoints(pairs)), "texts")
        return map_batches(
            _join_endpoint_columns(pairs, texts, degrees),
            verify_pairs,
            "a long, b long",
        )

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs ``(a, b)`` that pass both the sketch estimate and the exact Jaccard check."""
        candidates = materialise(candidates.distinct(), "candidates")
        self.compared.append(candidates)
        degrees = materialise(
            _pair_endpoints(candidates).groupBy("node").count().filter("count > 1"),
            "degrees",
        )
        return materialise(
            self._verified(
                materialise(self._likely(candidates, degrees), "likely"), degrees
            ),
            "links",
        )

    def not_compared(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that :meth:`links` has not compared yet."""
        return candidates.join(
            reduce(lambda acc, df: acc.union(df), self.compared),
            ["a", "b"],
            "left_anti",
        )

    def shingles(self, nodes: DataFrame) -> DataFrame:
        """Return one ``(node, size, shingle)`` row for every shingle of the given nodes."""
        shingle_words = self.shingle_words

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", _BATCH_BYTES):
                hashes, sizes = _shingle_hashes(batch["text"], shingle_words)
                doc_indices = lengths_to_segment_ids(sizes)
                columns = [
                    batch["node"].take(doc_indices),
                    sizes[doc_indices],
                    hashes.view(np.int64),
                ]
                yield pa.record_batch(columns, ["node", "size", "shingle"])

        return materialise(
            map_batches(
                self.texts(nodes),
                explode_shingles,
                "node long, size long, shingle long",
            ),
            "shingles",
        )

    def prefixes(self, shingles: DataFrame) -> DataFrame:
        """Return each node's prefix (its rarest ``shingles``), omitting shingles that occur in only one node.

        Each row has its node's ``size`` and, in ``left``, the number of shingles from this one onward in frequency
        order. Two similar sets share a shingle that is in the prefix of the larger and ``is_indexed`` for the smaller
        (Xiao et al., WWW 2008).
        """
        size, remaining = F.col("size"), F.col("left")
        frequencies = materialise(
            shingles.groupBy("shingle").count().filter("count > 1"), "frequencies"
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("count"), "shingle"
        )
        ranked = broadcast_or_salted_join(shingles, frequencies, "shingle", "node")
        ranked = ranked.withColumn("left", F.row_number().over(frequency_window))
        is_indexed = _meets_ratio(
            remaining, 2 * self.threshold / (1 + self.threshold), size
        )
        prefix_rows = ranked.filter(_meets_ratio(remaining, self.threshold, size))
        return materialise(
            prefix_rows.select(
                "shingle", "node", "size", "left", is_indexed.alias("is_indexed")
            ),
            "prefixes",
        )

    def in_turn(self, prefix_rows: DataFrame) -> DataFrame:
        """Return the cross-component prefix rows that can still match, ranked within each shingle as ``turn``.

        Rows with the most slack over the required overlap rank first. Ranks are derived from a histogram, so no task
        has to sort the rows of a frequent shingle. All rows of an infrequent shingle get rank 0.
        """
        min_overlap = self.threshold / (1 + self.threshold)
        eligible = prefix_rows.filter(
            _meets_ratio(F.col("left"), min_overlap, F.col("size") + F.col("smallest"))
        )
        slack = (
            F.col("left") * F.lit(min_overlap.denominator).cast("long")
            - F.col("size") * min_overlap.numerator
        )
        eligible = eligible.withColumn(
            "level", F.struct("shingle", slack.alias("spare"))
        )
        histogram = (
            eligible.filter(F.col("count") > _ONE_ROUND_ROWS).groupBy("level").count()
        )
        rank_offset = F.sum("count").over(
            Window.partitionBy("level.shingle").orderBy(F.desc("level.spare"))
        ) - F.col("count")
        histogram = materialise(histogram.withColumn("ahead", rank_offset), "levels")
        ranked = broadcast_or_salted_join(
            eligible.withColumnRenamed("count", "rows"),
            histogram,
            "level",
            "node",
            "left",
        )
        rank = F.coalesce(
            F.col("ahead") + F.pmod(F.xxhash64("node"), F.col("count")), F.lit(0)
        )
        return ranked.select(
            *_PREFIX_COLUMNS,
            rank.alias("turn"),
            "component",
            "is_home",
            "away",
            F.col("rows").alias("count"),
        )

    def prefix_pairs(self, prefix_rows: DataFrame, rank_limit: Column) -> DataFrame:
        """Return the cross-component pairs that pass the prefix filter and include at least one active row.

        A row is active if its ``turn`` is below ``rank_limit``. Rows of a shingle's dominant component (``is_home``)
        are never paired with each other. Each shingle has two join keys (``lane``): one pairs active non-dominant rows
        with all rows, and the other pairs active dominant rows with inactive non-dominant rows. For each key, the
        larger side is salted across tasks and the smaller side is replicated.
        """
        is_active = F.col("turn") < rank_limit
        is_dominant = F.col("is_home")
        is_larger_side = is_dominant == (rank_limit > F.col("away"))

        def build_join_side(alias: str, *conditions: Column) -> DataFrame:
            join_keys = F.array(
                *(
                    F.when(condition, F.xxhash64("shingle", F.lit(i)))
                    for i, condition in enumerate(conditions)
                )
            )
            row = F.struct(*_PREFIX_COLUMNS, "component", "bitmap").alias(alias)
            return prefix_rows.select(F.explode(join_keys).alias("lane"), row).filter(
                "lane IS NOT NULL"
            )

        salted_side = build_join_side(
            "a", F.lit(True), (is_active == is_dominant) & is_larger_side
        )
        replicated_side = build_join_side(
            "b", is_active & ~is_dominant, (is_active == is_dominant) & ~is_larger_side
        )
        min_overlap = self.threshold / (1 + self.threshold)
        can_match = F.expr("a.component != b.component")
        can_match &= F.expr(
            "IF(a.size < b.size OR a.size = b.size AND a.node < b.node, a.is_indexed, b.is_indexed)"
        )
        total_size = F.col("a.size") + F.col("b.size")
        can_match &= _meets_ratio(F.least("a.left", "b.left"), min_overlap, total_size)
        hamming_distance = sum(
            F.expr(f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])")
            for word in range(_BITMAP_WORDS)
        )
        can_match &= _meets_ratio(
            total_size - hamming_distance, 2 * min_overlap, total_size
        )
        return _canonical_pairs(
            salted_join(salted_side, replicated_side, "lane", "a.node").filter(
                can_match
            ),
            "a.node",
            "b.node",
        )


def _bitmaps(shingles: DataFrame) -> DataFrame:
    """Build a parity ``bitmap`` for each node.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is at most the size of their sets'
    symmetric difference.
    """
    word_index = F.expr(f"pmod(shiftright(shingle, 6), {_BITMAP_WORDS})")
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    words = (
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(_BITMAP_WORDS)
    )
    return materialise(
        shingles.groupBy("node").agg(F.array(*words).alias("bitmap")), "bitmaps"
    )


def _canonical_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return pairs.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    )


def _pair_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def _join_endpoint_columns(
    pairs: DataFrame, node_attrs: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Join ``node_attrs`` to both endpoints of each pair, adding its columns as ``a_<column>`` and ``b_<column>``."""
    for side, other_side in ("ab", "ba"):
        side_attrs = node_attrs.toDF(
            *(
                side if name == "node" else f"{side}_{name}"
                for name in node_attrs.columns
            )
        )
        pairs = salted_join(
            pairs,
            side_attrs,
            side,
            other_side,
            counts=degrees.withColumnRenamed("node", side),
        )
    return pairs


def _cross_component_rows(
    df: DataFrame, key: str, components: DataFrame, **min_columns: Column
) -> DataFrame:
    """Return the rows whose key spans several components, with the key's row ``count`` and ``min_columns`` minima.

    A key's *dominant* component is the one with the most rows for that key. ``is_home`` flags that component's rows,
    and ``away`` counts the others.
    """
    with_components = _with_components(df, components)
    min_aggs = (F.min(column).alias(name) for name, column in min_columns.items())
    component_stats = with_components.groupBy(key, "component").agg(
        F.count("*").alias("count"), *min_aggs
    )
    key_stats = component_stats.groupBy(key).agg(
        F.count("*").alias("components"),
        F.sum("count").alias("count"),
        (F.sum("count") - F.max("count")).alias("away"),
        F.max(F.struct("count", "component")).component.alias("home"),
        *(F.min(name).alias(name) for name in min_columns),
    )
    unresolved = broadcast_or_salted_join(
        with_components,
        materialise(key_stats.filter("components > 1").drop("components"), "keys"),
        key,
        "node",
    )
    return materialise(
        unresolved.withColumn("is_home", F.col("component") == F.col("home")).drop(
            "home"
        ),
        "contested",
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _resolve_large_buckets(
    search: _SimilaritySearch,
    nodes: DataFrame,
    components: DataFrame,
    pending_pairs: DataFrame,
) -> DataFrame:
    """Return the components after merging all similar ``nodes``. ``pending_pairs`` are compared in the first round.

    Each round sets a rank limit per shingle that caps its pairs at a multiple of its row count, and that multiple
    grows every round. Processed rows are dropped, as are shingles whose remaining rows are all in one component.
    """
    indexed_size = F.when(F.col("is_indexed"), F.col("size"))
    pairs_per_row = _ROUND_GROWTH
    shingles = search.shingles(nodes)
    bitmaps = _bitmaps(shingles).hint("merge")
    prefix_rows = search.in_turn(
        _cross_component_rows(
            search.prefixes(shingles), "shingle", components, smallest=indexed_size
        )
    )
    while True:
        rank_limit = F.col("count") / F.col("away") * pairs_per_row
        candidates = search.prefix_pairs(
            prefix_rows.join(bitmaps, "node", "left"), rank_limit
        ).union(pending_pairs)
        components = _merge_components(
            components, search.links(search.not_compared(candidates))
        )
        remaining = prefix_rows.filter(F.col("turn") >= rank_limit).select(
            *_PREFIX_COLUMNS, "turn"
        )
        if (
            remaining.isEmpty()
            or (
                prefix_rows := _cross_component_rows(remaining, "shingle", components)
            ).isEmpty()
        ):
            return components
        pending_pairs = pending_pairs.limit(0)
        pairs_per_row = pairs_per_row * _ROUND_GROWTH


def _find_components(search: _SimilaritySearch) -> DataFrame:
    members = search.shared_buckets().filter("node != pivot")
    components = connected_components(
        search.links(_canonical_pairs(members, "node", "pivot"))
    )

    unresolved = _cross_component_rows(
        members.filter("count > 2").select("bucket", "node"), "bucket", components
    )
    small_buckets = unresolved.filter(f"count <= {_SMALL_BUCKET_SIZE}")
    large_buckets = unresolved.filter(f"count > {_SMALL_BUCKET_SIZE}")
    cross_component_pairs = small_buckets.alias("a").join(
        small_buckets.alias("b"),
        F.expr("a.bucket = b.bucket AND a.component < b.component"),
    )
    candidates = _canonical_pairs(cross_component_pairs, "a.node", "b.node")
    if large_buckets.isEmpty():
        return _merge_components(
            components, search.links(search.not_compared(candidates))
        )
    return _resolve_large_buckets(
        search, large_buckets.select("node"), components, candidates
    )


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    registers: int = REGISTERS,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words over the whole text, lower-cased in A-Z
    only; a shorter text is one shingle. Two documents share an edge if the Jaccard similarity of their sets is at
    least ``threshold``. ``component_id`` is the smallest id in the connected component, and that document is the one
    ``kept``. Every edge is verified on the full sets. The sketches' false-negative rate is below one in a million at
    the threshold, and far lower for more similar pairs.

    A null text or one without words has an empty set and no edges. Null and duplicate ids are handled by
    :func:`deduplicate_by_id`, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    docs = deduplicate_by_id(select_id_and_text(docs))
    sketches = materialise(sketch_documents(docs, shingle_words, registers), "sketches")
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "registers"
    )
    nodes = materialise(
        by_fingerprint.agg(F.min("doc_id").alias("node"), F.count("*").alias("count")),
        "nodes",
    )
    node_sketches = nodes.select("node", "n_shingles", "registers")
    search = _SimilaritySearch(
        docs,
        node_sketches,
        shingle_words,
        Fraction(threshold).limit_denominator(),
        registers,
    )

    clusters = _with_components(nodes, _find_components(search)).filter(
        "count > 1 OR component != node"
    )
    clusters = materialise(
        clusters.select("fingerprint", "component", "count"), "groups"
    )
    marked = broadcast_or_salted_join(
        sketches.drop("registers"), clusters, "fingerprint", "doc_id", "left"
    )
    component_id = F.coalesce("component", "doc_id")
    is_representative = component_id == F.col("doc_id")
    return marked.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the representative row of each :func:`mark_near_duplicates` cluster, with all of its columns."""
    docs = deduplicate_by_id(docs)
    marked = mark_near_duplicates(docs, shingle_words, threshold)
    duplicate_ids = materialise(marked.filter("NOT kept").select("doc_id"), "dropped")
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
