"""Exact deduplication that shuffles only the rows whose hash may be duplicated.

In the first pass, each task summarises its hashes as two sparse Bloom filters: ``seen`` (bits set at least once) and
``again`` (bits set at least twice). These are merged associatively, one index range per task, and only the possible
duplicates are folded into a small broadcast filter. The second pass tests every row against that filter. It has no
false negatives, so non-matching rows are unique and skip the shuffle; the rest are grouped by their full SHA-256.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm.arrays import to_binary_array, flatten_binary_array, run_starts
from loadledger.llm.frames import (
    column_function,
    salted_join,
    map_batches,
    deduplicate_by_id,
    shuffle_partitions,
    materialise,
    text_or_empty,
)

MAX_FILTER_BYTES = 256 << 20

# Split-block Bloom filter: each hash selects one 64-bit word and sets one bit in each of its bytes.
_FILTER_WORD_DTYPE = np.dtype([("index", "<i8"), ("seen", "<i8"), ("again", "<i8")])


def _digests(texts: pa.Array) -> pa.Array:
    lowered = pc.ascii_lower(texts).cast(pa.large_binary())
    return pa.array(
        [sha256(text.as_buffer()).digest() for text in lowered], pa.binary()
    )


def _text_digest() -> Column:
    return column_function(_digests, "binary")(text_or_empty())


def _probe(digests: pa.Array, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and bit mask for each digest."""
    digest_bytes = flatten_binary_array(digests)[0].reshape(-1, 32)
    masks = np.uint8(1) << (digest_bytes[:, 8:16] & 7)
    return digest_bytes.view("<i8")[:, 0] % num_words, masks.view("<i8").ravel()


def _merge_filter_words(words: np.ndarray) -> np.ndarray:
    """Merge partial filter words by index. A bit set in ``seen`` by two or more of them is also set in ``again``."""
    words = words[np.argsort(words["index"], kind="stable")]
    index = words["index"]
    seen = words["seen"]
    seen_again = words["again"]
    step = 1
    while len(left := np.flatnonzero(index[:-step] == index[step:])):
        seen_again[left] |= seen_again[left + step] | (seen[left] & seen[left + step])
        seen[left] |= seen[left + step]
        step *= 2
    return words[run_starts(index)]


def _build_duplicate_filter(digests: DataFrame, num_words: int) -> DataFrame:
    """Build a filter of ``num_words`` words and return ``(index, bits)`` for those that may hold a duplicate hash."""
    words_per_range = -(-num_words // (4 * shuffle_partitions(digests.sparkSession)))

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = [np.empty(0, _FILTER_WORD_DTYPE)]
        for batch in batches:
            parts.append(np.zeros(len(batch), _FILTER_WORD_DTYPE))
            parts[-1]["index"], parts[-1]["seen"] = _probe(batch["digest"], num_words)
        words = _merge_filter_words(np.concatenate(parts))
        range_ids, counts = np.unique(
            words["index"] // words_per_range, return_counts=True
        )
        yield pa.record_batch(
            {"range": range_ids, "words": to_binary_array(words, counts)}
        )

    def merge_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words = np.empty(0, _FILTER_WORD_DTYPE)
        for batch in batches:
            words = _merge_filter_words(
                np.concatenate(
                    [words, flatten_binary_array(batch["words"], _FILTER_WORD_DTYPE)[0]]
                )
            )
        words = words[words["again"].copy().view(np.uint8).reshape(-1, 8).all(axis=1)]
        yield pa.record_batch(
            {"index": words["index"].copy(), "bits": words["again"].copy()}
        )

    partial_filters = map_batches(
        digests.select("digest"), build_partial_filter, "range long, words binary"
    )
    return map_batches(
        partial_filters.repartition("range"),
        merge_partial_filters,
        "index long, bits long",
    )


def _build_duplicate_predicate(
    digests: DataFrame, max_filter_bytes: int
) -> Callable[[Column], Column]:
    """Run the first pass and return a predicate that matches every duplicate digest, with few false positives."""
    num_words = digests.count() + 1
    duplicate_filter = materialise(
        _build_duplicate_filter(digests, num_words), "filter"
    )
    bits = np.zeros(
        max(1, min(duplicate_filter.count(), max_filter_bytes // 8)), np.int64
    )
    folded_filter = (
        duplicate_filter.groupBy(F.col("index") % len(bits))
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    bits[folded_filter[0].to_numpy()] = folded_filter[1].to_numpy()
    broadcast_filter = digests.sparkSession.sparkContext.broadcast(bits)

    def may_be_duplicate(batch_digests: pa.Array) -> pa.Array:
        index, mask = _probe(batch_digests, num_words)
        return pa.array(
            (broadcast_filter.value[index % len(broadcast_filter.value)] & mask) == mask
        )

    return column_function(may_be_duplicate, "boolean")


def _materialise_digests(docs: DataFrame) -> DataFrame:
    return materialise(docs.select("doc_id", _text_digest().alias("digest")), "digests")


def _group_by_digest(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's binary SHA-256 ``digest`` per document.

    Texts are compared after ASCII lower-casing, with null treated as the empty string. In each duplicate group, the
    document with the largest id is kept. Null and duplicate ids are handled by :func:`deduplicate_by_id`. Other
    columns are ignored, and empty input produces an empty result.

    The broadcast filter uses eight bytes per duplicated text, up to ``max_filter_bytes``. Beyond that limit, false
    positives cause more unique rows to be shuffled, but the result is unchanged.
    """
    digests = _materialise_digests(deduplicate_by_id(docs.select("doc_id", "text")))
    is_candidate = _build_duplicate_predicate(digests, max_filter_bytes)(
        F.col("digest")
    )
    candidates = materialise(digests.filter(is_candidate), "suspects")
    unique = digests.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    marked = unique.unionByName(
        salted_join(candidates, _group_by_digest(candidates), "digest", "doc_id")
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id = keep_id").alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all columns. Unique texts are not shuffled."""
    docs = deduplicate_by_id(docs)
    digests = _materialise_digests(docs)
    may_be_duplicate = _build_duplicate_predicate(digests, max_filter_bytes)
    keep_ids = _group_by_digest(
        digests.filter(may_be_duplicate(F.col("digest")))
    ).select(F.col("keep_id").alias("doc_id"))
    is_candidate = may_be_duplicate(_text_digest())
    return docs.filter(~is_candidate).unionByName(
        docs.filter(is_candidate).join(keep_ids, "doc_id", "left_semi")
    )
