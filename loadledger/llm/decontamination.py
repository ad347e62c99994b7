"""Detect benchmark contamination in documents using approximate string matching.

Text is normalised to lower-case letters and digits, with each run of other characters collapsed to one space. A
*passage* is a fixed-length substring of a benchmark item, and a document is contaminated if it contains any passage
within a maximum edit distance. The search uses the q-gram filter and banded alignment of :mod:`loadledger.llm.qgrams`.
Documents are never shuffled: the benchmark is broadcast in blocks that fit a memory budget, and each worker indexes a
block once.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.llm.arrays import lengths_to_offsets, split_batches
from loadledger.llm.frames import (
    broadcast_if_small,
    map_batches,
    deduplicate_by_id,
    materialise,
    text_or_empty,
    select_id_and_text,
)
from loadledger.llm.qgrams import ItemIndex

PASSAGE_CHARS = 80
EXACT_BELOW = 24
ERROR_RATE = 0.1
INDEX_BYTES = 512 << 20

_MATCHES_SCHEMA = (
    "doc_id long, item_id long, passages long, edits long, start long, end long"
)
_SPACE = ord(" ")
# A Unicode noncharacter delimits the texts in a batch. It normalises to 0, which never matches.
_SEPARATOR = "\uffff"
# Code point ranges of scripts written without spaces between words: Thai to Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPTS = (
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x2E80,
    0xA4D0,
    0xF900,
    0xFB00,
    0xFF66,
    0xFFA0,
)
# Peak memory usage while building an index.
_INDEX_BYTES_PER_CHAR = 64
_BATCH_BYTES = 1 << 20


def _folding() -> np.ndarray:
    """Build the character folding table. Code points outside the Basic Multilingual Plane map to themselves."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[: ord(_SEPARATOR)] = [
        ord(c.lower()[0]) if c.isalnum() else _SPACE
        for c in map(chr, range(ord(_SEPARATOR)))
    ]
    table[ord(_SEPARATOR)] = 0
    return table


def _normalise_text(
    text: str, folding_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and a mask of the characters retained from ``text``."""
    chars = folding_table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] != _SPACE
    return chars[keep_mask], keep_mask


def _is_inside_word(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position is between two letters or digits of scripts with space-delimited words."""
    chars = text.take([positions - 1, positions], mode="wrap")
    return (
        (chars > _SPACE)
        & (chars < ord(_SEPARATOR))
        & (np.digitize(chars, _UNSPACED_SCRIPTS) % 2 == 0)
    ).all(axis=0)


class _BenchmarkSearcher:
    """A worker-local search index over one block of the benchmark."""

    def __init__(
        self, items: pa.Table, passage_chars: int, error_rate: float, exact_below: int
    ):
        self._folding = _folding()
        self._exact_below = exact_below
        self._gap = passage_chars // 4 + 1
        texts = pc.replace_substring(items["text"], _SEPARATOR, " ").to_pylist()
        chars = _normalise_text(
            f" {_SEPARATOR} ".join(["", *texts, ""]), self._folding
        )[0]
        separators = np.flatnonzero(chars == 0)
        starts = separators[:-1] + 2
        lengths = np.diff(separators) - 3
        has_text = lengths > 0
        self._item_ids = items["item_id"].filter(has_text)
        starts = starts[has_text]
        lengths = lengths[has_text]
        self._index = ItemIndex(
            chars, starts, lengths, passage_chars, error_rate * (lengths >= exact_below)
        )

    def _hits(self, texts: pa.Array) -> Iterator[pa.Table]:
        """Yield the matched passages, each with its ``row`` index in ``texts`` and its span in that text."""
        lengths = pc.utf8_length(texts).to_numpy().astype(int)
        text, keep_mask = _normalise_text(
            (_SEPARATOR * self._gap).join([*texts.to_pylist(), ""]), self._folding
        )
        source_idx = np.flatnonzero(keep_mask)
        offsets = lengths_to_offsets(lengths + self._gap)
        for hits in self._index.search(text):
            item, passage, end, edits = hits.T
            width = self._index.widths[item]
            first, middle, last = source_idx.take(
                [end - width, end - 1 - width // 2, end - 1], mode="clip"
            )
            row = np.searchsorted(offsets, middle, "right") - 1
            span = {
                "start": np.maximum(first - offsets[row], 0),
                "end": np.minimum(last + 1 - offsets[row], lengths[row]),
            }
            splits_word = (width < self._exact_below) & (
                _is_inside_word(text, end - width) | _is_inside_word(text, end)
            )
            yield pa.table(
                {"row": row, "item": item, "passage": passage, "edits": edits, **span}
            ).filter(~splits_word)

    def matches(self, docs: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Return one row for each matching pair of document and benchmark item."""
        aggregations = [("edits", "min"), ("start", "min"), ("end", "max")]

        def merge_hits(*tables: pa.Table) -> pa.Table:
            by_passage = pa.concat_tables(tables).group_by(
                ["row", "item", "passage"], use_threads=False
            )
            return by_passage.aggregate(aggregations).rename_columns(
                tables[0].column_names
            )

        hits = self._hits(docs["text"])
        if (first := next(hits, None)) is None:
            return []
        by_item = reduce(merge_hits, hits, first).group_by(
            ["row", "item"], use_threads=False
        )
        row, item, *metrics = by_item.aggregate(
            [("passage", "count_distinct"), *aggregations]
        ).columns
        columns = [docs["doc_id"].take(row), self._item_ids.take(item), *metrics]
        return pa.table(
            columns, ["doc_id", "item_id", "passages", "edits", "start", "end"]
        ).to_batches()


def _block_matches(docs: DataFrame, items: pa.Table, *settings: float) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast({"items": items})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            # Workers reuse broadcast values across tasks, so cache the index there.
            if "searcher" not in broadcast_block.value:
                broadcast_block.value["searcher"] = _BenchmarkSearcher(
                    broadcast_block.value["items"], *settings
                )
            yield from broadcast_block.value["searcher"].matches(batch)

    try:
        return materialise(
            map_batches(docs, search_partition, _MATCHES_SCHEMA), "benchmark-matches"
        )
    finally:
        broadcast_block.destroy()


def _split_benchmark(
    items: DataFrame, block_chars: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively hash-partition the benchmark until each block has one item or at most ``block_chars`` characters."""
    num_items, total_chars = items.agg(
        F.count("*"), F.sum(F.length("text") + 3)
    ).first()
    if num_items > 1 and total_chars > block_chars:
        num_buckets = math.ceil(1.1 * total_chars / block_chars)
        for bucket in range(num_buckets):
            in_bucket = (
                F.pmod(F.xxhash64("item_id", "text", F.lit(depth)), F.lit(num_buckets))
                == bucket
            )
            yield from _split_benchmark(items.filter(in_bucket), block_chars, depth + 1)
    elif num_items:
        yield items.toArrow()


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_chars: int = PASSAGE_CHARS,
    error_rate: float = ERROR_RATE,
    exact_below: int = EXACT_BELOW,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row for each matching pair of document and ``benchmark(item_id, text)`` item.

    A passage is any ``passage_chars`` consecutive characters of an item (about thirteen words by default), or the whole
    item if shorter. It may match with up to ``error_rate`` edits per character. Items shorter than ``exact_below``
    characters must match exactly, and on word boundaries in scripts that have them. ``passages`` is the number of
    matched passages and ``edits`` is their minimum edit distance. ``start`` and ``end`` are the code point offsets of
    their overall span in the document, accurate to within the number of edits.

    Documents and items are never truncated. Text that is null or has no letters or digits never matches. Other columns
    are ignored, and rows with the same id, including null, are aggregated together. Each worker uses up to
    ``index_bytes`` for its index. By default that fits a block of 8 million benchmark characters, and each block
    requires one scan of ``docs``.
    """
    if not 1 <= exact_below <= passage_chars <= 10_000:
        raise ValueError("Expected 1 <= exact_below <= passage_chars <= 10000")
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    blocks = _split_benchmark(items, max(index_bytes // _INDEX_BYTES_PER_CHAR, 1))
    results = [
        _block_matches(
            select_id_and_text(docs), block, passage_chars, error_rate, exact_below
        )
        for block in blocks
    ]
    aggregations = {"passages": F.max, "edits": F.min, "start": F.min, "end": F.max}
    matches = reduce(
        lambda acc, df: acc.union(df),
        results or [docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA)],
    )
    return matches.groupBy("doc_id", "item_id").agg(
        *(func(name).alias(name) for name, func in aggregations.items())
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and per-item ``matches`` from :func:`benchmark_matches`.

    Null and duplicate ids are handled by :func:`deduplicate_by_id`. An empty benchmark flags no documents, and empty
    input yields empty output.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    match = F.struct("item_id", "passages", "edits", "start", "end")
    by_doc = (
        benchmark_matches(docs, benchmark, **settings)
        .groupBy("doc_id")
        .agg(F.collect_list(match).alias("matches"))
    )
    matches = F.sort_array(F.coalesce("matches", F.array())).alias("matches")
    return docs.join(by_doc, "doc_id", "left").select(
        "doc_id", F.isnotnull("matches").alias("contaminated"), matches
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Return the rows that :func:`mark_contaminated` reports as uncontaminated, preserving all columns."""
    docs = deduplicate_by_id(docs)
    matched_ids = materialise(
        benchmark_matches(docs, benchmark, **settings).select("doc_id").distinct(),
        "contaminated",
    )
    return docs.join(
        broadcast_if_small(matched_ids),
        docs["doc_id"] == matched_ids["doc_id"],
        "left_anti",
    )
