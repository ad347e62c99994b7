"""Remove substrings that occur in an earlier document, using longest previous factor (LPF) arrays.

Only matches of at least ``min_length`` bytes matter, so the corpus-wide suffix array can be partitioned into
independent buckets. Suffixes with a common prefix of that length share an anchor (see :mod:`loadledger.llm.fragments`),
which is the shuffle key. Each bucket holds a few megabytes, regardless of corpus size.

LPFs are computed in two stages. Before each shuffle they are computed at the start of each fragment, which removes
fully duplicated fragments map-side, like a combiner. Within each bucket they are then computed at every position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_starts,
    split_batches,
)
from loadledger.llm.fragments import MAX_WINDOWS, Fragments, extract_fragments
from loadledger.llm.frames import (
    map_batches,
    deduplicate_by_id,
    shuffle_partitions,
    materialise,
    select_id_and_text,
)
from loadledger.llm.suffix_array import longest_previous_factors

MIN_LENGTH = 50
BUCKET_BYTES = 6 << 20
FAN_OUT = 10_000

_SPAN = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])
# A block holds either fragments being shuffled to a group of buckets, or spans already identified as duplicates.
_BLOCKS = "target int, count int, headers binary, texts binary, spans binary"
_BLOCK_FIELDS = pa.schema(
    {
        "target": pa.int32(),
        "count": pa.int32(),
        "headers": pa.binary(),
        "texts": pa.binary(),
        "spans": pa.binary(),
    }
)
_CUT_BYTES = 4 << 20
_SORTED_SUFFIXES = 200_000
_MAX_TASKS = 200_000
_MAX_HOT_ANCHORS = 1 << 20
_HOT_SAMPLE_COUNT = 200


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], min_length: int, hot_anchors: np.ndarray
) -> Iterator[Fragments]:
    for batch in batches:
        data, sizes = flatten_binary_array(batch["text"])
        offsets = lengths_to_offsets(sizes)
        doc_ids = batch["doc_id"].to_numpy()
        for start in range(0, len(data), _CUT_BYTES):
            n_bytes = min(_CUT_BYTES, len(data) - start)
            yield extract_fragments(
                data[start:], n_bytes, offsets - start, doc_ids, min_length, hot_anchors
            )


def _find_shared_anchor_fragments(fragments: Fragments) -> np.ndarray:
    """Return the indices of fragments whose anchor also occurs in another document. Only these can share a window."""
    anchors = pa.array(fragments.anchors()).dictionary_encode()
    anchor_ids = anchors.indices.to_numpy()
    doc_ids = fragments.header["doc_id"]
    doc_by_anchor = np.empty(len(anchors.dictionary), np.int64)
    is_shared = np.zeros(len(anchors.dictionary), bool)
    doc_by_anchor[anchor_ids] = doc_ids
    is_shared[anchor_ids[doc_by_anchor[anchor_ids] != doc_ids]] = True
    return np.flatnonzero(is_shared[anchor_ids])


def _build_spans(
    header: np.ndarray, start_offset: np.ndarray | int, end_offset: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(header), _SPAN)
    spans["doc_id"] = header["doc_id"]
    spans["start"], spans["end"] = (
        header["start"] + start_offset,
        header["start"] + end_offset,
    )
    return spans


def _split_duplicate_fragments(fragments: Fragments) -> tuple[np.ndarray, Fragments]:
    """Return the spans of fragments that occur in full in an earlier document, and the remaining fragments."""
    rows = _find_shared_anchor_fragments(fragments)
    header = fragments.header[rows]
    lengths = header["windows"].astype(int) + fragments.min_length - 1
    is_duplicate = (
        longest_previous_factors(
            fragments.text[rows], header["doc_id"], fragments.min_length
        )
        >= lengths
    )
    return (
        _build_spans(header[is_duplicate], 0, lengths[is_duplicate]),
        fragments[np.delete(np.arange(len(fragments)), rows[is_duplicate])],
    )


def _find_duplicate_windows(fragments: Fragments) -> np.ndarray:
    """Return the spans of all windows that occur in an earlier document."""
    fragments, min_length = (
        fragments[_find_shared_anchor_fragments(fragments)],
        fragments.min_length,
    )
    # Repetitive documents have many identical fragments, so deduplicate before sorting. This also groups by anchor.
    anchor_doc_pairs = np.column_stack(
        [fragments.anchors(), fragments.header["doc_id"].view(np.uint64)]
    )
    dedup_keys = np.column_stack([anchor_doc_pairs.view(np.uint8), fragments.text])
    _, first_rows, inverse = np.unique(
        dedup_keys.view(f"V{dedup_keys.shape[1]}").ravel(), True, True
    )
    distinct = fragments[first_rows]
    window_counts = distinct.header["windows"].astype(int)
    group_offsets = np.append(
        run_starts(anchor_doc_pairs[first_rows, 0]), len(distinct)
    )

    is_duplicate = np.zeros((len(distinct), MAX_WINDOWS + 2), bool)
    for groups in bounded_slices(
        np.diff(lengths_to_offsets(window_counts)[group_offsets]), _SORTED_SUFFIXES
    ):
        chunk = slice(group_offsets[groups.start], group_offsets[groups.stop])
        row = lengths_to_segment_ids(window_counts[chunk])
        window = ranges(0, window_counts[chunk])
        padded = np.pad(distinct.text[chunk], ((0, 0), (0, MAX_WINDOWS)))
        suffixes = sliding_window_view(padded, distinct.text.shape[1], axis=1)[
            row, window
        ]
        lpf = longest_previous_factors(
            suffixes, distinct.header["doc_id"][chunk][row], min_length
        )
        is_duplicate[chunk][row, window + 1] = lpf > 0
    row, boundaries = np.nonzero(np.diff(is_duplicate)[inverse])
    return _build_spans(
        fragments.header[row[::2]], boundaries[::2], boundaries[1::2] + min_length - 1
    )


@dataclass(frozen=True)
class _ShuffleRoute:
    """Routes fragments to their buckets. In each shuffle stage, ``group_size`` consecutive buckets share a target."""

    min_length: int
    buckets: int
    hot_anchors: np.ndarray
    held_fragments: int

    def send(self, fragments: Fragments, group_size: int) -> pa.RecordBatch:
        """Emit fully duplicated fragments as spans, and compress the rest into one block per target."""
        spans, fragments = _split_duplicate_fragments(fragments)
        targets = fragments.buckets(self.buckets, self.hot_anchors) // group_size
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        blocks = [{"target": len(spans), "count": 0, "spans": spans.tobytes()}]
        for rows in np.split(order, run_starts(targets[order]))[1:]:
            blocks.append(
                dict(
                    zip(
                        _BLOCK_FIELDS.names,
                        (targets[rows[0]], *fragments[rows].compress()),
                    )
                )
            )
        return pa.RecordBatch.from_pylist(blocks, _BLOCK_FIELDS)

    def unpack(self, block: dict) -> Fragments:
        """Decompress a block into fragments."""
        return Fragments.decompress(
            block["count"], block["headers"], block["texts"], self.min_length
        )

    def cut(
        self, group_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split documents into fragments and build the blocks for the first shuffle."""
        return (
            self.send(fragments, group_size)
            for fragments in _extract_fragments(
                batches, self.min_length, self.hot_anchors
            )
        )

    def relay(
        self, group_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Regroup blocks for another shuffle, which keeps them large enough to compress at very high bucket counts."""
        for batch in batches:
            yield batch.filter(batch["spans"].is_valid())
            batch = batch.filter(batch["spans"].is_null())
            for chunk in bounded_slices(batch["count"].to_numpy(), self.held_fragments):
                yield self.send(
                    Fragments.concatenate(
                        [self.unpack(block) for block in batch[chunk].to_pylist()]
                    ),
                    group_size,
                )

    def _sort_bucket(self, blocks: Iterator[dict]) -> Iterator[np.ndarray]:
        buffered, free_capacity = [], self.held_fragments
        for block in blocks:
            if block["spans"] is not None:
                yield np.frombuffer(block["spans"], _SPAN)
                continue
            buffered.append(self.unpack(block))
            free_capacity -= block["count"]
            # A very common passage arrives once from every upstream task, so deduplicate the buffer when it fills.
            if free_capacity < 0:
                spans, remaining = _split_duplicate_fragments(
                    Fragments.concatenate(buffered)
                )
                buffered = [remaining]
                free_capacity = max(self.held_fragments, len(remaining))
                yield spans
        if buffered:
            buffered = Fragments.concatenate(buffered)
            spans, buffered = _split_duplicate_fragments(
                buffered[_find_shared_anchor_fragments(buffered)]
            )
            yield spans
            yield _find_duplicate_windows(buffered)

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans of each bucket after the final shuffle."""
        chunks = (
            batch.slice(row, 64)
            for batch in batches
            for row in range(0, len(batch), 64)
        )
        blocks = (block for chunk in chunks for block in chunk.to_pylist())
        for _, bucket in groupby(blocks, key=lambda block: block["target"]):
            for spans in self._sort_bucket(bucket):
                yield pa.record_batch(
                    {name: np.ascontiguousarray(spans[name]) for name in _SPAN.names}
                )


def _find_hot_anchors(
    docs: DataFrame, min_length: int, fragments_per_bucket: int
) -> np.ndarray:
    """Use a sample to find skewed anchors that would each fill a bucket. They affect partitioning, never the result."""

    def count_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in _extract_fragments(
            batches, min_length, np.empty(0, np.uint64)
        ):
            # Count only distinct fragments: partitioning by window would not spread identical ones across buckets.
            texts = to_binary_array(
                fragments.text.ravel(), np.full(len(fragments), fragments.text.shape[1])
            )
            fragment_table = pa.table(
                {"anchor": fragments.anchors().view(np.int64), "text": texts}
            )
            partial_counts = fragment_table.group_by(
                "anchor", use_threads=False
            ).aggregate([("text", "count_distinct")])
            yield from partial_counts.select(
                ["anchor", "text_count_distinct"]
            ).rename_columns(["anchor", "n"]).to_batches()

    sample = docs.sample(min(1.0, _HOT_SAMPLE_COUNT / fragments_per_bucket), seed=0)
    counts = (
        map_batches(sample, count_by_anchor, "anchor long, n long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
    )
    hot_anchors = (
        counts.filter(F.col("n") > _HOT_SAMPLE_COUNT)
        .orderBy(F.desc("n"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64)


def repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return possibly overlapping ``(doc_id, start, end)`` byte ranges covering all text found in earlier documents.

    ``docs`` must have unique ids and no nulls. Each task sorts the suffixes of about ``bucket_bytes`` of text at a time
    and writes to at most ``fan_out`` targets. With more buckets than that, the shuffle runs in multiple stages.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        shuffle_partitions(docs.sparkSession), -(-total_bytes // bucket_bytes)
    )
    fragments_per_bucket = 1 + 2 * total_bytes // n_buckets // MAX_WINDOWS
    hot_anchors = _find_hot_anchors(docs, min_length, fragments_per_bucket)
    route = _ShuffleRoute(
        min_length,
        n_buckets,
        hot_anchors,
        held_fragments=3 * bucket_bytes // MAX_WINDOWS,
    )

    def shuffle_by_target(blocks: DataFrame, group_size: int) -> DataFrame:
        n_partitions = min(-(-n_buckets // group_size), _MAX_TASKS)
        return blocks.repartitionById(
            n_partitions, F.col("target") % n_partitions
        ).sortWithinPartitions("target")

    group_size = 1
    while group_size * fan_out < n_buckets:
        group_size *= fan_out
    blocks = shuffle_by_target(
        map_batches(docs, partial(route.cut, group_size), _BLOCKS), group_size
    )
    while group_size := group_size // fan_out:
        blocks = shuffle_by_target(
            map_batches(blocks, partial(route.relay, group_size), _BLOCKS), group_size
        )
    return map_batches(blocks, route.sort, "doc_id long, start int, end int")


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, sizes = flatten_binary_array(batch["text"])
    offsets = lengths_to_offsets(sizes)
    spans = batch["spans"].flatten()
    doc_rows = lengths_to_segment_ids(
        batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts = offsets[doc_rows] + spans.field("start").to_numpy()
    max_ends = np.maximum.accumulate(offsets[doc_rows] + spans.field("end").to_numpy())
    is_new_range = np.ones(len(doc_rows), bool)
    is_new_range[1:] = (starts[1:] > max_ends[:-1]) | (doc_rows[1:] != doc_rows[:-1])
    doc_rows = doc_rows[is_new_range]
    starts = starts[is_new_range]
    ends = max_ends[np.roll(is_new_range, -1)]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_rows], ends - offsets[doc_rows]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": sizes,
            "removed": to_list_array(
                removed_spans, np.bincount(doc_rows, minlength=len(batch))
            ),
            "kept": to_binary_array(
                retained_bytes,
                sizes - np.bincount(doc_rows, ends - starts, len(batch)).astype(int),
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, merged ``removed`` byte ranges and ``kept`` bytes.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs in a document with a smaller id.
    The first occurrence is therefore retained, as are repeats confined to one document. Matching uses the original
    input. A range may end inside a multibyte character; use ``make_valid_utf8`` to convert ``kept`` back to text.

    Null text is treated as empty, and fragment size does not depend on document length. Null and duplicate ids are
    handled by :func:`deduplicate_by_id`. Other columns are ignored, and empty input gives empty output.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    spans = materialise(
        repeated_spans(docs, min_length, bucket_bytes, fan_out), "spans"
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return map_batches(
        docs.join(spans_by_doc.hint("merge"), "doc_id", "left"),
        lambda batches: map(_remove_spans, split_batches(batches, "text", _CUT_BYTES)),
        "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary",
    )
