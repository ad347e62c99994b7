"""Small numpy and Arrow helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns changes its value, beginning with 0."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes sum to at most ``limit``. A larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size in bytes of each text."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same whole rows, in batches that hold about ``max_bytes`` of ``column``, to bound working memory."""
    for batch in batches:
        for part in bounded_slices(byte_lengths(batch[column]) + 1, max_bytes):
            yield batch[part]


def flatten_binary_array(
    cells: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The content of text or binary cells end to end, read as ``dtype``, and how many values each cell holds."""
    cells = cells.cast(pa.large_binary())
    offsets = np.frombuffer(
        cells.buffers()[1], np.int64, len(cells) + 1, 8 * cells.offset
    )
    data = np.frombuffer(cells.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_values`."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as one list each."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-case A-Z and split at ASCII white space.

    Returns the distinct words, every word in order as a position among those, and each text's number of words.
    """
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = byte_lengths(pieces.values) > 0
    words = pieces.values.filter(is_word).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]),
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of contiguous bytes that reads, at every position, the next eight as one number."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
