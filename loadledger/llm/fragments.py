"""Split texts into fragments so that their suffixes can be shuffled to the tasks that sort them.

A *window* is the ``min_length`` bytes at one position. Its *anchor* is its minimizer: the substring of a fixed
shorter length with the smallest hash. Equal windows have equal anchors, and adjacent windows usually share an anchor.
A *fragment* is a run of windows with the same anchor, so one shuffled record covers about sixteen windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loadledger.llm.arrays import (
    sliding_uint64_view,
    mix64,
    lengths_to_segment_ids,
    ranges,
)

MAX_WINDOWS = 31
HEADER = np.dtype(
    [("doc_id", "<i8"), ("start", "<u4"), ("windows", "u1"), ("anchor", "u1")]
)

_TILE = 1 << 15
_POSITION_MASK = np.uint64(0xFF)


def _anchor_length(min_length: int) -> int:
    return max(8, min_length - MAX_WINDOWS + 1)


def _hash(read_uint64: Callable[[int], np.ndarray], length: int) -> np.ndarray:
    """Hash ``length``-byte strings, read eight bytes at a time by ``read_uint64(offset)``. The low byte is zeroed."""
    hashes = np.uint64(0)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = (hashes ^ read_uint64(offset)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes & ~_POSITION_MASK


def _hash_at(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    uint64_view = sliding_uint64_view(data)
    return _hash(lambda offset: uint64_view[positions + offset], length)


def _minimizers(
    data: np.ndarray, num_windows: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor-change flags and window-relative anchor offsets for the first ``num_windows`` windows."""
    uint64_view = sliding_uint64_view(data)
    anchor_length = _anchor_length(min_length)
    num_candidates = min_length - anchor_length + 1
    anchor_changed = np.ones(num_windows + 1, bool)
    anchor_offsets = np.empty(num_windows, np.uint8)
    positions = np.arange(_TILE + num_candidates, dtype=np.uint64) & _POSITION_MASK
    for start in range(0, num_windows, _TILE):
        size = min(_TILE, num_windows - start)
        tile = uint64_view[
            start : start + size + num_candidates + anchor_length - 8
        ].copy()
        minima = (
            _hash(
                lambda offset: tile[offset : offset + size + num_candidates],
                anchor_length,
            )
            | positions[: size + num_candidates]
        )
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        anchor_changed[start + 1 : start + size + 1] = (
            minima[1:] ^ minima[:-1]
        ) > _POSITION_MASK
        anchor_offsets[start : start + size] = (
            minima[:size] - positions[:size]
        ).astype(np.uint8)
    return anchor_changed[:num_windows], anchor_offsets


@dataclass(frozen=True)
class Fragments:
    """A batch of fragments. ``text[i]`` holds the bytes for ``header[i]``, each incremented by 1, then zero-padded."""

    header: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.header)

    def __getitem__(self, rows: np.ndarray) -> Fragments:
        return Fragments(self.header.take(rows), self.text.take(rows, axis=0))

    @property
    def min_length(self) -> int:
        """The window length in bytes."""
        return self.text.shape[1] - MAX_WINDOWS + 1

    def anchors(self) -> np.ndarray:
        """Return the hash of each fragment's anchor."""
        positions = np.arange(len(self)) * self.text.shape[1] + self.header["anchor"]
        return _hash_at(self.text.ravel(), positions, _anchor_length(self.min_length))

    def buckets(self, num_buckets: int, hot_anchors: np.ndarray) -> np.ndarray:
        """Assign each fragment to a bucket by hashing its anchor, or its single window if the anchor is a hot key."""
        keys = self.anchors()
        hot_indices = np.flatnonzero(np.isin(keys, hot_anchors))
        keys[hot_indices] = _hash_at(
            self.text.ravel(), hot_indices * self.text.shape[1], self.min_length
        )
        return (mix64(keys) % np.uint64(num_buckets)).astype(int)

    def compress(self) -> tuple[int, bytes, bytes]:
        """Return the count and the compressed headers and texts for shuffling. Headers are stored as byte planes."""
        codec = pa.Codec("zstd", 3)
        planes = self.header.view(np.uint8).reshape(len(self), -1).T
        return (
            len(self),
            codec.compress(planes.tobytes(), True),
            codec.compress(self.text[self.text != 0], True),
        )

    @staticmethod
    def decompress(
        count: int, headers: bytes, texts: bytes, min_length: int
    ) -> Fragments:
        """Rebuild fragments from the output of :meth:`compress`."""
        planes = np.frombuffer(
            pa.decompress(headers, count * HEADER.itemsize, "zstd"), np.uint8
        )
        header = np.frombuffer(planes.reshape(-1, count).T.tobytes(), HEADER)
        is_text = _text_masks(min_length)[header["windows"]]
        text = np.zeros(is_text.shape, np.uint8)
        text[is_text] = np.frombuffer(
            pa.decompress(texts, np.count_nonzero(is_text), "zstd"), np.uint8
        )
        return Fragments(header, text)

    @staticmethod
    def concatenate(parts: Sequence[Fragments]) -> Fragments:
        """Concatenate several batches of fragments into one."""
        return Fragments(
            np.concatenate([part.header for part in parts]),
            np.concatenate([part.text for part in parts]),
        )


def _text_masks(min_length: int) -> np.ndarray:
    """Return a mask table whose row ``n`` selects the non-padding bytes of a fragment with ``n`` windows."""
    return (
        np.arange(min_length + MAX_WINDOWS - 1)
        < np.arange(MAX_WINDOWS + 1)[:, None] + min_length - 1
    )


def extract_fragments(
    data: np.ndarray,
    num_windows: int,
    doc_offsets: np.ndarray,
    doc_ids: np.ndarray,
    min_length: int,
    hot_anchors: np.ndarray,
) -> Fragments:
    """Extract fragments for the first ``num_windows`` windows of ``data``, skipping windows that span documents.

    Document ``i`` runs from ``doc_offsets[i]`` to ``doc_offsets[i + 1]`` and may start before ``data`` does. Each
    window with a hot anchor becomes a separate fragment.
    """
    width = min_length + MAX_WINDOWS - 1
    # UTF-8 never contains 0xFF, so adding 1 to each byte frees 0 for use as the suffix terminator.
    data = np.pad(data[: num_windows + width].clip(max=0xFE) + 1, (0, width + 1))
    is_run_start, anchor_offsets = _minimizers(data, num_windows, min_length)
    boundaries = np.concatenate([doc_offsets, doc_offsets - min_length + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=num_windows)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    is_within_doc = starts + min_length <= doc_offsets[doc_indices + 1]
    starts = starts[is_within_doc]
    lengths = lengths[is_within_doc]
    doc_indices = doc_indices[is_within_doc]

    is_hot = np.isin(
        _hash_at(data, starts + anchor_offsets[starts], _anchor_length(min_length)),
        hot_anchors,
    )
    strides = np.where(is_hot, 1, MAX_WINDOWS)
    fragments_per_run = -(-lengths // strides)
    run_ids = lengths_to_segment_ids(fragments_per_run)
    offsets_in_run = ranges(0, fragments_per_run) * strides[run_ids]
    positions = starts[run_ids] + offsets_in_run
    header = np.empty(len(positions), HEADER)
    header["doc_id"], header["start"] = (
        doc_ids[doc_indices[run_ids]],
        positions - doc_offsets[doc_indices[run_ids]],
    )
    header["windows"], header["anchor"] = (
        np.minimum(strides[run_ids], lengths[run_ids] - offsets_in_run),
        anchor_offsets[positions],
    )
    text = sliding_window_view(data, width)[positions]
    text *= _text_masks(min_length)[header["windows"]]
    return Fragments(header, text)
