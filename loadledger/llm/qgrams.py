"""Approximate string matching: find all occurrences of any item's windows in a text, within an edit budget.

By the q-gram lemma, a window of ``m`` characters that matches with ``k`` edits shares at least ``m + 1 - q (k + 1)``
q-grams with the text, on at most ``k + 1`` adjacent diagonals. Each item is indexed once. Q-gram hits are sorted into
overlapping diagonal bands and counted over a sliding window in each band (Rasmussen, Stoye and Myers, 2006). Only
windows that reach the threshold are verified by banded alignment. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from loadledger.llm.arrays import (
    bounded_slices,
    sliding_uint64_view,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)

Q = 8

_HITS_AT_ONCE = 1 << 21
_ALIGNMENTS_AT_ONCE = 4096
_POSITION = 0xFFFFFFFF


class _QGramHashTable:
    """A hash table of the q-grams at the given positions of ``chars``. Collisions only add candidate bands."""

    def __init__(self, chars: np.ndarray, positions: np.ndarray, q: int):
        self._q = q
        self._bits = len(positions).bit_length() + (
            3 if len(positions) < 1 << 20 else 0
        )
        slots = self._slots(chars)[positions]
        counts = np.bincount(slots, minlength=1 << self._bits)
        self._is_used = counts > 0
        self._starts = lengths_to_offsets(counts).astype(np.int32)
        self._positions = np.sort(slots << 32 | positions).astype(np.int32)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        qgrams = sliding_uint64_view(
            np.pad((chars ^ (chars >> 8)).astype(np.uint8), (0, 7))
        )
        # The multiplier's low zero bits shift out the bytes beyond the q-gram.
        hashes = qgrams * np.uint64((0x9E3779B97F4A7C15 << 8 * (8 - self._q)) % 2**64)
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def hits(
        self, text: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of shared q-grams in ``text`` and ``chars``, in bounded, overlapping batches."""
        slots = self._slots(text)
        text_positions = np.flatnonzero(self._is_used.take(slots))
        slot_starts = self._starts[slots[text_positions]]
        counts = self._starts[slots[text_positions] + 1] - slot_starts
        for batch in bounded_slices(counts, _HITS_AT_ONCE):
            batch = slice(batch.start, batch.stop + overlap)
            yield np.repeat(text_positions[batch], counts[batch]), self._positions[
                ranges(slot_starts[batch], counts[batch])
            ]


class ItemIndex:
    """A q-gram index of the items stored in the code point array ``chars`` at ascending ``starts``, with ``lengths``.

    An item's windows are all its substrings of ``window_size`` characters, or the whole item if it is shorter.
    ``error_rates`` gives each item's allowed edits per character, capped so that at least one q-gram stays intact.
    """

    def __init__(
        self,
        chars: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        window_size: int,
        error_rates: np.ndarray,
    ):
        self.chars = chars
        self.starts = starts
        self.widths = np.minimum(lengths, window_size)
        self._q = np.minimum(self.widths, Q)
        self.budgets = np.minimum(
            (error_rates * self.widths + 1e-9).astype(int), self.widths // self._q - 1
        )
        self._last_windows = starts + lengths - self.widths
        min_hits = (self.widths + 1 - self._q * (self.budgets + 1)).astype(np.int16)
        self._needed = np.repeat(
            min_hits, np.diff(starts[1:], prepend=0, append=len(chars))[: len(starts)]
        )
        # A band spans two strides, so any ``k + 1`` adjacent diagonals are fully contained in some band.
        self._stride_bits = max(int(self.budgets.max(initial=0)) - 1, 0).bit_length()
        self._reach = 2 * window_size
        self._run = max(2 * window_size // 5, 1)
        self._tables = [
            _QGramHashTable(
                chars, ranges(starts[self._q == q], lengths[self._q == q] - q + 1), q
            )
            for q in np.unique(self._q).tolist()
        ]

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def _passing_runs(self, hits: np.ndarray) -> np.ndarray:
        """Given sorted hits, return the first window of each run in which some window meets the q-gram threshold.

        Hits and windows pack a band into the upper 32 bits and a position in ``chars`` into the lower 32 bits.
        """
        last_hits = np.append(hits, np.iinfo(np.int64).max).take(
            np.arange(-1, len(hits) - 1) + self._needed[hits & _POSITION], mode="clip"
        )
        hits, last_hits = (
            endpoints[last_hits - hits < self._reach] for endpoints in (hits, last_hits)
        )
        item = self._item_at(hits & _POSITION)
        min_start = np.maximum(
            (last_hits & _POSITION)
            + self._q[item]
            - self.widths[item]
            - self.starts[item],
            0,
        )
        max_start = (
            np.minimum(hits & _POSITION, self._last_windows[item]) - self.starts[item]
        )
        run_counts = np.where(
            min_start <= max_start,
            max_start // self._run - min_start // self._run + 1,
            0,
        )
        first_windows = (hits & ~_POSITION) + self.starts[item]
        return np.unique(
            np.repeat(first_windows, run_counts)
            + ranges(min_start // self._run, run_counts) * self._run
        )

    def _align(
        self, text: np.ndarray, windows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum edit distance within its band, and the end offset of that match in the text."""
        edits, ends = np.empty((2, len(windows)), np.int64)
        band_width = 2 << self._stride_bits
        shifts = [1 << bit for bit in range(self._stride_bits + 1)]
        for batch in bounded_slices(np.ones_like(lengths), _ALIGNMENTS_AT_ONCE):
            starts = windows[batch] & _POSITION
            n_rows = lengths[batch]
            band_starts = (
                (windows[batch] >> 32 << self._stride_bits)
                - len(self.chars)
                - band_width
                + starts
            )
            positions = band_starts + np.arange(band_width + n_rows.max())[:, None]
            text_chars = np.where(
                (positions >= 0) & (positions < len(text)),
                text.take(positions, mode="clip"),
                0,
            )
            costs, final_costs = np.zeros((2, band_width, len(starts)), np.int16)
            for row in range(n_rows.max()):
                next_costs = costs + (
                    text_chars[row : row + band_width]
                    != self.chars.take(starts + row, mode="clip")
                )
                np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
                for shift in shifts:
                    np.minimum(
                        next_costs[shift:],
                        next_costs[:-shift] + shift,
                        out=next_costs[shift:],
                    )
                costs = next_costs
                final_costs[:, n_rows == row + 1] = costs[:, n_rows == row + 1]
            edits[batch], ends[batch] = (
                final_costs.min(axis=0),
                band_starts + final_costs.argmin(axis=0) + n_rows,
            )
        return edits, ends

    def _verified(self, text: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Verify every window in ``runs``. Aligning the windows' common core or full span resolves most runs."""
        item = self._item_at(runs & _POSITION)
        n_extra = np.minimum(
            self._last_windows[item] - (runs & _POSITION), self._run - 1
        )
        core_matches = (
            self._align(text, runs + n_extra, self.widths[item] - n_extra)[0]
            <= self.budgets[item]
        )
        runs = runs[core_matches]
        item = item[core_matches]
        n_extra = n_extra[core_matches]
        span_edits, span_ends = self._align(text, runs, self.widths[item] + n_extra)

        run_ids = lengths_to_segment_ids(n_extra + 1)
        windows = ranges(runs, n_extra + 1)
        ends = ranges(span_ends - n_extra, n_extra + 1)
        item, edits = item[run_ids], span_edits[run_ids]
        inexact = np.flatnonzero(edits)
        edits[inexact], ends[inexact] = self._align(
            text, windows[inexact], self.widths[item[inexact]]
        )
        candidates = np.column_stack(
            [item, (windows & _POSITION) - self.starts[item], ends, edits]
        )
        return candidates[edits <= self.budgets[item]]

    def search(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``(item, window, end, edits)`` rows, at least one per occurrence. Code point 0 never matches."""
        for table in self._tables:
            for text_positions, item_positions in table.hits(text, self._reach):
                strides = (
                    (text_positions - item_positions + len(self.chars))
                    >> self._stride_bits
                ) + 2
                for bands in (strides & ~1, (strides - 1) | 1):
                    runs = self._passing_runs(np.sort(bands << 32 | item_positions))
                    for offset in range(0, len(runs), _ALIGNMENTS_AT_ONCE):
                        yield self._verified(
                            text, runs[offset : offset + _ALIGNMENTS_AT_ONCE]
                        )
