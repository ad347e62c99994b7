"""Batched forward-backward algorithm for hidden Markov models.

Sequences of similar length are processed together. Very long sequences are split into segments to bound memory use and
the number of time steps. Splitting does not affect the results: each segment is first reduced to a transfer matrix,
and these matrices propagate the exact forward and backward vectors across segment boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from loadledger.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)

_FIRST_STAY = 0.9
_PRIOR_TOKENS = 2000.0
_PRIOR_MOVES = 0.1
_WHOLE_SYMBOLS = 8192
_SEGMENT_SYMBOLS = 256
_SYMBOLS_AT_ONCE = 400_000
_SYMBOLS_IN_CACHE = 1 << 14


class _Segments(NamedTuple):
    """A batch of sequence segments, sorted by descending length.

    ``entering`` is the distribution of a segment's first state, given all preceding symbols. ``ahead`` is proportional
    to the likelihood of all subsequent symbols, given the first state after the segment.
    """

    starts: np.ndarray
    sizes: np.ndarray
    sequence: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    entering: np.ndarray
    ahead: np.ndarray


def _time_major_layout(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Build a time-major layout for segments sorted by descending size.

    The active segments at each time step are a prefix of those at the previous step. Returns the source position and
    segment id of every symbol in the layout, and the slice for each time step.
    """
    num_active = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    segment_ids = ranges(0, num_active)
    offsets = lengths_to_offsets(num_active).tolist()
    return (
        starts[segment_ids] + lengths_to_segment_ids(num_active),
        segment_ids,
        list(map(slice, offsets, offsets[1:])),
    )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``initial[state]``, ``transitions[from, to]`` and ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @staticmethod
    def first_guess(
        frequencies: np.ndarray, states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model that favors self-transitions, with randomly perturbed ``frequencies`` as emissions."""
        emissions = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            size=(len(frequencies), states)
        )
        transitions = _FIRST_STAY * np.eye(states) + (1 - _FIRST_STAY) / states
        return HiddenMarkovModel(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute each segment's transfer matrix, proportional to ``P(segment, next state | first state)``."""
        (positions, _, steps), states = _time_major_layout(starts, sizes), len(
            self.initial
        )
        products = np.tile(np.eye(states, dtype=self.initial.dtype), (len(sizes), 1, 1))
        ones = np.ones((states * states, 1), products.dtype)
        for step in steps:
            active = products[: step.stop - step.start]
            emissions = self.emissions.take(symbols[positions[step]], axis=0)
            emissions /= active.reshape(len(active), -1) @ ones
            np.matmul(
                (active * emissions[:, None]).reshape(-1, states),
                self.transitions,
                active.reshape(-1, states),
            )
        return products

    def _segments(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[_Segments]:
        """Split concatenated sequences into segments and yield them in batches of bounded size."""
        counts = np.where(lengths > _WHOLE_SYMBOLS, -(-lengths // _SEGMENT_SYMBOLS), 1)
        sequence_ids = lengths_to_segment_ids(counts)
        index_in_sequence = ranges(0, counts)
        starts = (
            lengths_to_offsets(lengths)[sequence_ids]
            + index_in_sequence * _SEGMENT_SYMBOLS
        )
        sizes = np.diff(starts, append=len(symbols))
        is_last = index_in_sequence == counts[sequence_ids] - 1
        longest_first = np.argsort(-sizes, kind="stable")

        linked = longest_first[counts[sequence_ids[longest_first]] > 1]
        transfers = {}
        for batch in (
            linked[batch]
            for batch in bounded_slices(
                sizes[linked] * len(self.initial), _SYMBOLS_AT_ONCE
            )
        ):
            transfers.update(
                zip(
                    batch.tolist(),
                    self._transfers(symbols, starts[batch], sizes[batch]),
                )
            )
        priors = np.tile(self.initial, (len(sizes), 1))
        suffix_likelihoods = np.ones_like(priors)
        nonfinal_ids = np.flatnonzero(~is_last).tolist()
        for i, j in zip(nonfinal_ids, reversed(nonfinal_ids)):
            forward = priors[i] @ transfers[i]
            backward = transfers[j + 1] @ suffix_likelihoods[j + 1]
            priors[i + 1], suffix_likelihoods[j] = (
                forward / forward.sum(),
                backward / backward.sum(),
            )

        columns = (
            starts,
            sizes,
            sequence_ids,
            index_in_sequence == 0,
            is_last,
            priors,
            suffix_likelihoods,
        )
        for batch in bounded_slices(sizes[longest_first], _SYMBOLS_AT_ONCE):
            yield _Segments(*(column[longest_first[batch]] for column in columns))

    def _forward(
        self,
        symbols: np.ndarray,
        steps: list[slice],
        predicted: np.ndarray,
        filtered: np.ndarray | None = None,
    ) -> np.ndarray:
        """Run the scaled forward pass and return the probability of each symbol given the preceding symbols.

        If ``filtered`` is provided, the state distribution after each symbol is written to it.
        """
        ones = np.ones_like(self.initial[:, None])
        scales = np.empty((len(symbols), 1), ones.dtype)
        for step in steps:
            joint = self.emissions.take(
                symbols[step], 0, None if filtered is None else filtered[step], "clip"
            )
            joint *= predicted[: len(joint)]
            joint /= joint.dot(ones, scales[step])
            predicted = joint.dot(self.transitions)
        return scales

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each of the concatenated sequences, marginalized over state paths."""
        totals = np.zeros(len(lengths))
        for segments in self._segments(symbols, lengths):
            positions, segment_ids, steps = _time_major_layout(
                segments.starts, segments.sizes
            )
            scales = self._forward(symbols[positions], steps, segments.entering)
            totals += np.bincount(
                segments.sequence[segment_ids], np.log10(scales[:, 0]), len(lengths)
            )
        return totals

    def _counts(
        self, symbols: np.ndarray, segments: _Segments, posterior: np.ndarray
    ) -> np.ndarray:
        positions, _, steps = _time_major_layout(segments.starts, segments.sizes)
        symbols, transitions_t = (
            symbols[positions].astype(np.intp),
            self.transitions.T.copy(),
        )
        scales = self._forward(symbols, steps, segments.entering, posterior)

        final = posterior[
            np.array([step.start for step in steps])[segments.sizes - 1]
            + np.arange(len(segments.sizes))
        ]
        suffix = segments.ahead / (final @ self.transitions * segments.ahead).sum(
            axis=1, keepdims=True
        )
        xi_sum = (final[~segments.is_last].T @ suffix[~segments.is_last]).astype(float)
        beta = suffix @ transitions_t
        for prev_step, step in reversed(list(pairwise(steps))):
            active_beta = beta[: step.stop - step.start]
            evidence = self.emissions.take(symbols[step], axis=0)
            posterior[step] *= active_beta
            evidence *= active_beta
            evidence /= scales[step]
            xi_sum += posterior[
                prev_step.start : prev_step.start + len(active_beta)
            ].T.dot(evidence)
            evidence.dot(transitions_t, active_beta)
        posterior[steps[0]] *= beta

        emissions = np.zeros(self.emissions.shape[::-1])
        for chunk in (
            slice(start, start + _SYMBOLS_IN_CACHE)
            for start in range(0, len(symbols), _SYMBOLS_IN_CACHE)
        ):
            for symbol_counts, weights in zip(emissions, posterior[chunk].T):
                symbol_counts += np.bincount(
                    symbols[chunk], weights, len(symbol_counts)
                )
        return np.vstack(
            [
                posterior[steps[0]][segments.is_first].sum(axis=0),
                xi_sum * self.transitions,
                emissions.T,
            ]
        )

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return row-stacked Baum-Welch start, transition and emission counts, which can be summed across batches."""
        model = HiddenMarkovModel(
            *(
                p.astype(np.float32)
                for p in (self.initial, self.transitions, self.emissions)
            )
        )
        buffer = np.empty(
            (max(_SYMBOLS_AT_ONCE, _WHOLE_SYMBOLS), len(self.initial)), np.float32
        )
        batches = model._segments(symbols, lengths)
        return sum(
            model._counts(symbols, segments, buffer[: segments.sizes.sum()])
            for segments in batches
        )

    def reestimated(
        self, counts: np.ndarray, frequencies: np.ndarray
    ) -> HiddenMarkovModel:
        """Re-estimate the model from summed counts, smoothing emissions towards ``frequencies`` to avoid zeros."""
        state_probs = counts[: len(self.initial) + 1] + _PRIOR_MOVES
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emissions = counts[len(state_probs) :] + _PRIOR_TOKENS * frequencies[:, None]
        return HiddenMarkovModel(
            state_probs[0], state_probs[1:], emissions / emissions.sum(axis=0)
        )
