"""Apply byte-pair encoding (BPE) merges to batches of text pieces using segment trees.

Each piece has a tree with one leaf per token. A leaf encodes ``(rank, position)`` for the pair starting at its token,
and each internal node stores the minimum of its children, so the root identifies the leftmost pair with the lowest
rank. A merge updates three leaves and their paths to the root, so a piece of ``n`` bytes costs ``O(n log n)``.

Trees are processed in batches, with one merge per tree in each vectorized step. A vectorized step costs about the same
however few trees are active, so the last few trees, and hence all very long pieces, are finished in a scalar loop.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from loadledger.llm.arrays import lengths_to_offsets, ranges

# Sentinel for tokens merged into their left neighbour and for padding after a piece. It matches no merge rule.
_GONE = -1
_LEAVES_AT_ONCE = 1 << 16
_FEW_TREES = 16


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


class MergeRules(NamedTuple):
    """BPE merge table: sorted ``pairs``, their ``ranks``, and the merged token id for each rank in ``makes``."""

    pairs: np.ndarray
    ranks: np.ndarray
    makes: np.ndarray

    @staticmethod
    def of(merges: list[tuple[int, int, int]]) -> MergeRules:
        """Build rules from ``(left, right, merged)`` token ids in rank order. Duplicate pairs use their last rank."""
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        pairs = np.append(_pair_keys(left, right), np.iinfo(np.int64).min)
        ranks = np.argsort(pairs, kind="stable")
        return MergeRules(pairs[ranks], ranks, merged.copy())

    @property
    def no_rank(self) -> int:
        """Sentinel rank for pairs with no merge rule, greater than every valid rank."""
        return len(self.makes)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.pairs, keys, "right") - 1
        return np.where(self.pairs[indices] == keys, self.ranks[indices], self.no_rank)

    def single_lookup(self) -> Callable[[int, int], int]:
        """Return a scalar version of :meth:`rank_of`."""
        pairs = self.pairs.data
        ranks = self.ranks.data
        no_rank = self.no_rank

        def get_rank(left: int, right: int) -> int:
            key = (left << 32) + right
            index = bisect_right(pairs, key) - 1
            return ranks[index] if pairs[index] == key else no_rank

        return get_rank


class RankTree:
    """A view of a single tree in :class:`RankTrees`, backed by the same ``nodes`` buffer."""

    def __init__(self, nodes: memoryview):
        self._nodes, self._width = nodes, len(nodes) // 2

    def lowest(self) -> tuple[int, int]:
        """Return the minimum rank and the leftmost leaf with that rank."""
        return divmod(self._nodes[1], self._width)

    def update(self, leaf: int, rank: int) -> None:
        """Set a leaf's rank and propagate it upwards, stopping at the first unchanged node."""
        nodes = self._nodes
        node = leaf + self._width
        min_key = rank * self._width + leaf
        while node and nodes[node] != min_key:
            nodes[node], sibling_key = min_key, nodes[node ^ 1]
            if sibling_key < min_key:
                min_key = sibling_key
            node >>= 1


class RankTrees:
    """One minimum segment tree per row of ``ranks``, whose width must be a power of two. Node 1 is each tree's root."""

    def __init__(self, ranks: np.ndarray):
        num_trees, self._width = ranks.shape
        self._levels = np.arange(self._width.bit_length())[:, None]
        nodes = np.empty((num_trees, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks * self._width + np.arange(self._width)
        for level_start in self._width >> self._levels[1:, 0]:
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def lowest(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and the leftmost leaf with that rank for each tree in ``tree_ids``."""
        return np.divmod(self._nodes[2 * self._width * tree_ids + 1], self._width)

    def update(
        self, tree_ids: np.ndarray, leaves: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per given tree and recompute its ancestors as cumulative minima over the path's siblings."""
        paths = (leaves + self._width) >> self._levels
        offsets = 2 * self._width * tree_ids
        keys = np.concatenate(
            [[ranks * self._width + leaves], self._nodes[offsets + (paths[:-1] ^ 1)]]
        )
        self._nodes[offsets + paths] = np.minimum.accumulate(keys)

    def single(self, tree_id: int) -> RankTree:
        """Return a mutable view of one tree."""
        return RankTree(self._nodes.reshape(-1, 2 * self._width)[tree_id].data)


def _finish_row(
    tokens: memoryview,
    before: memoryview,
    after: memoryview,
    tree: RankTree,
    rules: MergeRules,
) -> None:
    get_rank = rules.single_lookup()
    merged_ids = rules.makes.data
    no_rank = rules.no_rank
    rank, left = tree.lowest()
    while rank < no_rank:
        merged, right = merged_ids[rank], after[left]
        prev_pos, next_pos = before[left], after[right]
        tokens[left], tokens[right] = merged, _GONE
        after[left], before[next_pos] = next_pos, left
        tree.update(right, no_rank)
        tree.update(prev_pos, get_rank(tokens[prev_pos], merged))
        tree.update(left, get_rank(merged, tokens[next_pos]))
        rank, left = tree.lowest()


def _merge_rows(tokens: np.ndarray, rules: MergeRules) -> None:
    """Apply all merges in place. Each row must end in ``_GONE`` so it can be treated as a circular linked list."""
    trees = RankTrees(rules.rank_of(tokens, np.roll(tokens, -1, axis=1)))
    rows, positions = map(np.arange, tokens.shape)
    before, after = (
        np.tile(np.roll(positions, shift), (len(rows), 1)) for shift in (1, -1)
    )
    while len(rows := rows[trees.lowest(rows)[0] < rules.no_rank]) > _FEW_TREES:
        rank, left = trees.lowest(rows)
        merged = rules.makes[rank]
        right = after[rows, left]
        prev_pos = before[rows, left]
        next_pos = after[rows, right]
        tokens[rows, left], tokens[rows, right] = merged, _GONE
        after[rows, left], before[rows, next_pos] = next_pos, left
        trees.update(rows, right, rules.no_rank)
        trees.update(rows, left, rules.rank_of(merged, tokens[rows, next_pos]))
        trees.update(rows, prev_pos, rules.rank_of(tokens[rows, prev_pos], merged))
    for row in rows:
        _finish_row(
            tokens[row].data,
            before[row].data,
            after[row].data,
            trees.single(row),
            rules,
        )


def merge_pieces(
    tokens: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to concatenated pieces, batched by tree height, and return the new tokens and piece lengths."""
    tokens = tokens.astype(np.int32)
    offsets = lengths_to_offsets(lengths)
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        piece_ids = np.flatnonzero(heights == height)
        batch_size = max(_LEAVES_AT_ONCE >> height, 1)
        for batch in np.split(piece_ids, range(batch_size, len(piece_ids), batch_size)):
            positions = ranges(offsets[batch], lengths[batch])
            is_token = np.arange(1 << height) < lengths[batch, None]
            padded = np.full(is_token.shape, _GONE, np.int32)
            padded[is_token] = tokens[positions]
            _merge_rows(padded, rules)
            tokens[positions] = padded[is_token]
    keep_mask = tokens != _GONE
    return tokens[keep_mask], np.diff(lengths_to_offsets(keep_mask)[offsets])
