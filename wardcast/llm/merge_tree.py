"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a sequence's tree stores ``rank * width + i`` for the pair starting at position ``i``, and each internal
node stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge
updates three leaves and propagates each change toward the root. Positions form a circular doubly linked list,
padded with at least one ``GAP`` sentinel, which never merges.
"""

import numpy as np

from wardcast.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

GAP = -1

# Short sequences are common, so their trees are vectorized with NumPy. Wider trees are processed one at a time.
_MAX_VECTORIZED_WIDTH = 128
_MAX_VECTORIZED_POSITIONS = 2**17


class MergeRules:
    """A tokenizer's merge rules as rows of ``(left, right, merged)`` token IDs, ordered by rank."""

    def __init__(self, rules: np.ndarray):
        self._pairs = rules[:, 0] << 32 | rules[:, 1]
        self._sorted_pairs = SortedHashes(self._pairs)
        self._merged = rules[:, 2].copy()
        self._no_rank = len(rules)
        self._rank_of_pair = None

    def apply(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge adjacent tokens within each row of a ragged array until no rule applies."""
        tokens = tokens.astype(np.int64)
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(np.maximum(lengths, 1))[1].astype(np.int64)
        for width in set(widths[widths <= _MAX_VECTORIZED_WIDTH].tolist()):
            same_width_rows = np.flatnonzero(widths == width)
            batch_size = _MAX_VECTORIZED_POSITIONS // width
            for batch_rows in np.split(
                same_width_rows, range(batch_size, len(same_width_rows), batch_size)
            ):
                token_indices = concat_ranges(offsets[batch_rows], lengths[batch_rows])
                padded_indices = concat_ranges(
                    np.arange(len(batch_rows)) * width, lengths[batch_rows]
                )
                padded_tokens = np.full(len(batch_rows) * width, GAP)
                padded_tokens[padded_indices] = tokens[token_indices]
                tokens[token_indices] = self._merge_in_step(padded_tokens, width)[
                    padded_indices
                ]
        for row in np.flatnonzero(widths > _MAX_VECTORIZED_WIDTH):
            row_tokens = tokens[offsets[row] : offsets[row + 1]]
            row_tokens[:] = self._merge_one(
                row_tokens.tolist() + [GAP] * (widths[row] - len(row_tokens))
            )[: len(row_tokens)]
        keep_mask = tokens != GAP
        return tokens[keep_mask].astype(np.int32), lengths_to_offsets(
            row_sums(keep_mask, offsets)
        )

    def _merge_one(self, tokens: list[int]) -> list[int]:
        if self._rank_of_pair is None:
            self._rank_of_pair = {
                pair: rank for rank, pair in enumerate(self._pairs.tolist())
            }
        width = len(tokens)
        get_rank = self._rank_of_pair.get
        no_rank = self._no_rank
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            return (
                get_rank(tokens[pos] << 32 | tokens[next_pos[pos]], no_rank) * width
                + pos
            )

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = int(self._merged[rank]), GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node, min_value = width + pos, compute_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return tokens

    def _merge_in_step(self, tokens: np.ndarray, width: int) -> np.ndarray:
        """Vectorized ``_merge_one`` for equal-width sequences. The sequences are stored contiguously, as are their trees."""
        positions = np.arange(len(tokens)).reshape(-1, width)
        next_pos = np.roll(positions, -1, axis=1).ravel()
        prev_pos = np.roll(positions, 1, axis=1).ravel()
        height = width.bit_length() - 1
        position_mask = width - 1

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = self._sorted_pairs.find(tokens[pos] << 32 | tokens[next_pos[pos]])
            return (
                np.where(ranks < 0, self._no_rank, ranks) << height
                | pos & position_mask
            )

        trees = np.empty((len(positions), 2 * width), np.int64)
        trees[:, width:] = compute_leaves(positions.ravel()).reshape(positions.shape)
        for level_start in 1 << np.arange(height)[::-1]:
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        trees = trees.ravel()
        active_offsets = positions[:, 0]
        no_merge = self._no_rank << height
        while len(
            active_offsets := active_offsets[trees[2 * active_offsets + 1] < no_merge]
        ):
            tree_offsets = 2 * active_offsets
            root_values = trees[tree_offsets + 1]
            left = active_offsets + (root_values & position_mask)
            right = next_pos[left]
            tokens[left], tokens[right] = self._merged[root_values >> height], GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos, min_value in (
                (prev_pos[left], compute_leaves(prev_pos[left])),
                (left, compute_leaves(left)),
                (right, no_merge),
            ):
                node = width + (pos & position_mask)
                for _ in range(height):
                    flat_indices = tree_offsets + node
                    trees[flat_indices] = min_value
                    node = node >> 1
                    min_value = np.minimum(min_value, trees[flat_indices ^ 1])
            trees[tree_offsets + 1] = min_value
        return tokens
