"""Apply BPE merges in rank order, using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node
stores the minimum of its children, so the root identifies the leftmost lowest-rank pair. Each merge
updates three leaves in logarithmic time. Merging stops when no mergeable pair remains.

Short pieces are merged in vectorized batches, with one tree per array row. Long pieces are too rare
to benefit from batching and are merged individually.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tallyhouse.llm.common.arrays import lengths_to_offsets

_DELETED = -1
_NO_PAIR = 1 << 62
_MAX_SHARED_TREE_WIDTH = 256
_LEAVES_PER_BATCH = 1 << 16


def _pair_key(left, right):
    """Pack two ids (scalars or arrays) into one key, which is negative if either symbol is deleted."""
    return left << 32 | right


class MergeRules:
    """BPE merge rules, given as (left id, right id, merged id) tuples in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._ranks = {
            _pair_key(left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged = np.array([merged for _, _, merged in rules], np.int64)
        self._pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._pair_ranks = np.array([*self._ranks.values(), -1], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each run of ``symbols`` and return the resulting ids and offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(np.maximum(lengths, 1) - 1)[1].astype(np.int64)
        for piece in np.flatnonzero(widths > _MAX_SHARED_TREE_WIDTH):
            span = slice(offsets[piece], offsets[piece + 1])
            symbols[span] = self._merge_one(symbols[span].tolist(), int(widths[piece]))
        for width in np.unique(
            widths[(widths > 1) & (widths <= _MAX_SHARED_TREE_WIDTH)]
        ).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = _LEAVES_PER_BATCH // width
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                valid_mask = np.arange(width) < lengths[batch, None]
                indices = (offsets[batch, None] + np.arange(width))[valid_mask]
                rows = np.full(valid_mask.shape, _DELETED)
                rows[valid_mask] = symbols[indices]
                symbols[indices] = self._merge_rows(rows)[valid_mask]
        keep_mask = symbols != _DELETED
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_one(self, symbols: list[int], width: int) -> list[int]:
        """Apply all merges to a single piece, marking consumed symbols as ``_DELETED``."""
        length = len(symbols)
        # Append a sentinel that serves as the neighbor of both the first and last symbols.
        symbols = [*symbols, _DELETED]
        prev_idx = list(range(-1, length))
        next_idx = list(range(1, length + 2))

        def leaf_value(pos: int, left: int, right: int) -> int:
            rank = self._ranks.get(_pair_key(left, right))
            return _NO_PAIR if rank is None else rank * width + pos

        tree = [_NO_PAIR] * (2 * width)
        tree[width : width + length] = [
            leaf_value(pos, *pair) for pos, pair in enumerate(pairwise(symbols))
        ]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            rank, left = divmod(tree[1], width)
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _DELETED
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[right]] = left
            for pos in (max(prev_idx[left], 0), left, right):
                node = width + pos
                value = leaf_value(pos, symbols[pos], symbols[next_idx[pos]])
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return symbols[:length]

    def _leaves(
        self, positions: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
    ) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(_pair_key(left, right).ravel())
        ranks = self._pair_ranks[pair_indices].reshape(left.shape)
        return np.where(ranks < 0, _NO_PAIR, ranks * width + positions)

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Vectorize ``_merge_one`` across rows, applying one merge per active row in each iteration."""
        num_rows, width = rows.shape
        padded = np.pad(rows, ((0, 0), (0, 1)), constant_values=_DELETED)
        trees = np.empty((num_rows, 2 * width), np.int64)
        trees[:, width:] = self._leaves(
            np.arange(width), padded[:, :-1], padded[:, 1:], width
        )
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        symbols, nodes = padded.ravel(), trees.ravel()
        prev_idx = np.arange(-1, padded.size - 1)
        next_idx = np.arange(1, padded.size + 1)
        active = np.arange(num_rows)
        while len(active := active[trees[active, 1] != _NO_PAIR]):
            row_offset = active * (width + 1)
            tree_offset = active * (2 * width)
            rank, pos = np.divmod(trees[active, 1], width)
            left = row_offset + pos
            right = next_idx[left]
            symbols[left], symbols[right] = self._merged[rank], _DELETED
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[right]] = left
            changed = np.stack([np.maximum(prev_idx[left], row_offset), left, right])
            positions = changed - row_offset
            node = width + positions
            nodes[tree_offset + node] = self._leaves(
                positions, symbols[changed], symbols[next_idx[changed]], width
            )
            for _ in range(width.bit_length() - 1):
                child = tree_offset + node
                node >>= 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child ^ 1])
        return padded[:, :-1]
