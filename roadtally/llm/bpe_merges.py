"""Byte-pair merging with a segment tree over byte positions.

Each leaf stores the rank of the pair starting at its position, with the position packed into the low bits, so the
root is always the leftmost pair with the lowest rank. A merge updates three leaves: those of the pair's left and
right tokens and that of the previous remaining token. A piece of ``n`` bytes therefore takes ``O(n log n)`` steps.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np
import pandas as pd

_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << 32
_POSITION_MASK = (1 << 32) - 1
_MERGED_SENTINEL = -1


class PairRanks:
    """Lookup from a pair of adjacent tokens to their merged rank, covering every two-way split of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([value])] for value in range(256)])
        self.by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(self.by_pair, np.int64))
        self._ranks = np.array([*self.by_pair.values(), _NO_RANK])

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each (left, right) pair, or ``_NO_RANK`` if it cannot be merged."""
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]


def merge_piece(piece: bytes, pair_ranks: PairRanks) -> list[int]:
    """Apply BPE merges to one non-empty piece of any length and return its token ids."""
    size = len(piece)
    tokens = array(
        "q",
        [
            *pair_ranks.of_byte[np.frombuffer(piece, np.uint8)].tolist(),
            _MERGED_SENTINEL,
        ],
    )
    next_index = array("q", range(1, size + 2))
    prev_index = array("q", range(-1, size))

    def pack_leaf(index: int) -> int:
        return (
            pair_ranks.by_pair.get(
                tokens[index] << 32 | tokens[next_index[index]], _NO_RANK
            )
            << 32
            | index
        )

    tree = array("q", [_NO_PAIR]) * size + array("q", map(pack_leaf, range(size)))
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < _NO_PAIR:
        left = tree[1] & _POSITION_MASK
        right = next_index[left]
        tokens[left], tokens[right] = tree[1] >> 32, _MERGED_SENTINEL
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        for changed_index in (left, right, max(prev_index[left], 0)):
            node = size + changed_index
            tree[node] = pack_leaf(changed_index)
            while node := node >> 1:
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return [token for token in tokens if token != _MERGED_SENTINEL]


def merge_pieces(
    pieces: Sequence[bytes], pair_ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Vectorised ``merge_piece`` for many short pieces, with one segment tree per matrix row.

    Returns the concatenated token ids of all pieces in order, and the token count of each piece.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    n_pieces, width = len(pieces), int(sizes.max())
    stride = 2 * width
    positions = np.arange(width + 1)
    tokens = np.full((n_pieces, width + 1), _MERGED_SENTINEL)
    tokens[positions < sizes[:, None]] = pair_ranks.of_byte[
        np.frombuffer(b"".join(pieces), np.uint8)
    ]
    trees = np.empty((n_pieces, stride), np.int64)
    ranks = pair_ranks.look_up(tokens[:, :-1].ravel(), tokens[:, 1:].ravel())
    trees[:, width:] = ranks.reshape(n_pieces, width) << 32 | positions[:-1]
    for node in range(width - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

    # Linked-list pointers index into the flattened token matrix; a piece's first token is its own predecessor.
    flat_tokens = tokens.ravel()
    flat_trees = trees.ravel()
    next_index = np.arange(1, flat_tokens.size + 1)
    prev_index = np.arange(-1, flat_tokens.size - 1)
    prev_index[:: width + 1] += 1
    active_rows = np.arange(n_pieces)
    while len(
        active_rows := active_rows[flat_trees[active_rows * stride + 1] < _NO_PAIR]
    ):
        tree_start = active_rows * stride
        piece_start = active_rows * (width + 1)
        best_pairs = flat_trees[tree_start + 1]
        left = piece_start + (best_pairs & _POSITION_MASK)
        right = next_index[left]
        predecessor = prev_index[left]
        successor = next_index[right]
        flat_tokens[left], flat_tokens[right] = best_pairs >> 32, _MERGED_SENTINEL
        next_index[left], prev_index[successor] = successor, left
        for changed_index, rank in (
            (right, _NO_RANK),
            (left, pair_ranks.look_up(flat_tokens[left], flat_tokens[successor])),
            (
                predecessor,
                pair_ranks.look_up(
                    flat_tokens[predecessor], flat_tokens[next_index[predecessor]]
                ),
            ),
        ):
            position = changed_index - piece_start
            node = width + position
            leaf_value = rank << 32 | position
            flat_trees[tree_start + node] = leaf_value
            for _ in range((stride - 1).bit_length() - 1):
                # If the leaves are at two different depths, the shallower ones recompute the root an extra time.
                node = np.maximum(node >> 1, 1)
                left_child = tree_start + 2 * node
                flat_trees[tree_start + node] = np.minimum(
                    flat_trees[left_child], flat_trees[left_child + 1]
                )
    valid_mask = tokens != _MERGED_SENTINEL
    return tokens[valid_mask], valid_mask.sum(axis=1)
