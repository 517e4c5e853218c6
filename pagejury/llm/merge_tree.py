"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Each leaf stores the rank of the pair starting at its position, with the position in the low bits.
Each internal node stores the minimum of its children, so the root is the leftmost pair with the
lowest rank. A merge updates three leaves: those of the two merged tokens and the preceding token.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np

# Minimum number of similar-length pieces at which vectorizing across their trees is faster.
_STACKING_THRESHOLD = 24
_NO_PAIR = (1 << 31) - 1
_POSITION_MASK = (1 << 32) - 1
_REMOVED = -1


class BpeMerger:
    """Applies BPE merges to pieces of text using ``ranks``, which are also the token ids."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        table = np.array(
            [*sorted(self._pairs.items()), (np.iinfo(np.int64).max, _NO_PAIR)]
        )
        self._sorted_pairs, self._sorted_ranks = np.ascontiguousarray(table.T)

    def merge_all(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each piece with its token ids packed as 32-bit integers, in no particular order."""
        by_depth = defaultdict(list)
        for piece in pieces:
            by_depth[len(piece).bit_length()].append(piece)
        for depth, bucket in by_depth.items():
            if len(bucket) >= _STACKING_THRESHOLD:
                yield from zip(bucket, self.merge_stacked(bucket, depth), strict=True)
            else:
                yield from ((piece, self.merge(piece)) for piece in bucket)

    def merge(self, piece: bytes) -> bytes:
        """Return the packed token ids of one piece in O(n log n) time."""
        width = 1 << len(piece).bit_length()
        # An empty sentinel follows the last byte and also acts as the predecessor of the first.
        ids = [*self._byte_ids[list(piece)].tolist(), _REMOVED]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = [len(piece), *range(len(piece))]
        tree = [_NO_PAIR << 32] * (2 * width)

        def compute_leaf(pos: int) -> int:
            pair = (
                _REMOVED
                if ids[pos] == _REMOVED
                else ids[pos] << 32 | ids[next_pos[pos]]
            )
            return self._pairs.get(pair, _NO_PAIR) << 32 | pos

        tree[width : width + len(piece)] = map(compute_leaf, range(len(piece)))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (rank := tree[1] >> 32) != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = rank, _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node = width + pos
                tree[node] = compute_leaf(pos)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array(
            [token for token in ids if token != _REMOVED], np.int32
        ).tobytes()

    def merge_stacked(self, pieces: Sequence[bytes], depth: int) -> list[bytes]:
        """Run a vectorized ``merge`` on pieces shorter than ``2**depth``.

        Each step applies one merge per tree.
        """
        width = 1 << depth
        byte_mask = (
            np.arange(width) < np.array([len(piece) for piece in pieces])[:, None]
        )
        ids = np.full(byte_mask.size + 1, _REMOVED)
        ids[:-1][byte_mask.ravel()] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        positions = np.arange(byte_mask.size)
        next_pos = positions + 1
        prev_pos = np.roll(positions.reshape(byte_mask.shape), 1, axis=1).ravel()

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            pairs = ids[pos] << 32 | ids[next_pos[pos]]
            pair_indices = np.searchsorted(self._sorted_pairs, pairs)
            is_token = self._sorted_pairs[pair_indices] == pairs
            return (
                np.where(is_token, self._sorted_ranks[pair_indices], _NO_PAIR) << 32
                | pos
            )

        levels = [compute_leaves(positions)]
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(roots := levels[-1][levels[-1] >> 32 != _NO_PAIR]):
            left = roots & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = roots >> 32, _REMOVED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            nodes = np.concatenate([prev_pos[left], left, right])
            levels[0][nodes] = compute_leaves(nodes)
            for child_level, parent_level in zip(levels, levels[1:]):
                minima = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = minima
        token_mask = ids[:-1] != _REMOVED
        packed = ids[:-1][token_mask].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(token_mask.reshape(byte_mask.shape).sum(axis=1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]
