"""A hierarchical index of 64-bit fingerprints in Gray code order, for Hamming distance search.

Neighbours in Gray code order share many bits. Each internal node stores the bits common to all
fingerprints in its subtree as a mask and a pattern. If two nodes differ in a bit that both fix, so
does every pair of their fingerprints. This lower bound on the distance never decreases with depth,
so a pair of subtrees is pruned as soon as it exceeds the threshold (Tang et al., "Efficient
processing of Hamming-distance-based similarity-search queries over MapReduce", EDBT 2015).
"""

from collections.abc import Iterator

import numpy as np

# Node pairs processed per step. The search is depth-first, so this bounds its memory usage.
_CHUNK_SIZE = 1 << 13


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected binary Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A binary tree over the distinct ``fingerprints`` of one shard, stored level by level."""

    def __init__(self, fingerprints: np.ndarray):
        distinct = np.unique(fingerprints)
        self.fingerprints = distinct[np.argsort(gray_rank(distinct))]
        mask = ~np.zeros_like(distinct)
        pattern = self.fingerprints
        self._levels = [(mask, pattern)]
        while len(mask) > 1:
            left = np.arange(0, len(mask), 2)
            right = np.minimum(left + 1, len(mask) - 1)
            mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
            pattern = pattern[left] & mask
            self._levels.append((mask, pattern))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs ``a < b`` with Hamming distance at most ``max_distance``."""
        # Any two leaves diverge at one common ancestor, so seed the search with all sibling pairs.
        stack = []
        for level, (mask, _) in enumerate(self._levels):
            right_siblings = np.arange(1, len(mask), 2)
            stack.append((level, right_siblings - 1, right_siblings))
        while stack:
            level, a, b = stack.pop()
            mask, pattern = self._levels[level]
            min_distances = np.bitwise_count(
                (pattern[a] ^ pattern[b]) & mask[a] & mask[b]
            )
            candidates = np.flatnonzero(min_distances <= max_distance)
            for start in range(0, len(candidates), _CHUNK_SIZE):
                chunk = candidates[start : start + _CHUNK_SIZE]
                if level:
                    stack.append(
                        (level - 1, *self._children(level, a[chunk], b[chunk]))
                    )
                else:
                    yield a[chunk], b[chunk]

    def _children(
        self, level: int, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all child pairs of nodes ``a < b``. Only a level's last node can lack a child."""
        a, b = 2 * a, 2 * b
        has_right_child = b + 1 < len(self._levels[level - 1][0])
        a = np.append(a, a[has_right_child])
        b = np.append(b, b[has_right_child] + 1)
        return np.append(a, a + 1), np.append(b, b)

    def group_leaders(self, max_distance: int) -> np.ndarray:
        """Map each fingerprint to the first one in its connected component of close pairs."""
        parent = np.arange(len(self.fingerprints))
        for a, b in self.close_pairs(max_distance):
            while (parent[a] != parent[b]).any():
                low, high = np.sort([parent[a], parent[b]], axis=0)
                np.minimum.at(parent, high, low)
                while (parent[parent] != parent).any():
                    parent = parent[parent]
        return self.fingerprints[parent]
