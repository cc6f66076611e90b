"""A hierarchical index for Hamming distance over fingerprints in Gray order (Tang et al., 2015)."""

from collections.abc import Iterator

import numpy as np

from lobbyledger.llm.arrays import sizes_to_bounds, owners, concat_ranges, run_bounds

PAIRS_PER_STEP = 1 << 16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each 64-bit fingerprint in the reflected Gray code."""
    rank = fingerprints.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A Hamming distance index with one binary tree per group of fingerprints.

    Neighbours in Gray order share many bits. Each node covers a contiguous range in that order and
    stores the bits common to the range as a ``mask`` and a ``pattern``. Child nodes fix additional
    bits, and leaves fix all 64.

    Attributes:
        fingerprints: Fingerprints sorted by group, then Gray rank.
        first, size: Offset and length of each node's range in ``fingerprints``.
        child: Index of each node's left child, or -1 for a leaf. The right child is at the next
            index.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        rank = gray_rank(fingerprints)
        order = np.lexsort((rank, groups))
        self.fingerprints = fingerprints[order].astype(np.uint64)
        rank = rank[order]
        group_bounds = run_bounds(groups[order])
        first = group_bounds[:-1]
        size = np.diff(group_bounds)
        levels, n_nodes = [], 0
        while len(first):
            n_nodes += len(first)
            members = concat_ranges(first, size)
            bounds = sizes_to_bounds(size)
            pattern = np.bitwise_and.reduceat(self.fingerprints[members], bounds[:-1])
            varying_bits = (
                np.bitwise_or.reduceat(self.fingerprints[members], bounds[:-1])
                ^ pattern
            )
            is_internal = varying_bits != 0
            child = np.where(
                is_internal, n_nodes + 2 * (np.cumsum(is_internal) - 1), -1
            )
            levels.append((first, size, ~varying_bits, pattern, child))

            # Split each range on the most significant bit where its first and last ranks differ.
            node = owners(bounds)
            min_rank = rank[first][node]
            max_rank = rank[first + size - 1][node]
            is_left = (rank[members] ^ min_rank) < (rank[members] ^ max_rank)
            left_size = np.add.reduceat(is_left, bounds[:-1], dtype=np.int64)
            first = np.column_stack([first, first + left_size])[is_internal].ravel()
            size = np.column_stack([left_size, size - left_size])[is_internal].ravel()
        self.first, self.size, self.mask, self.pattern, self.child = map(
            np.hstack, zip(*levels)
        )

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of same-group fingerprints within Hamming distance ``max_distance``.

        Subtrees are traversed in pairs. The number of differing bits fixed by both nodes is a
        lower bound on the distance between their descendants, so a pair of subtrees is pruned as
        soon as that bound exceeds ``max_distance``.
        """
        left_children = self.child[self.child >= 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            left, right = stack.pop()
            if len(left) > PAIRS_PER_STEP:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            diff_bits = self.pattern[left] ^ self.pattern[right]
            is_close = (
                np.bitwise_count(diff_bits & self.mask[left] & self.mask[right])
                <= max_distance
            )
            left, right = left[is_close], right[is_close]
            is_leaf_pair = (self.child[left] < 0) & (self.child[right] < 0)
            yield self.first[left[is_leaf_pair]], self.first[right[is_leaf_pair]]

            left = left[~is_leaf_pair]
            right = right[~is_leaf_pair]
            if len(left):
                expand_left = np.bitwise_count(self.mask[left]) <= np.bitwise_count(
                    self.mask[right]
                )
                children = self.child[np.where(expand_left, left, right)]
                unexpanded = np.where(expand_left, right, left)
                stack.append(
                    (
                        np.hstack([children, children + 1]),
                        np.hstack([unexpanded, unexpanded]),
                    )
                )
