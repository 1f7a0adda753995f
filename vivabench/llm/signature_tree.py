"""Find similar pairs of sets within a single task using a signature tree.

The sets are the leaves of a binary tree. Each node stores the bitwise OR of its subtree's token bitmaps and bounds on
its set sizes. Nodes are traversed in pairs, and a pair is pruned as soon as the upper bound on its overlap is too low.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from vivabench.llm.words import lengths_to_offsets

_BITS_PER_TOKEN = 16
_SHORTEST_STEP, _LONGEST_STEP = 32, 2048
_INFINITY = 1 << 40


class SignatureTree:
    """A binary tree over non-empty sets, given as sorted arrays. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, sets: list[np.ndarray]):
        self._sets = sets
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._leaves = 1 << (len(sets) - 1).bit_length()
        self.pairs_tested = 0

        _, tokens, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # A token that occurs in only one set cannot contribute to an overlap, so it is not assigned a bit.
        is_shared = token_counts[tokens] > 1
        starts = lengths_to_offsets(self._sizes)[:-1]
        n_shared = np.add.reduceat(is_shared, starts, dtype=np.int64)
        bitmaps = self._bitmaps_of(tokens, token_counts, is_shared)
        self._has_bit_per_token = (token_counts > 1).sum() <= 64 * bitmaps.shape[1]
        # Sets with the same first shared token tend to be similar, so sort them into adjacent leaves.
        self._order = np.lexsort(
            [
                self._sizes,
                np.minimum.reduceat(np.where(is_shared, tokens, _INFINITY), starts),
            ]
        )

        self._bitmaps = self._pulled_up(bitmaps, np.bitwise_or, 0)
        self._smallest = self._pulled_up(self._sizes, np.minimum, _INFINITY)
        collisions = n_shared - _row_popcounts(bitmaps)
        self._most_shared, self._most_folded = self._pulled_up(
            np.column_stack([n_shared, collisions]), np.maximum, 0
        ).T

    def links(
        self, threshold: Fraction, groups: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (left index, right index, similarity) for pairs with a Jaccard similarity of at least ``threshold``.

        If ``groups`` gives each set's known component id, only edges that merge two components are yielded. The
        resulting connected components are the same, and a subtree of near-duplicates needs only one comparison.
        """
        group_bounds = (
            None if groups is None else self._group_spans(groups := groups.copy())
        )
        for level in reversed(range(self._leaves.bit_length() - 1)):
            left_children = np.arange(2 << level, 4 << level, 2)
            stack = [np.column_stack([left_children, left_children + 1])]
            batch_size = _SHORTEST_STEP
            while stack:
                # Small batches find a match early, which can prune a whole subtree before much of it is expanded.
                pairs = stack.pop()
                batch_size = min(batch_size + batch_size // 4, _LONGEST_STEP)
                if len(pairs) > batch_size:
                    pairs, remaining = pairs[:batch_size], pairs[batch_size:]
                    stack.append(remaining)
                if groups is not None:
                    pairs = pairs[group_bounds[pairs].max(axis=1).sum(axis=1) > 0]
                pairs = pairs[self._may_match(pairs, threshold)]
                if len(pairs) and pairs[0, 0] < self._leaves:
                    stack.append(
                        (2 * pairs[:, None] + [[0, 0], [0, 1], [1, 0], [1, 1]]).reshape(
                            -1, 2
                        )
                    )
                elif matches := list(self._verified(pairs, threshold, groups)):
                    yield from matches
                    if groups is not None:
                        group_bounds = self._group_spans(groups)
                        batch_size = _SHORTEST_STEP

    def _bitmaps_of(
        self, tokens: np.ndarray, token_counts: np.ndarray, is_shared: np.ndarray
    ) -> np.ndarray:
        """Build one bitmap per set. The most frequent tokens get dedicated bits; overflow wraps into the upper half."""
        width = (
            64
            + min(
                (token_counts > 1).sum(),
                _BITS_PER_TOKEN * len(tokens) // len(self._sets),
            )
            // 64
            * 64
        )
        ranks = np.empty(len(token_counts), np.int64)
        ranks[np.argsort(-token_counts, kind="stable")] = np.arange(len(token_counts))
        bit_indices = np.where(ranks < width, ranks, width // 2 + ranks % (width // 2))
        flags = np.zeros((len(self._sets), width), bool)
        flags[
            np.repeat(np.arange(len(self._sets)), self._sizes)[is_shared],
            bit_indices[tokens[is_shared]],
        ] = True
        return np.packbits(flags, axis=1).view(np.uint64)

    def _pulled_up(
        self, leaf_values: np.ndarray, combine: np.ufunc, identity: int
    ) -> np.ndarray:
        nodes = np.full(
            (2 * self._leaves, *leaf_values.shape[1:]), identity, leaf_values.dtype
        )
        nodes[self._leaves : self._leaves + len(leaf_values)] = leaf_values[self._order]
        for start in (
            1 << level for level in reversed(range(self._leaves.bit_length() - 1))
        ):
            nodes[start : 2 * start] = combine(
                nodes[2 * start : 4 * start : 2], nodes[2 * start + 1 : 4 * start : 2]
            )
        return nodes

    def _group_spans(self, groups: np.ndarray) -> np.ndarray:
        """Return each node's maximum and negated minimum group id. They sum to 0 if the node covers a single group."""
        return self._pulled_up(
            np.column_stack([groups, -groups]), np.maximum, -_INFINITY
        )

    def _may_match(self, pairs: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Check whether each node pair could reach ``threshold``, given its maximum overlap and minimum set sizes."""
        self.pairs_tested += len(pairs)
        bitmap_bound = self._common_bits(pairs) + self._most_folded[pairs].min(axis=1)
        max_overlap = np.minimum(bitmap_bound, self._most_shared[pairs].min(axis=1))
        union_size = (
            np.maximum(self._smallest[pairs], max_overlap[:, None]).sum(axis=1)
            - max_overlap
        )
        return max_overlap * threshold.denominator >= union_size * threshold.numerator

    def _common_bits(self, pairs: np.ndarray) -> np.ndarray:
        return _row_popcounts(self._bitmaps[pairs[:, 0]] & self._bitmaps[pairs[:, 1]])

    def _verified(
        self, pairs: np.ndarray, threshold: Fraction, groups: np.ndarray | None
    ) -> Iterator[tuple]:
        for (left, right), overlap in zip(
            self._order[pairs - self._leaves].tolist(),
            self._common_bits(pairs).tolist(),
        ):
            if groups is not None and groups[left] == groups[right]:
                continue
            if not self._has_bit_per_token:
                overlap = len(
                    np.intersect1d(
                        self._sets[left], self._sets[right], assume_unique=True
                    )
                )
            union_size = len(self._sets[left]) + len(self._sets[right]) - overlap
            if overlap * threshold.denominator >= union_size * threshold.numerator:
                yield left, right, overlap / union_size
                if groups is not None:
                    groups[groups == groups[left]] = groups[right]


def _row_popcounts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
