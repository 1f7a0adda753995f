"""Determine which tokens can be adjacent in BPE output.

BPE always merges the lowest-ranked adjacent pair, leftmost first. Until a merge crosses the boundary between two
tokens, each token's bytes merge as they would in isolation. It is therefore enough to replay both merge histories in
rank order and check only the pair at the boundary.
"""

from array import array
from collections.abc import Mapping

# A history stores three values per step: the next merge's rank, and the lengths of the first and last parts before it.
_RANK, _FIRST, _LAST, _STEP = range(4)
_NO_MERGE_RANK = (1 << 31) - 1


class MergeHistory:
    """Cached merge histories for a vocabulary's tokens. Supports tokens that rank before their own parts."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks, self._histories = ranks, {}

    def give(self, token: bytes) -> bool:
        """Return whether the bytes merge into a single token."""
        return token in self._ranks and self._history(token)[-1] == len(token)

    def keep_apart(self, left: bytes, right: bytes) -> bool:
        """Return True if no merge crosses the boundary between the two tokens."""
        left_steps = self._history(left)
        right_steps = self._history(right)
        combined = left + right
        boundary = len(left)
        left_idx = right_idx = 0
        while True:
            left_rank = left_steps[left_idx + _RANK]
            right_rank = right_steps[right_idx + _RANK]
            pair = combined[
                boundary
                - left_steps[left_idx + _LAST] : boundary
                + right_steps[right_idx + _FIRST]
            ]
            boundary_rank = self._ranks.get(pair, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += _STEP
            elif left_rank < _NO_MERGE_RANK:
                left_idx += _STEP
            else:
                return True

    def _history(self, token: bytes) -> array:
        if steps := self._histories.get(token):
            return steps
        parts = [token[i : i + 1] for i in range(len(token))]
        steps = self._histories[token] = array("i")
        while True:
            ranks = [
                self._ranks.get(left + right, _NO_MERGE_RANK)
                for left, right in zip(parts, parts[1:])
            ]
            min_rank = min(ranks, default=_NO_MERGE_RANK)
            steps.extend((min_rank, len(parts[0]), len(parts[-1])))
            if min_rank == _NO_MERGE_RANK:
                return steps
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
