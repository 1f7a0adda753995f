"""Align two tokenizations of the same block of texts within a task.

Tokens are identified by their end byte offset. Offsets common to both sides, found with a hash table from offset to
index, split both id lists into groups covering the same bytes. A link is a pair of overlapping tokens in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vivabench.llm.words import (
    flatten_bytes,
    lengths_to_offsets,
    positions_within_segments,
    segment_sums,
)

# One hash table is built per window, which bounds its size regardless of block size or text length.
_WINDOW_BYTES = 64 << 10


class TokenizedTexts(NamedTuple):
    """Concatenated texts. Text ``t`` has tokens ``offsets[t]:offsets[t + 1]``; ``ends`` are block-wide byte offsets."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_aligned_groups(
    a: TokenizedTexts, b: TokenizedTexts
) -> Iterator[AlignedGroups]:
    """Yield the aligned groups of two tokenizations of the same bytes, in order, one byte window at a time."""
    window_bounds = np.arange(
        0, a.ends[-1:].sum() + _WINDOW_BYTES, _WINDOW_BYTES, a.ends.dtype
    )
    windows = zip(
        *(
            pairwise(np.searchsorted(side.ends, window_bounds, "right"))
            for side in (a, b)
        )
    )
    a_cursor = b_cursor = 0
    for (a_start, a_end), (b_start, b_end) in windows:
        index_in_b = (
            pc.index_in(a.ends[a_start:a_end], pa.array(b.ends[b_start:b_end]))
            .fill_null(-1)
            .to_numpy()
        )
        # A's end offsets are ascending, so the matches are already sorted.
        matched_idx = np.flatnonzero(index_in_b >= 0)
        if len(matched_idx):
            a_bounds = np.append(a_cursor, a_start + 1 + matched_idx)
            b_bounds = np.append(b_cursor, b_start + 1 + index_in_b[matched_idx])
            yield AlignedGroups(a, b, a_bounds, b_bounds)
            a_cursor, b_cursor = a_bounds[-1], b_bounds[-1]


class AlignedGroups:
    """Consecutive aligned groups. Group ``g`` covers tokens ``a_cuts[g]:a_cuts[g + 1]`` of A, and likewise for B."""

    def __init__(
        self,
        a: TokenizedTexts,
        b: TokenizedTexts,
        a_bounds: np.ndarray,
        b_bounds: np.ndarray,
    ):
        self.a = a
        self.b = b
        self.a_cuts = a_bounds
        self.b_cuts = b_bounds
        self._a_sizes = np.diff(a_bounds)
        self._b_sizes = np.diff(b_bounds)
        self.text_offsets = np.minimum(
            np.searchsorted(a_bounds, a.offsets), len(a_bounds) - 1
        )

    @cached_property
    def link_offsets(self) -> np.ndarray:
        """The offset of each text's first link.

        A and B share no boundary inside a group, so a group of m and n tokens has m + n - 1 links.
        """
        return lengths_to_offsets(self._a_sizes + self._b_sizes - 1)[self.text_offsets]

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The A and B token indices of each link. An A token links to every B token it overlaps in its group."""
        b_first = np.repeat(self.b_cuts[:-1], self._a_sizes)
        b_last = np.repeat(self.b_cuts[1:] - 1, self._a_sizes)
        interior_idx = np.flatnonzero(b_first[:-1] == b_first[1:])
        a_start = self.a_cuts[0]
        b_ends = self.b.ends[self.b_cuts[0] : self.b_cuts[-1]]
        b_last[interior_idx] = b_first[interior_idx + 1] = self.b_cuts[
            0
        ] + np.searchsorted(b_ends, self.a.ends[a_start + interior_idx])
        link_counts = b_last - b_first + 1
        return np.repeat(np.arange(a_start, self.a_cuts[-1]), link_counts), np.repeat(
            b_first, link_counts
        ) + positions_within_segments(link_counts)

    @property
    def pairs(self) -> np.ndarray:
        """The two token ids of each link, packed into one integer as ``a_id << 32 | b_id``."""
        a_idx, b_idx = self.links
        return self.a.ids[a_idx].astype(np.int64) << 32 | self.b.ids[b_idx]

    def per_text(self, link_values: np.ndarray) -> np.ndarray:
        """Sum per-link values for each text."""
        return segment_sums(link_values, self.link_offsets)

    def written(self, formatter: AlignmentFormatter) -> tuple[np.ndarray, np.ndarray]:
        """Serialize the groups with ``formatter`` and return the bytes and the byte count per text."""
        (a_start, a_end), (b_start, b_end) = self.a_cuts[[0, -1]], self.b_cuts[[0, -1]]
        a_bounds = self.a_cuts - a_start
        b_bounds = self.b_cuts - b_start
        entry_idx = np.empty(a_bounds[-1] + b_bounds[-1], np.int32)
        entry_idx[np.arange(a_bounds[-1]) + np.repeat(b_bounds[:-1], self._a_sizes)] = (
            self.a.ids[a_start:a_end]
        )
        entry_idx[np.arange(b_bounds[-1]) + np.repeat(a_bounds[1:], self._b_sizes)] = (
            self.b.ids[b_start:b_end]
        )
        entry_idx *= len(AlignmentFormatter.MARKS)
        entry_idx[a_bounds[1:] + b_bounds[:-1] - 1] += AlignmentFormatter.MARKS.index(
            "|"
        )
        group_offsets = a_bounds + b_bounds
        is_text_end = np.isin(self.a_cuts[1:], self.a.offsets, kind="table")
        entry_idx[group_offsets[1:] - 1] += np.where(
            is_text_end,
            AlignmentFormatter.MARKS.index(""),
            AlignmentFormatter.MARKS.index(";"),
        )
        data, offsets = flatten_bytes(formatter.entries.take(entry_idx))
        return data, np.diff(offsets[group_offsets[self.text_offsets]])


class AlignmentFormatter:
    """Lookup table of every decimal token id followed by each delimiter of the ``a1,a2|b1;a3|b2,b3`` format."""

    MARKS = (",", "|", ";", "")

    def __init__(self, ids: int):
        self.entries = pa.array(
            (
                f"{token_id}{delimiter}"
                for token_id in range(ids)
                for delimiter in self.MARKS
            ),
            pa.string(),
        )
