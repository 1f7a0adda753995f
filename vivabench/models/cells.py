"""Per-batch NumPy routines for inverted file (IVF) nearest neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = pa.RecordBatch | pa.Table

_SIMILARITIES_PER_BATCH = 1 << 21


def to_vector_matrix(rows: Rows) -> np.ndarray:
    """Convert the ``direction`` column to a matrix with one vector per row."""
    return pc.list_flatten(rows["direction"]).to_numpy().reshape(len(rows), -1)


def _split_into_batches(rows: np.ndarray, comparisons_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        rows, 1 + len(rows) * comparisons_per_row // _SIMILARITIES_PER_BATCH
    )


def _iter_similarities(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    return (
        batch @ centroids.T
        for batch in _split_into_batches(vectors.astype(np.float32), len(centroids))
    )


def find_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the most similar centroid for each vector."""
    return np.concatenate(
        [scores.argmax(axis=1) for scores in _iter_similarities(vectors, centroids)]
    )


@dataclass(frozen=True)
class IvfCells:
    """The centroid and size of each IVF cell, and the number of nearest cells to probe per query."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: int = 1

    def places(self, queries: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of every cell for each query, nearest first."""
        return np.concatenate(
            [
                (-scores).argsort().argsort()
                for scores in _iter_similarities(queries, self.centres)
            ]
        )

    def probes_to_hold(self, num_candidates: int) -> int:
        """Return the number of probes needed to cover ``num_candidates`` even if the smallest cells are probed."""
        return min(
            int(np.searchsorted(np.sort(self.sizes).cumsum(), num_candidates)) + 1,
            len(self.sizes),
        )

    def probed(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query row indices and cell indices, with one entry per probe."""
        score_batches = _iter_similarities(queries, self.centres)
        cells = np.concatenate(
            [
                scores.argpartition(-self.probes)[:, -self.probes :]
                for scores in score_batches
            ]
        )
        return np.repeat(np.arange(len(queries)), self.probes), cells.ravel()

    def block_of(
        self, cells: np.ndarray, salts: np.ndarray, block_rows: int
    ) -> np.ndarray:
        """Return each candidate's block, with cells concatenated and split into blocks of ``block_rows`` rows.

        A candidate's salt, modulo the cell size, determines its position within its cell.
        """
        return (
            self.sizes.cumsum()[cells] - 1 - salts % self.sizes[cells]
        ) // block_rows

    def blocks_probed(self, queries: np.ndarray, block_rows: int) -> np.ndarray:
        """Return the distinct (query row, block) pairs where the block overlaps a cell that the query probes."""
        rows, cells = self.probed(queries)
        cell_ends = self.sizes.cumsum()[cells]
        first_block = (cell_ends - self.sizes[cells]) // block_rows
        last_block = (cell_ends - 1) // block_rows
        packed_pairs = [
            (rows << 32 | first_block + offset)[first_block + offset <= last_block]
            for offset in range((last_block - first_block).max() + 1)
        ]
        return np.stack(np.divmod(np.unique(np.concatenate(packed_pairs)), 1 << 32))


@dataclass(frozen=True)
class CandidateBlock:
    """A block of candidate vectors sorted by cell."""

    ids: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, candidates: pa.Table) -> CandidateBlock:
        """Build a block from a table with ``candidate_id``, ``cell`` and ``direction`` columns."""
        sorted_table = candidates.sort_by("cell")
        return cls(
            sorted_table["candidate_id"].to_numpy(),
            sorted_table["cell"].to_numpy(),
            to_vector_matrix(sorted_table),
        )

    def search(self, queries: Rows, cells: IvfCells | None, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` matches in its probed cells, or in all cells if ``cells`` is None.

        Candidates are selected in single precision, then rescored to give exact similarities.
        """
        query_vectors = to_vector_matrix(queries)
        top_scores = np.full((len(query_vectors), k), -np.inf, np.float32)
        top_indices = np.zeros(top_scores.shape, np.int64)
        queries_f32 = query_vectors.astype(np.float32)
        for start, end, query_rows in self._visits(query_vectors, cells):
            candidates_f32 = self.vectors[start:end].astype(np.float32)
            for rows in _split_into_batches(query_rows, end - start):
                _update_top_k(
                    top_scores,
                    top_indices,
                    rows,
                    queries_f32[rows] @ candidates_f32.T,
                    start,
                )
        exact_scores = np.where(
            top_scores > -np.inf,
            np.einsum("qd,qkd->qk", query_vectors, self.vectors[top_indices]),
            -np.inf,
        )
        order = (-exact_scores).argsort(kind="stable")
        rows, ranks = np.nonzero(np.take_along_axis(exact_scores, order, 1) > -np.inf)
        match_positions = rows, order[rows, ranks]
        return pa.record_batch(
            {
                "query_id": queries["query_id"].to_numpy()[rows],
                "rank_no": (ranks + 1).astype(np.int32),
                "candidate_id": self.ids[top_indices[match_positions]],
                "cell": self.cells[top_indices[match_positions]],
                "similarity": exact_scores[match_positions],
            }
        )

    def _visits(
        self, queries: np.ndarray, cells: IvfCells | None
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the start offset, end offset and probing query rows for each probed cell in this block."""
        block_cells, starts, sizes = np.unique(
            self.cells, return_index=True, return_counts=True
        )
        if cells is None:
            rows_by_cell = [np.arange(len(queries))] * len(block_cells)
        else:
            rows, probed_cells = cells.probed(queries)
            order = probed_cells.argsort()
            rows, probed_cells = rows[order], probed_cells[order]
            rows_by_cell = [
                rows[slice(*np.searchsorted(probed_cells, [cell, cell + 1]))]
                for cell in block_cells
            ]
        return (
            (start, start + size, rows)
            for start, size, rows in zip(starts, sizes, rows_by_cell)
            if len(rows)
        )


def _update_top_k(
    top_scores: np.ndarray,
    top_indices: np.ndarray,
    rows: np.ndarray,
    similarities: np.ndarray,
    start: int,
) -> None:
    """Update the top k in place, replacing each row's worst match with its best new one until none improves on it."""
    while len(rows):
        best_new = similarities.argmax(axis=1)
        worst_slot = top_scores[rows].argmin(axis=1)
        new_scores = similarities[np.arange(len(rows)), best_new]
        similarities[np.arange(len(rows)), best_new] = -np.inf
        is_better = new_scores > top_scores[rows, worst_slot]
        rows = rows[is_better]
        similarities = similarities[is_better]
        (
            top_scores[rows, worst_slot[is_better]],
            top_indices[rows, worst_slot[is_better]],
        ) = (new_scores[is_better], start + best_new[is_better])
