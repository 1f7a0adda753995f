"""Hard negative mining for contrastive training: find negatives that score nearly as high as an anchor's positive.

The search is exact and brute-force, so results are reproducible on any machine. Anchors and candidate rows are
hash-partitioned into blocks by id, and each task multiplies an anchor block by a row block. Partitioning ignores labels,
so frequent labels or vectors cause no skew, and each block pair emits only its local top-k results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vivabench.functions.sql import listed
from vivabench.llm.documents import sparing_disk
from vivabench.llm.residues import ResidueMatrix
from vivabench.llm.words import value_offsets
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key
from vivabench.operators.skew import get_shuffle_partitions
from vivabench.storage import materialize

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")

_SCORES_PER_BATCH = 1 << 17
_MIN_BLOCK_ROWS = 256
_MIN_ROW_WEIGHT = 32
_EXCLUDED_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class NegativeMiner:
    """Mines (anchor, positive, negative) triplets from labelled embeddings.

    Each anchor is paired with the top ``positives`` other rows sharing its label. For each pair, the top ``negatives``
    rows are selected among those with a different label and a score within ``window`` times the positive's score
    (inclusive). The upper bound excludes likely mislabelled positives. A positive scoring below 0 has an empty window.

    Each component ``x`` is quantized to ``floor(scale * x)`` and scores are integer inner products. Ties go to the smaller
    ``vec_id``. ``block_components`` limits the data held per task and does not affect the result.
    """

    positives: int = 5
    negatives: int = 3
    window: tuple[float, float] = (0.5, 0.95)
    scale: int = 256
    block_components: int = 1 << 20

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.window[0] < self.window[1]
        ):
            raise ValueError(
                "Counts and scale must be positive, and the window must rise from 0 or more."
            )

    def mine(self, embeddings: DataFrame, anchor_condition: str = "true") -> DataFrame:
        """Return triplets, with both scores and a ``rank``, for rows matching the SQL predicate ``anchor_condition``.

        The input needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Rows with a null in any of these,
        or with a null or non-finite component, are dropped. Rows are deduplicated by id, keeping the smallest label and
        then the smallest vector. Shorter vectors are zero-padded. Anchors without positives, positives without negatives
        and empty inputs produce no rows. Raises an error if scores could exceed 62 bits.
        """
        with sparing_disk(embeddings):
            grid = _BlockGrid.over(
                materialize(self._quantized(embeddings, anchor_condition)),
                self.block_components,
            )
            anchors = grid.vectors.filter("is_anchor")
            matches = grid.search(anchors, self._find_positives, _POSITIVE_COLUMNS)
            matches = top_n_per_key(
                matches,
                ["anchor_id"],
                ["positive_score DESC", "positive_id"],
                self.positives,
                "rank",
            )
            low, high = (
                f"positive_score * CAST('{ratio!r}' AS DECIMAL(15, 9))"
                for ratio in self.window
            )
            window = f"array(positive_id, positive_score, BIGINT(ceil({low})), BIGINT(floor({high})))"
            windows = summarize(
                matches,
                ["anchor_id AS vec_id"],
                windows=f"flatten(collect_list({window}))",
            )
            anchors = materialize(anchors.join(windows, "vec_id"))
        matches = grid.search(anchors, self._find_negatives, _NEGATIVE_COLUMNS)
        ranked = top_n_per_key(
            matches,
            _POSITIVE_COLUMNS[:2],
            ["negative_score DESC", "negative_id"],
            self.negatives,
            "rank",
        )
        return ranked.select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )

    def _quantized(self, embeddings: DataFrame, anchor_condition: str) -> DataFrame:
        is_finite = "forall(embedding, x -> abs(DOUBLE(x)) < DOUBLE('inf'))"
        vectors = embeddings.filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
        ).selectExpr(
            "BIGINT(vec_id) AS vec_id",
            "label",
            f"transform(embedding, x -> floor({self.scale} * DOUBLE(x))) AS components",
            f"({anchor_condition}) IS TRUE AS is_anchor",
        )
        return top_n_per_key(
            vectors, ["vec_id"], ["label", "components", "is_anchor DESC"], 1, "rank"
        ).drop("rank")

    def _find_positives(self, tile: _Tile) -> Iterator[list[np.ndarray]]:
        for batch, vectors in tile.anchor_runs():
            labels = tile.anchor_labels[batch, None]
            ids = tile.anchor_ids[batch]
            candidate_idx = np.flatnonzero(np.isin(tile.row_labels, labels))
            scores = vectors.products(tile.rows, candidate_idx)
            row_ids = tile.row_ids[candidate_idx]
            is_positive = (labels == tile.row_labels[candidate_idx]) & (
                ids[:, None] != row_ids
            )
            for anchor_idx, row_idx in _iter_top_k_indices(
                scores, is_positive, self.positives
            ):
                yield [ids[anchor_idx], row_ids[row_idx], scores[anchor_idx, row_idx]]

    def _find_negatives(self, tile: _Tile) -> Iterator[list[np.ndarray]]:
        positive_counts = np.diff(value_offsets(tile.windows)) // 4
        windows = _to_padded_matrix(tile.windows, 4 * positive_counts.max()).reshape(
            len(positive_counts), -1, 4
        )
        for batch, vectors in tile.anchor_runs():
            scores = vectors.products(tile.rows)
            is_negative = tile.anchor_labels[batch, None] != tile.row_labels
            for positive_idx in range(positive_counts[batch].max()):
                positive_ids, positive_scores, lower_bounds, upper_bounds = windows[
                    batch, positive_idx
                ].T
                is_candidate = (
                    is_negative
                    & (scores >= lower_bounds[:, None])
                    & (scores <= upper_bounds[:, None])
                )
                is_candidate[positive_counts[batch] <= positive_idx] = False
                for anchor_idx, row_idx in _iter_top_k_indices(
                    scores, is_candidate, self.negatives
                ):
                    positive_columns = [
                        tile.anchor_ids[batch][anchor_idx],
                        positive_ids[anchor_idx],
                        positive_scores[anchor_idx],
                    ]
                    yield [
                        *positive_columns,
                        tile.row_ids[row_idx],
                        scores[anchor_idx, row_idx],
                    ]


@dataclass(frozen=True)
class _BlockGrid:
    """Materialized vectors and the number of anchor blocks and row blocks to partition them into."""

    vectors: DataFrame
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def over(cls, vectors: DataFrame, block_components: int) -> _BlockGrid:
        """Build a grid with the fewest blocks that meet the per-task size limit and still use all cores."""
        row_weight = f"greatest(max(size(components)), {_MIN_ROW_WEIGHT})"
        num_anchors, num_rows, row_weight = vectors.selectExpr(
            "count_if(is_anchor)", "count(*)", row_weight
        ).first()
        anchor_blocks, row_blocks = (
            ceil(count * row_weight / block_components) or 1
            for count in (num_anchors, num_rows)
        )
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        return cls(
            vectors,
            anchor_blocks,
            max(
                row_blocks, min(num_cores // anchor_blocks, num_rows // _MIN_BLOCK_ROWS)
            ),
        )

    def search(
        self,
        anchors: DataFrame,
        find_matches: Callable[[_Tile], Iterator[list[np.ndarray]]],
        columns: tuple[str, ...],
    ) -> DataFrame:
        """Apply ``find_matches`` to every (anchor block, row block) pair and return the combined results."""

        def search_tile(members: pa.Table) -> pa.Table:
            tile = _Tile(members)
            matches = (
                list(find_matches(tile))
                if len(tile.anchor_ids) and len(tile.row_ids)
                else []
            )
            return pa.table(
                list(np.hstack([np.empty((len(columns), 0), np.int64), *matches])),
                list(columns),
            )

        hash_sql = "pmod(xxhash64(vec_id), {}) AS {}".format
        replicate_sql = "explode(sequence(0L, {} - 1)) AS {}".format
        anchor_axis = (self.anchor_blocks, "anchor_block")
        row_axis = (self.row_blocks, "row_block")
        rows = self.vectors.selectExpr(
            "* EXCEPT (is_anchor)",
            "false AS is_anchor",
            replicate_sql(*anchor_axis),
            hash_sql(*row_axis),
        )
        members = anchors.selectExpr(
            "*", hash_sql(*anchor_axis), replicate_sql(*row_axis)
        ).unionByName(rows, allowMissingColumns=True)
        # Tiles are small but compute-heavy, so set the partition count to stop AQE from coalescing them by size.
        tiles = members.repartition(
            get_shuffle_partitions(members), "anchor_block", "row_block"
        )
        schema = listed(f"{column} BIGINT" for column in columns)
        return tiles.groupBy("anchor_block", "row_block").applyInArrow(
            search_tile, schema
        )


class _Tile:
    """A block of anchors sorted by label, paired with a block of candidate rows sorted by id."""

    def __init__(self, members: pa.Table):
        ids = members["vec_id"].to_numpy()
        is_anchor = members["is_anchor"].to_numpy()
        labels = (
            members["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        anchor_idx = np.flatnonzero(is_anchor)
        row_idx = np.flatnonzero(~is_anchor)
        anchor_idx = anchor_idx[labels[anchor_idx].argsort()]
        row_idx = row_idx[ids[row_idx].argsort()]
        components = members["components"].combine_chunks()
        vectors = _to_padded_matrix(
            components, np.diff(value_offsets(components)).max()
        )

        self.anchor_ids = ids[anchor_idx]
        self.anchor_labels = labels[anchor_idx]
        self._anchors = vectors[anchor_idx]
        self.row_ids = ids[row_idx]
        self.row_labels = labels[row_idx]
        self.rows = ResidueMatrix(vectors[row_idx])
        self.windows = (
            members["windows"].take(anchor_idx).combine_chunks()
            if "windows" in members.column_names
            else None
        )

    def anchor_runs(self) -> Iterator[tuple[slice, ResidueMatrix]]:
        """Yield anchors in batches small enough for their scores to fit in the CPU cache."""
        batch_size = ceil(_SCORES_PER_BATCH / len(self.row_ids))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(self.anchor_ids), batch_size)
        ):
            yield batch, ResidueMatrix(self._anchors[batch])


def _to_padded_matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width), np.int64)
    matrix[np.arange(width) < np.diff(value_offsets(rows))[:, None]] = (
        rows.flatten().to_numpy()
    )
    return matrix


def _iter_top_k_indices(
    scores: np.ndarray, is_candidate: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of each anchor's top ``k`` candidate scores, one rank at a time. Ties go to the lowest index."""
    masked_scores = np.where(is_candidate, scores, _EXCLUDED_SCORE)
    anchor_idx = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        row_idx = masked_scores.argmax(axis=1)
        has_match = masked_scores[anchor_idx, row_idx] > _EXCLUDED_SCORE
        masked_scores[anchor_idx, row_idx] = _EXCLUDED_SCORE
        yield anchor_idx[has_match], row_idx[has_match]
