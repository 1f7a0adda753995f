"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

k-means clusters n candidates into about 2 * sqrt(n) cells, and each query is compared only with the candidates in its
nearest cells. The probe count is tuned on every run: an exact search on a sample of queries determines how many cells
are needed to reach the target recall. Candidates stay on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.functions.sql import listed
from vivabench.models.cells import (
    CandidateBlock,
    IvfCells,
    to_vector_matrix,
    find_nearest_centroid,
)
from vivabench.operators.batches import rebatch
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key
from vivabench.operators.skew import salted_join
from vivabench.storage import (
    empty_table,
    materialize,
    materialize_with_metrics,
    together,
)

_MATCH_SCHEMA = (
    "query_id BIGINT, rank_no INT, candidate_id BIGINT, cell INT, similarity DOUBLE"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding the ``count`` nearest candidates at a target ``recall``.

    k-means runs for ``passes`` iterations on about ``fit_rows_per_cell`` candidates per centroid, and recall is
    measured on about ``tuning_queries`` queries. All candidates are indexed. The index is split into blocks of
    ``block_rows`` rows, and the queries that probe a block are processed in groups of about the same size.
    """

    count: int = 5
    recall: float = 0.96
    block_rows: int = 200_000
    passes: int = 3
    fit_rows_per_cell: int = 64
    tuning_queries: int = 500


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest candidates with their exact ``similarity`` and a 1-based ``rank_no``.

    Each input needs a unique ``query_id`` or ``candidate_id`` and a unit vector in ``direction``. Only the first
    ``config.count`` candidates with an identical vector can be returned, so further duplicates add no search cost.
    """
    pruned = top_n_per_key(
        candidates, ["direction"], ["candidate_id"], config.count, "_rank"
    ).drop("_rank")
    (queries, query_metrics), (candidates, candidate_metrics) = together(
        queries.sparkSession,
        lambda: materialize_with_metrics(queries, rows="true"),
        lambda: materialize_with_metrics(pruned, rows="true"),
    )
    if not query_metrics["rows"] or not candidate_metrics["rows"]:
        return empty_table(queries.sparkSession, _MATCH_SCHEMA)
    cells, index = _build_index(candidates, candidate_metrics["rows"], config)
    sample = queries.sample(
        min(1.0, config.tuning_queries / query_metrics["rows"]), seed=0
    ).toArrow()
    return _search_blocks(
        queries,
        index,
        replace(cells, probes=_estimate_probe_count(sample, index, cells, config)),
        config,
    )


def _top_k_matches(matches: DataFrame, config: SearchConfig) -> DataFrame:
    order_by = ["similarity DESC", "candidate_id"]
    return top_n_per_key(
        matches.drop("rank_no"), ["query_id"], order_by, config.count, "rank_no"
    )


def _build_index(
    candidates: DataFrame, row_count: int, config: SearchConfig
) -> tuple[IvfCells, DataFrame]:
    """Build the IVF index with spherical k-means, implemented as Spark aggregations.

    Only the centroids are collected to the driver: 26 MB for ten billion candidates.
    """
    cell_count = 2 * isqrt(row_count)
    train = materialize(
        candidates.sample(
            min(1.0, config.fit_rows_per_cell * cell_count / row_count), seed=0
        )
    )
    centroids = to_vector_matrix(
        train.orderBy(F.xxhash64("candidate_id")).limit(cell_count).toArrow()
    ).astype(np.float32)
    for _ in range(config.passes):
        sum_expr = f"array({listed(f'sum(direction[{dim}])' for dim in range(centroids.shape[1]))})"
        cell_totals = summarize(
            _assign_cells(train, centroids), ["cell"], direction=sum_expr
        ).toArrow()
        sums = to_vector_matrix(cell_totals)
        centroids[cell_totals["cell"]] = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-30
        )
    # Give similar centroids adjacent cell ids so that each query probes only a few blocks.
    centroids = centroids[
        np.argsort(
            find_nearest_centroid(centroids, centroids[:: isqrt(len(centroids))]),
            kind="stable",
        )
    ]
    index = materialize(_assign_cells(candidates, centroids))
    cell_sizes = dict(index.groupBy("cell").count().collect())
    return (
        IvfCells(
            centroids,
            np.array([cell_sizes.get(cell, 0) for cell in range(len(centroids))]),
        ),
        index,
    )


def _assign_cells(candidates: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(
                    find_nearest_centroid(to_vector_matrix(batch), centroids),
                    pa.int32(),
                ),
            )

    return candidates.mapInArrow(assign, f"{candidates.schema.toDDL()}, cell INT")


def _estimate_probe_count(
    sample: pa.Table, index: DataFrame, cells: IvfCells, config: SearchConfig
) -> int:
    """Estimate how many cells to probe to reach the target recall, using an exact search on the sample queries."""
    sample = pa.table(
        {"query_id": np.arange(len(sample)), "direction": sample["direction"]}
    )

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in rebatch(batches, config.block_rows):
            yield CandidateBlock.of(candidates).search(sample, None, config.count)

    ground_truth = _top_k_matches(
        index.mapInArrow(search_exact, _MATCH_SCHEMA), config
    ).toArrow()
    cell_ranks = cells.places(to_vector_matrix(sample))[
        ground_truth["query_id"], ground_truth["cell"]
    ]
    return max(
        ceil(np.quantile(cell_ranks, config.recall)) + 1,
        cells.probes_to_hold(config.count),
    )


def _search_blocks(
    queries: DataFrame, index: DataFrame, cells: IvfCells, config: SearchConfig
) -> DataFrame:
    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = cells.block_of(
                batch["cell"].to_numpy(), batch["lot"].to_numpy(), config.block_rows
            )
            yield batch.append_column("block", pa.array(blocks))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, blocks = cells.blocks_probed(
                to_vector_matrix(batch), config.block_rows
            )
            yield batch.take(row_indices).append_column("block", pa.array(blocks))

    def search_block(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        block = CandidateBlock.of(index_rows)
        return pa.Table.from_batches(
            [
                block.search(batch, cells, config.count)
                for batch in query_rows.to_batches(10_000)
            ]
        )

    hashed_index = index.selectExpr("*", "xxhash64(candidate_id) AS lot")
    index_blocks = materialize(
        hashed_index.mapInArrow(
            assign_blocks, f"{hashed_index.schema.toDDL()}, block BIGINT"
        )
    )
    routed_queries = materialize(
        queries.mapInArrow(route_queries, f"{queries.schema.toDDL()}, block BIGINT")
    )
    # Salt hot blocks: replicate each one across several ``lane`` values and split its queries among the replicas.
    salt_counts = summarize(
        routed_queries, ["block"], lanes=f"ceil(count(1) / {config.block_rows})"
    )
    salt_counts = materialize(
        salt_counts.join(index_blocks.selectExpr("block").distinct(), "block")
    )
    query_side = salted_join(
        routed_queries, salt_counts, ["block"], spread_by=["query_id"]
    )
    query_side = query_side.selectExpr(
        "* EXCEPT (lanes)", "pmod(xxhash64(query_id), lanes) AS lane"
    )
    index_side = salted_join(
        index_blocks, salt_counts, ["block"], spread_by=["candidate_id"]
    )
    index_side = index_side.selectExpr(
        "* EXCEPT (lanes)", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    query_side, index_side = (
        df.repartition("block", "lane").groupBy("block", "lane")
        for df in (query_side, index_side)
    )
    return _top_k_matches(
        query_side.cogroup(index_side).applyInArrow(search_block, _MATCH_SCHEMA), config
    )
