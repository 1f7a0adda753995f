"""Iterative graph algorithms. Each iteration is checkpointed, so losing an executor costs at most one iteration.

Both algorithms first resolve edges locally in each task, within batches of ``batch_rows``. This acts as a map-side
combine: it reduces the amount of shuffled data without changing the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vivabench.operators.batches import rebatch
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import salted_join
from vivabench.storage import IterationCheckpoints, materialize_with_metrics

BATCH_ROWS = 250_000


def connected_components(
    input_edges: DataFrame, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Map each ``node`` to the ``lowest`` node in its connected component, omitting the lowest node itself.

    ``input_edges`` has two columns of the same type. Iterations alternate the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so long chains converge quickly and
    components of any size stay distributed across tasks.
    """
    edges = input_edges.toDF("one", "other").filter("one <> other")
    edges = edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS lowest"
    )
    checkpoints = IterationCheckpoints()
    while True:
        edges, _ = checkpoints.store(
            edges.distinct().mapInArrow(
                partial(_connect_within_batches, batch_rows), edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges.distinct()
        edges = _small_star(checkpoints.store(_large_star(edges))[0])


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node points to a single root that has no outgoing edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, lowest, lowest, lowest) AS (node, lowest)"
    )
    return (
        summarize(endpoints, ["node"], is_torn="min(lowest) <> max(lowest)")
        .filter("is_torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = summarize(edges, ["node"], onward="min(lowest)").toDF(
        "lowest", "onward"
    )
    joined = salted_join(edges, min_neighbours, ["lowest"], "left", spread_by=["node"])
    return joined.selectExpr("node", "coalesce(onward, lowest) AS lowest").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = salted_join(
        edges,
        summarize(edges, ["node"], target="min(lowest)"),
        ["node"],
        spread_by=["lowest"],
    )
    return joined.selectExpr(
        "IF(lowest = target, node, lowest) AS node", "target AS lowest"
    )


def _connect_within_batches(
    batch_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, batch_rows):
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["lowest"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
        )
        node_indices = np.arange(len(nodes))
        roots = node_indices.copy()
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        non_roots = node_indices[roots != node_indices]
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], schema=edges.schema
        )


def resolve_roots(nodes: DataFrame, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Resolve each node's root by following ``parent`` pointers. The input must have one row per ``node``.

    Each node gets a ``chain_state``: 'rooted' if its path ends at a node without a parent, 'orphaned' if it ends at
    a node whose parent is not in the table, and 'cyclic' if it never ends. ``top`` is the terminal node and
    ``depth`` the number of hops to it; both are null for cyclic paths.

    Pointer jumping doubles the length of unresolved paths in each iteration. If an iteration resolves no paths, the
    remaining ones must be cyclic, because the shortest finite path would have been resolved in it.
    """
    initial_paths = nodes.selectExpr(
        "node",
        "parent AS next",
        "node AS top",
        "0L AS depth",
        "IF(parent IS NULL, 'rooted', NULL) AS chain_state",
    )
    predicates = {
        "ended": "chain_state IS NOT NULL",
        "unfinished": "chain_state IS NULL",
    }
    paths, counts = materialize_with_metrics(
        initial_paths.mapInArrow(
            partial(_walk_within_batches, batch_rows), initial_paths.schema
        ),
        **predicates,
    )
    resolved = []
    while counts["unfinished"] and (counts["ended"] or not resolved):
        known = reduce(DataFrame.union, resolved, paths)
        resolved.append(paths.filter(predicates["ended"]))
        paths, counts = materialize_with_metrics(
            _pointer_jump(paths.filter(predicates["unfinished"]), known), **predicates
        )
    return reduce(DataFrame.union, resolved, paths).selectExpr(
        "node",
        "coalesce(chain_state, 'cyclic') AS chain_state",
        "IF(chain_state <> 'cyclic', top, NULL) AS top",
        "IF(chain_state <> 'cyclic', depth, NULL) AS depth",
    )


def _pointer_jump(paths: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each path with the known path of its ``next`` node."""
    next_paths = known.selectExpr(
        "node AS next", "struct(next, top, depth, chain_state) AS onward"
    )
    return salted_join(
        paths, next_paths, ["next"], "left", spread_by=["node"]
    ).selectExpr(
        "node",
        "onward.next",
        "coalesce(onward.top, top) AS top",
        "coalesce(depth + 1 + onward.depth, depth) AS depth",
        "IF(onward IS NULL, 'orphaned', onward.chain_state) AS chain_state",
    )


def _walk_within_batches(
    batch_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, batch_rows):
        parents = (
            pc.index_in(batch["next"], batch["node"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        ancestors = np.where(parents < 0, np.arange(len(batch)), parents)
        depth = (parents >= 0).astype(np.int64)
        for _ in range(len(batch).bit_length()):
            ancestors, depth = ancestors[ancestors], depth + depth[ancestors]
        terminals = batch.take(ancestors)
        states = pc.if_else(parents[ancestors] >= 0, "cyclic", terminals["chain_state"])
        paths = pa.table(
            [batch["node"], terminals["next"], terminals["top"], depth, states],
            schema=batch.schema,
        )
        yield from paths.to_batches()
