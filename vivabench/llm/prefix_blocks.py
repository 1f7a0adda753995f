"""Prefix-filter blocking: assign texts to small blocks so that every similar pair shares a block.

Given a global shingle ordering, two sets with Jaccard similarity of at least ``t`` must share ``k`` shingles among the
first ``n - ceil(t * n) + k`` of each (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). This holds for any
ordering and any ``k`` up to their overlap. Rare shingles sort first, so boilerplate does not create oversized blocks,
and ``k`` grows with text length, so a quotation or a chance match is not enough to add a text to a block.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.llm.documents import TEXT, block_udf
from vivabench.llm.words import (
    Shingles,
    Words,
    list_array_to_matrix,
    iter_blocks,
    to_list_array,
    lengths_to_offsets,
    matrix_to_list_array,
    compute_shingle_sets,
    windows,
)
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize

# Shingles are counted in a fixed number of hash buckets, split into stripes that separate tasks aggregate.
_STRIPES, _STRIPE_CELLS = 1 << 11, 1 << 10

# ``k = 1 + min_overlap // _SHINGLES_PER_WITNESS``, where a similar text must share ``min_overlap`` shingles.
_SHINGLES_PER_WITNESS = 20

# A compact id for a text. A hash collision only makes two texts share their blocks.
NODE = "xxhash64(text_sha256) AS node"


def profile_documents(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize each document's ``doc_id``, ``text_sha256``, ``n_shingles`` and shingle ``prefix``."""
    texts = docs.selectExpr("doc_id", f"{TEXT} AS text")
    profile_fn = partial(
        _profile_texts, _estimate_frequency_levels(texts, width), width, threshold
    )
    profile_col = block_udf(
        "STRUCT<n_shingles: BIGINT, prefix: ARRAY<BIGINT>>", profile_fn
    )(F.col("text"))
    profiles = texts.withColumn("found", profile_col).selectExpr(
        "doc_id", "sha2(text, 256) AS text_sha256", "found.*"
    )
    return materialize(profiles)


def build_prefix_blocks(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``block``, ``node``, ``slack``) rows for texts that share enough prefix shingles with different texts.

    Texts that share a shingle are assigned to the block of their minimum node id. Near-duplicates share most of their
    prefix, so this groups them once instead of once per shingle.

    A text's ``k``-th match with a similar text cannot precede its ``k``-th shingle shared with any text, so at least
    the ``u`` unshared shingles before that position are unique to it. A similar pair needs
    ``(1 - t) * overlap >= t * (u + other u)``, and the overlap is at most ``n - u``. A pair can therefore be pruned if
    the sum of its ``slack`` values, ``(1 - t) * (n - u) - 2 * t * u``, is negative.
    """
    prefixes = profiles.selectExpr(NODE, "n_shingles", "prefix")
    postings = prefixes.selectExpr(
        "node", "n_shingles", "posexplode(prefix) AS (place, shingle)"
    )
    node_ranges = summarize(
        postings, ["shingle"], block="min(node)", highest="max(node)"
    )
    shared_shingles = materialize(node_ranges.filter("block < highest").drop("highest"))
    matched = salted_join(
        postings, shared_shingles, ["shingle"], spread_by=["node"], wide=True
    ).distinct()
    aggregations = {
        "witnesses": "sort_array(collect_list(place))",
        "blocks": "collect_set(block)",
    }
    # Only the ``k`` of the smallest potentially similar text is guaranteed.
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = (
        f"n_shingles * {numerator} DIV {denominator} * {numerator} DIV {denominator}"
    )
    kth_index = f"INT({min_overlap} DIV {_SHINGLES_PER_WITNESS})"
    n_unshared = f"BIGINT(get(witnesses, {kth_index}) - {kth_index})"
    slack = f"{denominator - numerator} * (n_shingles - {n_unshared}) - {2 * numerator} * {n_unshared} AS slack"
    node_blocks = summarize(matched, ["node", "n_shingles"], **aggregations).selectExpr(
        "blocks", "node", slack
    )
    return node_blocks.filter("slack IS NOT NULL").selectExpr(
        "explode(blocks) AS block", "node", "slack"
    )


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _STRIPES * _STRIPE_CELLS - 1).view(np.int64)


def _estimate_frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Return a level per hash bucket: 0 for a typical corpus-wide count, otherwise its log-scaled excess."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_STRIPES, _STRIPE_CELLS), np.int32)
        for batch in batches:
            for window in (
                window
                for block in iter_blocks(batch["text"])
                for window in windows(block, width - 1)
            ):
                np.add.at(
                    counts.reshape(-1),
                    _bucket_indices(Shingles(Words(window), width).hashes),
                    np.int32(1),
                )
        nonempty_stripes = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {
                "stripe": nonempty_stripes,
                "counts": matrix_to_list_array(counts[nonempty_stripes]),
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            stripes = list_array_to_matrix(batch["counts"], _STRIPE_CELLS)
            for stripe, counts in zip(batch["stripe"].to_pylist(), stripes):
                totals[stripe] = totals.get(stripe, 0.0) + counts
        for stripe, counts in totals.items():
            yield pa.record_batch(
                {"stripe": [stripe], "counts": [counts.astype(np.float32)]}
            )

    stripes = (
        texts.select("text")
        .mapInArrow(count_shingles, "stripe BIGINT, counts ARRAY<INT>")
        .repartition("stripe")
    )
    totals = stripes.mapInArrow(
        merge_counts, "stripe BIGINT, counts ARRAY<FLOAT>"
    ).toArrow()
    counts = np.zeros((_STRIPES, _STRIPE_CELLS), np.float32)
    counts[totals["stripe"].to_numpy()] = list_array_to_matrix(
        totals["counts"], _STRIPE_CELLS
    )
    lower_quartile, median = np.quantile(counts, [0.25, 0.5])
    excess = (counts.ravel() - median) / (4 + 4 * (median - lower_quartile))
    return np.ceil(2 * np.log2(np.maximum(excess, 1))).astype(np.uint8)


def _profile_texts(
    commonness: np.ndarray, width: int, threshold: Fraction, texts: pa.Array
) -> pa.StructArray:
    """Compute each text's shingle count and prefix.

    A shingle's sort key is its hash prefixed with a priority byte that puts long shingles first and frequent ones last.
    """

    def compute_sort_keys(shingles: Shingles) -> np.ndarray:
        levels = commonness.take(_bucket_indices(shingles.hashes))
        priority = np.where(
            levels > 0, 127 + levels, 127 - np.minimum(shingles.byte_lengths, 127)
        ).astype(np.uint64)
        return priority << 56 | shingles.hashes >> 8

    shingle_sets = compute_shingle_sets(texts, width, compute_sort_keys)
    min_overlaps = [ceil(threshold * len(keys)) for keys in shingle_sets]
    prefixes = [
        keys[: len(keys) - overlap + 1 + overlap // _SHINGLES_PER_WITNESS]
        for keys, overlap in zip(shingle_sets, min_overlaps)
    ]
    prefix_lists = to_list_array(
        np.concatenate(prefixes).view(np.int64),
        lengths_to_offsets(np.array(list(map(len, prefixes)))),
    )
    return pa.StructArray.from_arrays(
        [pa.array(map(len, shingle_sets), pa.int64()), prefix_lists],
        ["n_shingles", "prefix"],
    )
