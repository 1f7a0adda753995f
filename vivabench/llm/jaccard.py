"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering based on its links.

Identical texts are deduplicated first. ``prefix_blocks`` assigns the rest to blocks without losing any link, and each
block is searched with a signature tree. Blocks too large for one task are split into pieces, which are compared
pairwise in tiles. Pairs of pieces whose maximum possible overlap is too small, such as pages that share a template,
are pruned before any text is shuffled to a tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vivabench.functions.sql import listed
from vivabench.llm.documents import TEXT, filter_marked_documents, sparing_disk
from vivabench.llm.prefix_blocks import NODE, profile_documents, build_prefix_blocks
from vivabench.llm.sieve import bloom_filtered_join
from vivabench.llm.signature_tree import SignatureTree
from vivabench.llm.words import row_blocks, compute_shingle_sets
from vivabench.operators.batches import to_record_batches
from vivabench.operators.graphs import connected_components
from vivabench.operators.grouping import summarize
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize, materialize_with_metrics

_TILE_KEYS = ["block", "row_no", "column_no"]
_LINK_SCHEMA = pa.schema(
    {
        "text_sha256": pa.string(),
        "other_sha256": pa.string(),
        "similarity": pa.float64(),
    }
)

# Shorter texts count as this many bytes, which caps the number of texts per piece.
_MIN_TEXT_BYTES = 1500


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, ignoring ASCII case. A text shorter than ``width`` words is a single shingle.
    Null texts and texts without words have no shingles and never match, not even each other. Shingles are compared as
    64-bit hashes. ``piece_bytes`` limits memory per task and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    piece_bytes: int = 3 << 20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's text digest and all links between distinct texts.

        The first DataFrame has ``doc_id``, ``text_sha256`` and ``n_shingles`` for each input row. The second has
        ``text_sha256``, ``other_sha256`` and ``similarity``, with the smaller digest first. Every pair of near
        duplicates produces a link, so prefer ``groups`` if you only need the clusters.
        """
        with sparing_disk(docs):
            profiles, texts, members, _ = self._blocks(docs)
        tiles = self._paired_pieces(members.selectExpr("*", "false AS in_core"))
        return profiles.drop("prefix"), self._search(tiles, texts).distinct()

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, a ``kept`` flag and ``text_sha256`` for each input row.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component. Rows with null ids still form
        links but never identify a component. Duplicate rows are preserved, and rows with the same id but different
        texts are separate documents.
        """
        with sparing_disk(docs):
            profiles, texts, members, has_oversized_blocks = self._blocks(docs)
            singletons = members.selectExpr("*", "text_sha256 AS group")
            components = _find_components(
                self._search(self._shuffled_pieces(singletons), texts)
            )
            if has_oversized_blocks:
                oversized_members = _with_group(
                    members.filter(f"block_bytes > {self.piece_bytes}"), components
                )
                missed_links = self._search(
                    self._paired_pieces(_mark_largest_group(oversized_members)), texts
                )
                components = _find_components(
                    missed_links.drop("similarity").union(components)
                )

            min_ids = summarize(profiles, ["text_sha256"], first_id="min(doc_id)")
            min_ids = materialize(_with_group(min_ids, components))
            representatives = summarize(
                min_ids,
                ["group"],
                head="min(struct(first_id IS NULL, first_id, text_sha256))",
            )
            representatives = salted_join(
                min_ids, representatives, ["group"], spread_by=["text_sha256"]
            )
        return salted_join(
            profiles, representatives, ["text_sha256"], spread_by=["doc_id"]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "IF(n_shingles = 0, doc_id, head.first_id) AS component_id",
            "n_shingles = 0 OR doc_id <=> head.first_id AND text_sha256 = head.text_sha256 AS kept",
            "text_sha256",
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each group, with its columns unchanged.

        Ties are broken by the smaller text digest, and only one copy of a duplicate row is kept.
        """
        return filter_marked_documents(docs, self.groups(docs))

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(100_000)

    def _blocks(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, bool]:
        """Return document profiles, the texts assigned to blocks, block members, and whether any block is oversized."""
        profiles = profile_documents(docs, self.width, self._exact_threshold)
        blocks = materialize(build_prefix_blocks(profiles, self._exact_threshold))
        texts = docs.selectExpr(
            "doc_id", f"{TEXT} AS text", f"sha2({TEXT}, 256) AS text_sha256"
        ).selectExpr("*", NODE)
        block_nodes = blocks.select("node")
        all_nodes = profiles.selectExpr(NODE)
        texts = bloom_filtered_join(
            texts,
            block_nodes,
            "node",
            "left_semi",
            spread_by=["doc_id"],
            census=all_nodes,
        )
        texts = texts.drop("doc_id").distinct()
        texts = materialize(
            texts.selectExpr(
                "*", f"greatest(octet_length(text), {_MIN_TEXT_BYTES}) AS bytes"
            )
        )

        members = blocks.join(texts.drop("text"), "node").drop("node")
        block_stats = summarize(
            members, ["block"], block_bytes="sum(bytes)", most_slack="max(slack)"
        )
        members = salted_join(
            members, block_stats, ["block"], spread_by=["text_sha256"], census=blocks
        )
        members = members.filter("slack + most_slack >= 0")
        members, metrics = materialize_with_metrics(
            members, crowded=f"block_bytes > {self.piece_bytes}"
        )
        return (
            profiles,
            texts.select("text_sha256", "text"),
            members,
            metrics["crowded"] > 0,
        )

    def _shuffled_pieces(self, members: DataFrame) -> DataFrame:
        """Use one tile per small block, and hash-partition oversized blocks twice to connect large duplicate clusters."""
        num_pieces = f"ceil(block_bytes / {self.piece_bytes})"
        replicated = members.selectExpr(
            "*", f"explode(IF({num_pieces} > 1, array(0L, 1L), array(0L))) AS row_no"
        )
        return replicated.selectExpr(
            "*",
            f"pmod(xxhash64(text_sha256, block, row_no), {num_pieces}) AS column_no",
        )

    def _paired_pieces(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair of a block's members, unless both are in its core or both have negative slack.

        Pieces are numbered consecutively by kind: core with negative slack, remaining core, non-core with non-negative
        slack, then remaining non-core. This ordering makes each kind's partners a contiguous range of pieces.
        """
        members = materialize(
            members.selectExpr(
                "*", "IF(in_core, INT(slack >= 0), 2 + INT(slack < 0)) AS kind"
            )
        )
        piece_counts = [
            f"ceil(sum(IF(kind = {kind}, bytes, 0)) / {self.piece_bytes})"
            for kind in range(4)
        ]
        offsets = listed(" + ".join(["0", *piece_counts[:kind]]) for kind in range(5))
        offsets = summarize(members, ["block"], firsts=f"array({offsets})")
        pieces = salted_join(
            members, offsets, ["block"], spread_by=["text_sha256"]
        ).selectExpr(
            "*",
            "firsts[kind] + pmod(xxhash64(text_sha256), firsts[kind + 1] - firsts[kind]) AS piece",
            "firsts[array(2, 2, 0, 1)[kind]] AS first_partner",
            "firsts[array(3, 4, 4, 3)[kind]] - 1 AS last_partner",
        )
        partner_expr = "explode(sequence(first_partner, last_partner)) AS partner"
        piece_pairs = pieces.filter("first_partner <= last_partner").selectExpr(
            "*", partner_expr
        )
        return piece_pairs.filter("partner <> piece OR firsts[4] = 1").selectExpr(
            "*",
            "least(piece, partner) AS row_no",
            "greatest(piece, partner) AS column_no",
        )

    def _search(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Find links within each tile. If ``tiles`` has a ``group`` column, emit only enough to connect the groups."""
        spanning_only = "group" in tiles.columns
        width = self.width
        threshold = self._exact_threshold

        def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for block in row_blocks(batches, "text"):
                columns = (
                    block[name].to_pylist() for name in ("tile", "text_sha256", "group")
                )
                yield from zip(*columns, compute_shingle_sets(block["text"], width))

        def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for _, tile in groupby(
                (member for member in iter_members(batches) if len(member[-1])),
                itemgetter(0),
            ):
                _, digests, groups, shingle_sets = zip(*tile)
                group_ids = (
                    np.unique(groups, return_inverse=True)[1] if spanning_only else None
                )
                for left, right, similarity in SignatureTree(list(shingle_sets)).links(
                    threshold, group_ids
                ):
                    yield *sorted([digests[left], digests[right]]), similarity

        tiles = tiles.selectExpr(
            f"concat_ws(' ', {', '.join(_TILE_KEYS)}) AS tile",
            "text_sha256",
            "group" if spanning_only else "'' AS group",
        )
        tile_texts = (
            texts.join(tiles.hint("shuffle_hash"), "text_sha256")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        schema = "text_sha256 STRING, other_sha256 STRING, similarity DOUBLE"
        return tile_texts.mapInArrow(
            lambda batches: to_record_batches(iter_links(batches), _LINK_SCHEMA), schema
        )


def _find_components(links: DataFrame) -> DataFrame:
    """Map linked texts to their component's ``group``, omitting the root text whose digest is the group id."""
    return connected_components(links.select(links.columns[:2])).toDF(
        "text_sha256", "group"
    )


def _with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "text_sha256", "left").selectExpr(
        *df.columns, "coalesce(group, text_sha256) AS group"
    )


def _mark_largest_group(members: DataFrame) -> DataFrame:
    """Flag each block's largest group as ``in_core``. It is already connected, so pairs within it can be skipped."""
    group_sizes = summarize(members, ["block", "group"], bytes="sum(bytes)")
    largest_groups = summarize(group_sizes, ["block"], core="max(struct(bytes, group))")
    joined = salted_join(members, largest_groups, ["block"], spread_by=["text_sha256"])
    return joined.selectExpr("*", "group = core.group AS in_core")
