"""Align two tokenizers over a corpus to transfer token-level labels, logits or embeddings between them.

Token boundaries shared by both tokenizers split a text into *groups*. Two tokens whose bytes overlap form a *link*.
Corpus-wide link counts identify the best matching A token for each B token. Counting does not shuffle any text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivabench.llm.documents import (
    pack_rows,
    sparing_disk,
    stateful_block_udf,
    unpack_rows,
)
from vivabench.llm.spelled_tokenizers import SpelledTokenizer
from vivabench.llm.token_groups import (
    AlignmentFormatter,
    TokenizedTexts,
    iter_aligned_groups,
)
from vivabench.llm.words import (
    to_binary_array,
    release_memory,
    iter_blocks,
    to_list_array,
    lengths_to_offsets,
    value_offsets,
)
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key
from vivabench.operators.skew import salted_join
from vivabench.storage import materialize

_SPACE_PREFIXED_TEXT_EXPR = "IF(text <> '', ' ' || make_valid_utf8(text), '')"
_PAIR_KEY_EXPR = "shiftleft(BIGINT(a_id), 32) + b_id AS pair"

_ALIGNMENT_SCHEMA = """STRUCT<groups: ARRAY<STRUCT<a_ids: ARRAY<INT>, b_ids: ARRAY<INT>>>,
    links: ARRAY<STRUCT<a_place: INT, b_place: INT>>>"""
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_SCORES_SCHEMA = f"STRUCT<{', '.join(f'{name}: BIGINT' for name in _METRIC_COLUMNS)}, groups_text: STRING>"

# A task merges and flushes its partial pair counts once it has buffered this many.
_MAX_BUFFERED_COUNTS = 1 << 20

# Above this block size, it is worth releasing the memory freed after encoding before building the groups.
_LONG_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class TokenAligner:
    """Aligns two tokenizers. Each encodes the full text with a prefix space and no special tokens.

    A text has no tokens if it is null or empty, or if either tokenization does not round-trip byte for byte. Duplicate
    rows are preserved and each one is counted. Up to ``max_broadcast_pairs`` pair counts (17 bytes each) are broadcast
    to every task; larger tables are joined instead, with identical results.
    """

    a: SpelledTokenizer
    b: SpelledTokenizer
    max_broadcast_pairs: int = 2_000_000

    def align(self, docs: DataFrame) -> DataFrame:
        """Add ``groups`` (each with ``a_ids`` and ``b_ids``) and ``links`` (pairs of token positions within the text)."""
        alignment_col = self._per_text(_ALIGNMENT_SCHEMA, _TaskTokenizers.align)
        return unpack_rows(
            pack_rows(docs, alignment_col), groups="found.groups", links="found.links"
        )

    def count_pairs(self, docs: DataFrame) -> DataFrame:
        """Return a materialized table with the ``links`` count and ``is_best`` flag per ``a_id`` and ``b_id``.

        A pair is best if no other pair with the same ``b_id`` has more links, so ties produce several best pairs.
        """

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _TaskTokenizers(self.a, self.b).count(
                block for batch in batches for block in iter_blocks(batch["spaced"])
            )

        counts = docs.selectExpr(f"{_SPACE_PREFIXED_TEXT_EXPR} AS spaced").mapInArrow(
            count_partition, "pair BIGINT, links BIGINT"
        )
        id_exprs = "INT(shiftright(pair, 32)) AS a_id", "INT(pair & 2147483647) AS b_id"
        pair_counts = summarize(counts, ["pair"], links="sum(links)").selectExpr(
            *id_exprs, "links"
        )
        # Each window partition has at most one row per token in A's vocabulary.
        return materialize(
            pair_counts.selectExpr(
                "*", "links = max(links) OVER (PARTITION BY b_id) AS is_best"
            )
        )

    def score(self, docs: DataFrame, pair_counts: DataFrame) -> DataFrame:
        """Add each text's groups as ``groups_text``, e.g. ``a1,a2|b1;a3|b2,b3``, and its link frequency metrics.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and links. ``n_best`` counts the links
        marked best in ``pair_counts`` (the output of ``count_pairs``), and ``count_sum`` sums the pair counts of all its
        links. A missing pair counts as 0. A text without tokens gets zeros and an empty ``groups_text``.
        """
        pair_counts = pair_counts.selectExpr(_PAIR_KEY_EXPR, "links", "is_best")
        output_exprs = {
            name: f"found.{name}" for name in (*_METRIC_COLUMNS, "groups_text")
        }
        if pair_counts.count() <= self.max_broadcast_pairs:
            packed_df = pack_rows(docs, "text")
            pair_lookup = _PairLookup.of(pair_counts.toArrow())
        else:
            packed_df = self._with_joined_sums(docs, pair_counts)
            pair_lookup = _PairLookup.of(pair_counts.limit(0).toArrow())
            output_exprs |= {
                name: f"coalesce(joined_{name}, 0)" for name in ("n_best", "count_sum")
            }
        return unpack_rows(
            packed_df.select(
                "*",
                self._per_text(
                    _SCORES_SCHEMA, partial(_TaskTokenizers.score, known=pair_lookup)
                ),
            ),
            **output_exprs,
        )

    def _with_joined_sums(self, docs: DataFrame, pair_counts: DataFrame) -> DataFrame:
        """Add per-text sums by joining each distinct text's pairs to their counts, salting the skewed join keys."""
        text_key = F.expr(f"unhex(sha2({_SPACE_PREFIXED_TEXT_EXPR}, 256)) AS text_key")
        with sparing_disk(docs):
            text_pairs = docs.select(
                text_key, self._per_text("MAP<BIGINT, BIGINT>", _TaskTokenizers.uses)
            )
            text_pairs = materialize(
                top_n_per_key(text_pairs, ["text_key"], ["size(found)"], 1, "rank")
            )
            text_pairs = text_pairs.selectExpr(
                "text_key", "explode(found) AS (pair, uses)"
            )
            joined_df = salted_join(
                text_pairs, pair_counts, ["pair"], spread_by=["text_key"], wide=True
            )
            sums = {
                "joined_n_best": "sum(IF(is_best, uses, 0))",
                "joined_count_sum": "sum(uses * links)",
            }
            sums = materialize(summarize(joined_df, ["text_key"], **sums))
        packed_df = pack_rows(docs, "text", text_key, "spark_partition_id() AS task")
        return salted_join(
            packed_df, sums, ["text_key"], "left", spread_by=["task"], wide=True
        )

    def _per_text(
        self, return_type: str, compute: Callable[[_TaskTokenizers, pa.Array], pa.Array]
    ) -> Column:
        return stateful_block_udf(
            return_type, lambda: partial(compute, _TaskTokenizers(self.a, self.b))
        )(F.expr(_SPACE_PREFIXED_TEXT_EXPR)).alias("found")


@dataclass(frozen=True)
class _PairLookup:
    """A lookup table sorted by ascending pair key, with a sentinel at index 0 for missing pairs."""

    pairs: np.ndarray
    links: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _PairLookup:
        columns = table.sort_by("pair").columns
        return cls(
            *(
                np.insert(column.to_numpy(), 0, sentinel)
                for column, sentinel in zip(columns, (-1, 0, False))
            )
        )

    def places(self, pairs: np.ndarray) -> np.ndarray:
        encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.pairs, distinct_pairs, "right") - 1
        return np.where(self.pairs[indices] == distinct_pairs, indices, 0).take(
            encoded.indices.to_numpy()
        )


class _TaskTokenizers:
    """A task-local pair of tokenizers, applied to blocks of texts that already have the prefix space."""

    def __init__(self, a: SpelledTokenizer, b: SpelledTokenizer):
        self._tokenizers = a, b

    def align(self, texts: pa.Array) -> pa.StructArray:
        a, b = self._tokens(texts)
        group_batches = list(iter_aligned_groups(a, b))
        a_boundaries = np.concatenate(
            [[0], *(groups.a_cuts[1:] for groups in group_batches)]
        )
        b_boundaries = np.concatenate(
            [[0], *(groups.b_cuts[1:] for groups in group_batches)]
        )
        a_indices, b_indices = np.hstack(
            [np.empty((2, 0), np.int64), *(groups.links for groups in group_batches)]
        )
        link_offsets = np.searchsorted(a_indices, a.offsets)
        a_positions, b_positions = (
            (indices - np.repeat(tokenized.offsets[:-1], np.diff(link_offsets))).astype(
                np.int32
            )
            for indices, tokenized in ((a_indices, a), (b_indices, b))
        )
        groups = _to_struct_array(
            a_ids=to_list_array(a.ids, a_boundaries),
            b_ids=to_list_array(b.ids, b_boundaries),
        )
        links = to_list_array(
            _to_struct_array(a_place=a_positions, b_place=b_positions), link_offsets
        )
        return _to_struct_array(
            groups=to_list_array(groups, np.searchsorted(a_boundaries, a.offsets)),
            links=links,
        )

    def count(self, blocks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for groups in (
            groups
            for texts in blocks
            for groups in iter_aligned_groups(*self._tokens(texts))
        ):
            buffer.append(pc.value_counts(groups.pairs))
            buffer_size += len(buffer[-1])
            if buffer_size >= _MAX_BUFFERED_COUNTS:
                yield _merge_value_counts(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield _merge_value_counts(buffer)

    def uses(self, texts: pa.Array) -> pa.MapArray:
        """Return a map from pair key to link count for each text."""
        partial_counts = [
            [pc.value_counts(np.empty(0, np.int64))] for _ in range(len(texts))
        ]
        for groups in iter_aligned_groups(*self._tokens(texts)):
            pairs, offsets = groups.pairs, groups.link_offsets
            for text_idx in np.flatnonzero(np.diff(offsets)):
                partial_counts[text_idx].append(
                    pc.value_counts(pairs[offsets[text_idx] : offsets[text_idx + 1]])
                )
        totals = list(map(_merge_value_counts, partial_counts))
        offsets = lengths_to_offsets(np.array(list(map(len, totals)))).astype(np.int32)
        return pa.MapArray.from_arrays(offsets, *pa.concat_batches(totals).columns)

    def score(self, texts: pa.Array, known: _PairLookup) -> pa.StructArray:
        a, b = self._tokens(texts)
        sums = np.zeros((5, len(texts)), np.int64)
        text_buffer = bytearray()
        for groups in iter_aligned_groups(a, b):
            indices, (formatted, lengths) = known.places(groups.pairs), groups.written(
                self._notation
            )
            best_counts = groups.per_text(known.is_best.take(indices))
            count_sums = groups.per_text(known.links.take(indices))
            sums += [
                np.diff(groups.text_offsets),
                np.diff(groups.link_offsets),
                best_counts,
                count_sums,
                lengths,
            ]
            text_buffer += formatted.data
        metrics = dict(
            zip(_METRIC_COLUMNS, [np.diff(a.offsets), np.diff(b.offsets), *sums[:4]])
        )
        groups_text = to_binary_array(
            np.frombuffer(text_buffer, np.uint8), lengths_to_offsets(sums[4])
        ).view(pa.string())
        return _to_struct_array(**metrics, groups_text=groups_text)

    @cached_property
    def _encoders(self) -> list:
        return [tokenizer.start() for tokenizer in self._tokenizers]

    @cached_property
    def _notation(self) -> AlignmentFormatter:
        return AlignmentFormatter(
            max(len(tokenizer.spellings) for tokenizer in self._tokenizers)
        )

    def _tokens(self, texts: pa.Array) -> list[TokenizedTexts]:
        """Encode with both tokenizers, dropping the tokens of any text that either one fails to round-trip."""
        encodings = [
            (tokenizer, encode(texts))
            for tokenizer, encode in zip(self._tokenizers, self._encoders)
        ]
        if texts.nbytes > _LONG_BLOCK_BYTES:
            release_memory()
        is_lossless = np.logical_and(
            *(tokenizer.spells(id_lists, texts) for tokenizer, id_lists in encodings)
        )
        tokenized = []
        for tokenizer, id_lists in encodings:
            counts = np.diff(value_offsets(id_lists))
            ids = id_lists.values.to_numpy()[
                slice(None) if is_lossless.all() else np.repeat(is_lossless, counts)
            ]
            tokenized.append(
                TokenizedTexts(
                    ids,
                    tokenizer.token_ends(ids),
                    lengths_to_offsets(counts * is_lossless),
                )
            )
        return tokenized


def _merge_value_counts(counts: list[pa.StructArray]) -> pa.RecordBatch:
    """Merge several ``value_counts`` results, summing the counts for each pair."""
    pairs, link_counts = pa.concat_arrays(counts).flatten()
    encoded = pairs.dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), link_counts.to_numpy())
    return pa.record_batch({"pair": encoded.dictionary, "links": totals})


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
