"""Document fingerprinting with bottom-k sketches: the ``k`` smallest hashes of a text's word shingles.

A sketch is a sorted ``ARRAY<BIGINT>`` containing every shingle hash of its text up to its largest hash. Below a common
cutoff, two sketches are uniform samples at the same rate, so they can be compared or merged without the original texts.
Estimates are exact for texts with fewer than ``k`` distinct shingles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivabench.llm.documents import block_udf
from vivabench.llm.words import to_list_array, lengths_to_offsets, compute_shingle_sets
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import top_n_per_key

_MAX_HASH = (1 << 63) - 1

# Unicode scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of ``k`` hashes over ``width``-word shingles, ignoring ASCII case and whitespace differences.

    In scripts without spaces, such as Chinese, each character counts as a word. A text shorter than ``width`` words is
    a single shingle. Null texts, texts without words and null sketches are treated as the empty set.
    The standard error of Jaccard similarity is at most 0.5 / sqrt(k), and the relative standard error of a distinct
    count is at most 1 / sqrt(k - 2).
    """

    k: int = 128
    width: int = 5

    def __post_init__(self):
        if self.k < 2 or self.width < 1:
            raise ValueError(
                "A sketch needs at least two hashes, and a shingle at least one word."
            )

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Add each text's ``sketch`` and its estimated number of ``distinct_shingles``, without a shuffle."""
        sketched = docs.withColumn("sketch", self.sketch(F.col("text")))
        return sketched.withColumn(
            "distinct_shingles", self.distinct_count(F.col("sketch"))
        )

    def compare_texts(self, docs: DataFrame, **other_cols: str) -> DataFrame:
        """Compare ``text`` with other text columns in the same row, passed as ``name=column``.

        Adds ``fingerprint`` and ``distinct_shingles`` for ``text``, plus three columns per name: ``<name>_fingerprint``,
        ``near_<name>`` (Jaccard similarity) and ``contained_in_<name>`` (containment of ``text`` in that column).
        """
        sketch_cols = [f"_sketch_{i}" for i in range(len(other_cols) + 1)]
        sketched = docs.withColumns(
            dict(
                zip(
                    sketch_cols,
                    map(self.sketch, map(F.col, ["text", *other_cols.values()])),
                )
            )
        )
        text_sketch, *other_sketches = map(F.col, sketch_cols)
        output_cols = {
            "fingerprint": sketch_to_hex(text_sketch),
            "distinct_shingles": self.distinct_count(text_sketch),
        }
        for name, sketch in zip(other_cols, other_sketches):
            output_cols[f"{name}_fingerprint"] = sketch_to_hex(sketch)
            output_cols[f"near_{name}"] = self.resemblance(text_sketch, sketch)
            output_cols[f"contained_in_{name}"] = self.containment(text_sketch, sketch)
        return sketched.withColumns(output_cols).drop(*sketch_cols)

    def sketch(self, text: Column) -> Column:
        return block_udf("ARRAY<BIGINT>", self._sketch_block)(
            F.coalesce(text, F.lit(""))
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of both shingle sets."""
        return F.slice(
            F.sort_array(
                F.array_union(_hashes_or_empty(left), _hashes_or_empty(right))
            ),
            1,
            self.k,
        )

    def merge_parts(self, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial sketches into one ``sketch`` per key, e.g. the pages of a book or the documents of a source.

        The result equals the sketch of the full text if adjacent parts overlap by ``width - 1`` words. A task holds at
        most ``k`` hashes per key from each upstream task. Null keys are grouped like any other value.
        """
        hashes = parts.select(
            F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
        ).distinct()
        bottom_k = top_n_per_key(hashes, ["key"], ["hash NULLS LAST"], self.k, "rank")
        return summarize(
            bottom_k, ["key"], sketch="sort_array(collect_list(hash))"
        ).select("key.*", "sketch")

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        size = F.size(_hashes_or_empty(sketch))
        return F.when(size < self.k, size).otherwise(
            (self.k - 1) * float(_MAX_HASH) / self._horizon(sketch)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""
        intersection_size = _intersection_size(left, right)
        union_size = (
            self._comparable(left, right)
            + self._comparable(right, left)
            - intersection_size
        )
        return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of shingles in ``part`` that also occur in ``whole``.

        Returns 1 if ``part`` is empty, and null if it is so much smaller that none of its hashes can be compared.
        """
        fraction = F.try_divide(
            _intersection_size(part, whole), self._comparable(part, whole)
        )
        return F.when(F.size(_hashes_or_empty(part)) == 0, 1.0).otherwise(fraction)

    def _horizon(self, sketch: Column) -> Column:
        """Return the cutoff up to which the sketch contains every shingle hash."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(_MAX_HASH))

    def _comparable(self, sketch: Column, other: Column) -> Column:
        return F.size(
            F.filter(
                _hashes_or_empty(sketch), lambda value: value <= self._horizon(other)
            )
        )

    def _sketch_block(self, texts: pa.Array) -> pa.ListArray:
        sketches = compute_shingle_sets(
            _segment_unspaced_scripts(texts), self.width, smallest=self.k
        )
        return to_list_array(
            (np.concatenate(sketches) >> 1).view(np.int64),
            lengths_to_offsets(np.array(list(map(len, sketches)))),
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return F.lower(
        F.concat_ws(
            "", F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
        )
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Decode a fingerprint produced by ``sketch_to_hex``."""
    return F.transform(
        F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0),
        lambda x: F.conv(x, 16, 10).cast("long"),
    )


def _segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Make each character of an unspaced script a separate word. The period after each lets long texts be split."""
    if not pc.any(pc.match_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN)).as_py():
        return texts
    return pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0. ")


def _hashes_or_empty(sketch: Column) -> Column:
    return F.coalesce(sketch, F.array().cast("ARRAY<BIGINT>"))


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(_hashes_or_empty(left), _hashes_or_empty(right)))
