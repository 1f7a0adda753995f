"""Prefilter a large table before a shuffle by dropping rows that cannot match a smaller table.

Spark's runtime filters are not pushed below windows or aggregates, which is where log bodies are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.operators.grouping import summarize
from vivabench.operators.skew import is_small
from vivabench.storage import materialize_with_metrics

# Cap the number of 64-bit words per filter to bound the broadcast size. The false positive rate is 1 in 200 at 4 keys
# per word and 1 in 6 at 16. Above 48 it is too high for the filter to be worth broadcasting.
MAX_WORDS = 1 << 21
_KEYS_PER_WORD, _TOO_MANY_KEYS_PER_WORD = 4, 48

# Each key sets four bits. Each bit position comes from six of the high-order bits of the key's hash.
_BIT_MASK_EXPR = f"({' | '.join(f'shiftleft(1L, INT(shiftright(_hash, {shift})))' for shift in range(40, 64, 6))})"


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter on a ``key`` column, stored as a DataFrame of words. Each key maps to a single word."""

    key: str
    word_count: int
    words: DataFrame

    @classmethod
    def of(cls, wanted: DataFrame, key: str, key_count: int) -> BloomFilter:
        word_count = min(1 + key_count // _KEYS_PER_WORD, MAX_WORDS)
        words = summarize(
            _with_key_hash(wanted, key),
            [f"pmod(_hash, {word_count}) AS _word"],
            _bits=f"bit_or({_BIT_MASK_EXPR})",
        )
        return cls(key, word_count, words)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives."""
        may_match = F.expr(
            f"pmod(_hash, {self.word_count}) = _word AND {_BIT_MASK_EXPR} & ~_bits = 0"
        )
        return (
            _with_key_hash(rows, self.key)
            .join(F.broadcast(self.words), may_match, "left_semi")
            .drop("_hash")
        )


def prefilter_by_keys(
    wanted: DataFrame, rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``wanted`` and ``rows``, dropping most rows whose ``key`` is not in ``wanted``. Their join is unchanged.

    Use the returned ``wanted`` downstream: it is materialized, so it has exactly the keys the filter was built from.
    Filtering is skipped if ``rows`` is small enough for a single task.
    """
    if is_small(rows):
        return wanted, rows
    wanted, counts = materialize_with_metrics(wanted, keys="1")
    if counts["keys"] > MAX_WORDS * _TOO_MANY_KEYS_PER_WORD:
        return wanted, rows
    return wanted, BloomFilter.of(wanted, key, counts["keys"]).apply(rows)


def _with_key_hash(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``_hash`` column. Keys are cast to strings so that INT and BIGINT values hash identically."""
    return rows.selectExpr("*", f"xxhash64(STRING({key})) AS _hash")
