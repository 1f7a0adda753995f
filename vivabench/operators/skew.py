"""Detect hot keys and salt joins so that a hot key's rows do not all go to a single task.

Keys are counted by hash bucket, so the sizes of the histogram and the hot bucket list depend on the number of shuffle
partitions rather than the data volume. Skew detection only affects how work is distributed, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivabench.functions.sql import listed

SMALL_INPUT_BYTES_CONF = "spark.vivabench.skew.smallInputBytes"
MIN_PIECE_ROWS_CONF = "spark.vivabench.skew.minPieceRows"
_DEFAULTS = {SMALL_INPUT_BYTES_CONF: 4 << 20, MIN_PIECE_ROWS_CONF: 10_000}

_BUCKETS_PER_PARTITION = 16
_PIECES_PER_PARTITION = 4
_NARROW_ROWS_PER_WIDE_ROW = 50


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets of the key columns that have too many rows for one task, with their row counts."""

    keys: Sequence[str]
    buckets: int = 1
    piece_rows: int = 1
    rows: dict[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, census: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in ``census``, skipping inputs that are small enough for a single task."""
        return (
            cls(keys)
            if is_small(census)
            else cls.count(census, keys, _get_int_conf(census, MIN_PIECE_ROWS_CONF))
        )

    @classmethod
    def count(
        cls, census: DataFrame, keys: Sequence[str], min_rows_per_split: int
    ) -> HotKeys:
        """Detect hot keys in ``census`` by counting rows per hash bucket, regardless of input size."""
        num_partitions = get_shuffle_partitions(census)
        num_buckets = num_partitions * _BUCKETS_PER_PARTITION
        counts = dict(
            census.groupBy(F.expr(cls(keys, num_buckets).bucket)).count().collect()
        )
        even_split_rows = ceil(
            sum(counts.values()) / (num_partitions * _PIECES_PER_PARTITION)
        )
        rows_per_split = max(even_split_rows, min_rows_per_split, 1)
        return cls(
            keys,
            num_buckets,
            rows_per_split,
            {
                bucket: row_count
                for bucket, row_count in counts.items()
                if row_count > rows_per_split
            },
        )

    def __bool__(self) -> bool:
        return bool(self.rows)

    @property
    def bucket(self) -> str:
        """SQL for a row's hash bucket. Keys are cast to strings so that INT and BIGINT values hash identically."""
        return f"INT(pmod(xxhash64({listed(f'STRING({key})' for key in self.keys)}), {self.buckets}))"

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true if a row's key is in a hot bucket."""
        return f"({self.bucket} IN ({listed(map(str, self.rows))}))"

    @property
    def pieces(self) -> str:
        """SQL for the number of salt values that a key's rows are split across."""
        if not self:
            return "1"
        entries = listed(
            f"{bucket}, {ceil(row_count / self.piece_rows)}"
            for bucket, row_count in self.rows.items()
        )
        return f"coalesce(try_element_at(map({entries}), {self.bucket}), 1)"

    def salt(self, spread_by: Sequence[str]) -> str:
        """Return SQL for a row's salt. The salt is a hash, so partitioning is deterministic across task retries."""
        return f"INT(pmod(xxhash64({listed(spread_by)}, 'salt'), {self.pieces}))"


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key. Supports inner, left, left_semi and left_anti.

    ``lookup`` is broadcast if its input files fit within the session's broadcast threshold. Otherwise hot keys are
    salted with a hash of ``spread_by``, and only their lookup rows are replicated. If ``facts`` is expensive to
    compute, pass a cheaper DataFrame with the same key distribution as ``census`` for skew detection. Set ``wide`` if
    ``facts`` is much larger than ``lookup`` to use a shuffled hash join, which avoids sorting ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}.")
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    census = facts if census is None else census
    if wide and not is_small(facts):
        hot_keys = HotKeys.count(
            census,
            on,
            _get_int_conf(facts, MIN_PIECE_ROWS_CONF) // _NARROW_ROWS_PER_WIDE_ROW,
        )
        lookup = lookup.hint("shuffle_hash")
    else:
        hot_keys = HotKeys.find(census, on)
    if not hot_keys:
        return facts.join(lookup, list(on), how)
    salted_facts = facts.selectExpr("*", f"{hot_keys.salt(spread_by)} AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {hot_keys.pieces} - 1)) AS _salt"
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate total input file size without running a job. Returns a huge value if a source's size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is small enough for a single task."""
    return estimate_input_bytes(df) < _get_int_conf(df, SMALL_INPUT_BYTES_CONF)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(lookup: DataFrame) -> bool:
    return (
        estimate_input_bytes(lookup)
        <= lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_int_conf(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))
