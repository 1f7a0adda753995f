"""Parquet tables hash-partitioned by key, for point lookups without a full table scan.

The leading bits of the hash determine the partition, with enough bits to keep partitions small. Rows are sorted by hash
within each partition, so Parquet's page index narrows a lookup to one page per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from vivabench.functions.sql import is_in
from vivabench.storage import Folder, empty_table

PARTITION_ROWS_CONF = "spark.vivabench.records.partitionRows"
_DEFAULT_PARTITION_ROWS = 1_000_000

_PAGE_ROWS = 1000
_HASH_BITS, _MAX_PARTITION_BITS = 31, 17

# Up to _MAX_LISTED_KEYS keys are looked up by exact hash. Spark pushes IN lists of up to ten values down to Parquet
# value by value, and can compile a filter with a few hundred values.
_MAX_LISTED_KEYS = 30_000
_KEYS_PER_SCAN = 300
_KEYS_PER_LIST = 10

# Below this table size, a full scan is faster than planning a key lookup.
_MIN_SEARCH_BYTES = 128 << 10


def write_by_key(folder: Folder, rows: DataFrame, key: str, row_count: int) -> None:
    """Write a new table sized for about ``row_count`` rows. Rows with a null key are spread across all partitions."""
    partition_bits = min(
        (row_count // _get_partition_rows(folder)).bit_length(), _MAX_PARTITION_BITS
    )
    hashed_df = rows.selectExpr(
        "*",
        f"IF({key} IS NULL, {_hash(', '.join(rows.columns))}, {_hash(key)}) AS key_hash",
    )
    bucketed_df = hashed_df.selectExpr(
        "*", f"shiftright(key_hash, {_HASH_BITS - partition_bits}) AS bucket"
    )
    writer = (
        bucketed_df.repartition("bucket")
        .sortWithinPartitions("bucket", "key_hash")
        .write.partitionBy("bucket")
    )
    writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
        (folder / f"bits={partition_bits}").path
    )


def read_all(folders: Sequence[Folder], schema: str) -> DataFrame:
    """Read all rows from one or more hash-partitioned tables."""
    return (
        folders[0]
        .spark.read.schema(schema)
        .parquet(*map(str, folders), recursiveFileLookup=True)
    )


@dataclass(frozen=True)
class KeySearch:
    """A lookup for a set of keys, holding their hash prefixes (at most 131,072) and, for small sets, full hashes."""

    prefixes: Sequence[int]
    hashes: Sequence[int] | None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeySearch:
        hashes_df = rows.filter(f"{key} IS NOT NULL").selectExpr(_hash(key))
        shift = _HASH_BITS - _MAX_PARTITION_BITS
        distinct_hashes = sorted(
            row[0] for row in hashes_df.distinct().take(_MAX_LISTED_KEYS + 1)
        )
        if len(distinct_hashes) <= _MAX_LISTED_KEYS:
            return cls(
                [key_hash >> shift for key_hash in distinct_hashes], distinct_hashes
            )
        prefixes_df = (
            hashes_df.toDF("key_hash")
            .selectExpr(f"shiftright(key_hash, {shift})")
            .distinct()
        )
        return cls([row[0] for row in prefixes_df.collect()], None)

    def read(self, folders: Sequence[Folder], schema: str) -> DataFrame:
        """Read all rows for these keys from one or more tables. May include other rows from the same partitions."""
        layouts = [layout for folder in folders for layout in folder.matching("bits=*")]
        small_layouts = [
            layout
            for layout in layouts
            if layout.name == "bits=0" and layout.usage()[1] < _MIN_SEARCH_BYTES
        ]
        pruned_scans = [
            scan
            for layout in layouts
            if layout not in small_layouts
            for scan in self._scans(layout, schema)
        ]
        full_scan_df = (
            read_all(small_layouts, schema)
            if small_layouts
            else empty_table(folders[0].spark, schema)
        )
        return reduce(
            DataFrame.union,
            (scan.drop("key_hash", "bucket") for scan in pruned_scans),
            full_scan_df,
        )

    def _scans(self, layout: Folder, schema: str) -> Iterator[DataFrame]:
        """Yield scans pruned to the keys' Parquet pages, or only to their partitions if most pages would match."""
        partition_bits = int(layout.name.removeprefix("bits="))
        df = layout.spark.read.schema(f"{schema}, key_hash INT, bucket INT").parquet(
            layout.path
        )
        if (
            self.hashes is None
            or len(self.hashes) * _PAGE_ROWS
            > _get_partition_rows(layout) << partition_bits
        ):
            yield df.filter(
                is_in(
                    "bucket",
                    {
                        prefix >> _MAX_PARTITION_BITS - partition_bits
                        for prefix in self.prefixes
                    },
                )
            )
            return
        for hash_batch in batched(self.hashes, _KEYS_PER_SCAN):
            pruned_df = df.filter(
                is_in(
                    "bucket",
                    {
                        key_hash >> _HASH_BITS - partition_bits
                        for key_hash in hash_batch
                    },
                )
            )
            yield pruned_df.filter(
                " OR ".join(
                    is_in("key_hash", values)
                    for values in batched(hash_batch, _KEYS_PER_LIST)
                )
            )


def _get_partition_rows(folder: Folder) -> int:
    return int(folder.spark.conf.get(PARTITION_ROWS_CONF, str(_DEFAULT_PARTITION_ROWS)))


def _hash(columns: str) -> str:
    return f"shiftrightunsigned(hash({columns}), {32 - _HASH_BITS})"
