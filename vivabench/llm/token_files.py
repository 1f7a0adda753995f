"""Store token ids as compact binary shards in document order, for streaming by a training data loader.

Ids are remapped to their corpus-wide frequency rank, most frequent first, so most take a single byte in the
``varbytes`` encoding. An output folder contains:

- ``ranks.u32``: the rank-to-id mapping, as little-endian 32-bit integers;
- ``shard-N.control`` and ``shard-N.data``: the control and data bytes of consecutive documents;
- ``shard-N.index``: one ``INDEX_ENTRY`` per document;
- ``manifest.json``: the shards in order, with the starting token offset of each. It is written last.
"""

import json
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vivabench.llm import varbytes
from vivabench.llm.documents import TEXT, BlockFunction, sparing_disk
from vivabench.llm.words import (
    BLOCK_BYTES,
    flatten_bytes,
    is_first,
    to_list_array,
    lengths_to_offsets,
    row_blocks,
    value_offsets,
)
from vivabench.operators.grouping import summarize
from vivabench.operators.ordering import RangeBoundaries
from vivabench.operators.skew import get_shuffle_partitions
from vivabench.sinks.files import create_file, open_file
from vivabench.storage import Folder, VersionedOutput, resolve_current_run, staged

MAX_TOKEN_ID = (1 << 24) - 1
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_doc_id", "?"),
        ("n_tokens", "<u4"),
        ("data_bytes", "<u4"),
        ("ids_crc32", "<u4"),
    ]
)

_ENCODED_SCHEMA = """doc_id BIGINT, n_tokens BIGINT, ids_crc32 BIGINT, control BINARY, data BINARY,
    uses ARRAY<STRUCT<id: BIGINT, count: BIGINT>>"""
_READ_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT, token_ids ARRAY<INT>"
_ENTRIES_PER_READ = 10_000

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    output: str | Folder,
    tokenizer: Callable[[], BlockFunction] | None = None,
    end_id: int | None = None,
    min_shard_tokens: int = 1 << 20,
    max_shard_tokens: int = 1 << 28,
) -> Folder:
    """Publish token ids in ascending ``doc_id`` order as a new run of ``output`` and return the run's folder.

    Ids come from applying ``tokenizer`` to ``text``, or from the ``token_ids`` column if no tokenizer is given.
    ``end_id``, if set, is appended to each document. A null text or list is treated as empty; an id that is null,
    negative or above ``MAX_TOKEN_ID`` raises an error. Null ``doc_id`` values sort first, ties are broken by checksum,
    and duplicate rows are kept.

    A shard holds at most about ``max_shard_tokens`` plus its longest document, since documents are never split. A
    smaller corpus is spread over as many shuffle partitions as ``min_shard_tokens`` allows; an empty one has no shards.
    """
    source_expr = (
        f"make_valid_utf8({TEXT})" if tokenizer else "coalesce(token_ids, array())"
    )
    df = docs.selectExpr("BIGINT(doc_id) AS doc_id", f"{source_expr} AS source")
    schema = StructType.fromDDL(_ENCODED_SCHEMA)
    df = df.mapInArrow(
        partial(_encode_ids, tokenizer, end_id, to_arrow_schema(schema)), schema
    )
    order = ["doc_id", "ids_crc32", "row_no"]
    with (
        sparing_disk(docs),
        staged(
            df.selectExpr("*", "monotonically_increasing_id() AS row_no")
        ) as staged_df,
        VersionedOutput(docs.sparkSession, output).publish() as run,
    ):
        frequencies = summarize(
            staged_df.selectExpr("inline(uses)"), ["id"], uses="sum(count)"
        ).toArrow()
        id_of_rank = (
            frequencies.sort_by([("uses", "descending"), ("id", "ascending")])["id"]
            .to_numpy()
            .astype("<u4")
        )
        encoded_df = staged_df.where("n_tokens IS NOT NULL").drop("uses")
        boundaries = _compute_shard_boundaries(
            encoded_df,
            order,
            int(frequencies["uses"].to_numpy().sum()),
            min_shard_tokens,
            max_shard_tokens,
        )

        ranked_df = boundaries.passed(
            encoded_df.mapInArrow(
                partial(_encode_ranks, id_of_rank), encoded_df.schema
            ),
            "passed",
        )
        sharded_df = ranked_df.repartitionById(
            max(boundaries.count, 1), F.expr("greatest(passed - 1, 0)")
        )
        sharded_df = sharded_df.sortWithinPartitions(*order)
        shards = sorted(
            sharded_df.mapInArrow(
                partial(_write_shard, run.uri), "name STRING, n_tokens BIGINT"
            ).collect()
        )
        shard_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
        with create_file(f"{run.uri}/ranks.u32") as file:
            file.write(id_of_rank.tobytes())
        with create_file(f"{run.uri}/manifest.json") as file:
            manifest_entries = [
                {**shard.asDict(), "start": start}
                for shard, start in zip(shards, shard_offsets)
            ]
            file.write(json.dumps({"shards": manifest_entries}, indent=1).encode())
    return run


def read_token_files(spark: SparkSession, folder: str | Folder) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``token_ids``.

    Each task streams one shard. Checksums are recomputed from the decoded ids, and a mismatch with the index raises an
    error.
    """
    uri = resolve_current_run(spark, folder).uri
    with (
        open_file(f"{uri}/manifest.json") as manifest_file,
        open_file(f"{uri}/ranks.u32") as ranks_file,
    ):
        shards = json.loads(manifest_file.read())["shards"]
        id_of_rank = np.frombuffer(ranks_file.read(), "<u4")

    def read_partition(batches: Batches) -> Batches:
        for shard_idx in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            yield from read_shard(
                f"{uri}/{shards[shard_idx]['name']}",
                id_of_rank,
                shards[shard_idx]["start"],
            )

    return spark.range(0, len(shards), numPartitions=max(len(shards), 1)).mapInArrow(
        read_partition, _READ_SCHEMA
    )


def read_shard(uri: str, id_of_rank: np.ndarray, token_offset: int = 0) -> Batches:
    """Yield the documents of one shard, one record batch per block."""
    with (
        open_file(f"{uri}.index") as index_file,
        open_file(f"{uri}.control") as control_file,
        open_file(f"{uri}.data") as data_file,
    ):
        for entries in _read_index_blocks(index_file):
            doc_lengths = entries["n_tokens"].astype(np.int64)
            control = np.frombuffer(
                control_file.read(int(varbytes.count_control_bytes(doc_lengths).sum())),
                np.uint8,
            )
            data = np.frombuffer(
                data_file.read(int(entries["data_bytes"].sum())), np.uint8
            )
            ids, offsets = id_of_rank.take(
                varbytes.decode(control, data, doc_lengths), mode="clip"
            ), lengths_to_offsets(doc_lengths)
            checksums = _compute_checksums(ids, offsets)
            if (checksums != entries["ids_crc32"]).any():
                raise OSError(
                    f"{uri} is damaged: its ids do not match their checksums."
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_doc_id"]
                    ),
                    "start": token_offset + offsets[:-1],
                    "n_tokens": doc_lengths,
                    "ids_crc32": checksums,
                    "token_ids": to_list_array(ids.view("<i4"), offsets),
                }
            )
            token_offset += len(ids)


def _compute_shard_boundaries(
    encoded_df: DataFrame,
    order: list[str],
    total_tokens: int,
    min_tokens: int,
    max_tokens: int,
) -> RangeBoundaries:
    """Compute boundaries at equal row counts, weighting long documents as multiple rows to limit shard size."""
    num_shards = max(
        min(get_shuffle_partitions(encoded_df), 1 + total_tokens // min_tokens),
        1 + total_tokens // max_tokens,
    )
    rows_per_shard = 1 + encoded_df.count() // num_shards
    weight_expr = (
        f"greatest(1, ceil(least(n_tokens / {max_tokens}, 1) * {rows_per_shard}))"
    )
    return RangeBoundaries.every(
        encoded_df.selectExpr(*order, f"explode(sequence(1, {weight_expr}))"),
        order,
        rows_per_shard,
    )


def _read_index_blocks(index_file: pa.NativeFile) -> Iterator[np.ndarray]:
    while chunk := index_file.read(_ENTRIES_PER_READ * INDEX_ENTRY.itemsize):
        entries = np.frombuffer(chunk, INDEX_ENTRY)
        block_ids = lengths_to_offsets(entries["data_bytes"])[:-1] // BLOCK_BYTES
        yield from np.split(entries, np.flatnonzero(is_first(block_ids))[1:])


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        np.int64,
    )


def _encode_ids(
    tokenizer: Callable[[], BlockFunction] | None,
    end_id: int | None,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    """Encode raw ids, as their ranks are not yet known. A final row holds the task's id frequencies in ``uses``."""
    encode, frequencies = None, np.zeros(0, np.int64)
    for block in row_blocks(batches, "source"):
        encode = encode or (tokenizer() if tokenizer else lambda id_lists: id_lists)
        id_lists = encode(block["source"])
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        doc_lengths = np.diff(value_offsets(id_lists))
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(doc_lengths), end_id)
            doc_lengths = doc_lengths + 1
        if ids.min(initial=0) < 0 or ids.max(initial=0) > MAX_TOKEN_ID:
            raise ValueError(f"Token ids must lie between 0 and {MAX_TOKEN_ID}.")
        ids = ids.astype("<u4")
        prev_frequencies = frequencies
        frequencies = np.bincount(ids, minlength=len(frequencies))
        frequencies[: len(prev_frequencies)] += prev_frequencies
        columns = [
            block["doc_id"],
            doc_lengths,
            _compute_checksums(ids, lengths_to_offsets(doc_lengths)),
            *varbytes.encode(ids, doc_lengths),
        ]
        yield pa.record_batch([*columns, [None] * len(block)], schema=schema)
    id_counts = pa.StructArray.from_arrays(
        [np.flatnonzero(frequencies), frequencies[frequencies > 0]], ["id", "count"]
    )
    yield pa.record_batch(
        [*[[None]] * 5, to_list_array(id_counts, np.array([0, len(id_counts)]))],
        schema=schema,
    )


def _encode_ranks(id_of_rank: np.ndarray, batches: Batches) -> Batches:
    rank_of_id = np.zeros(id_of_rank.max(initial=0) + 1, "<u4")
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
    for block in row_blocks(batches, "data"):
        doc_lengths = block["n_tokens"].to_numpy()
        ids = varbytes.decode(
            flatten_bytes(block["control"])[0],
            flatten_bytes(block["data"])[0],
            doc_lengths,
        )
        control, data = varbytes.encode(rank_of_id.take(ids), doc_lengths)
        yield pa.record_batch(
            {
                **dict(zip(block.schema.names, block.columns)),
                "control": control,
                "data": data,
            }
        )


def _write_shard(folder: str, batches: Batches) -> Batches:
    """Stream a partition to one shard and yield its name and token count. Empty partitions are skipped."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = f"shard-{TaskContext.get().partitionId():08d}"
    n_tokens = 0
    with (
        create_file(f"{folder}/{name}.index") as index_file,
        create_file(f"{folder}/{name}.control") as control_file,
        create_file(f"{folder}/{name}.data") as data_file,
    ):
        for batch in chain([first_batch], batches):
            entries = np.zeros(len(batch), INDEX_ENTRY)
            entries["doc_id"], entries["has_doc_id"] = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
            )
            entries["n_tokens"], entries["ids_crc32"] = (
                batch["n_tokens"],
                batch["ids_crc32"],
            )
            entries["data_bytes"] = np.diff(value_offsets(batch["data"]))
            index_file.write(entries.tobytes())
            control_file.write(flatten_bytes(batch["control"])[0])
            data_file.write(flatten_bytes(batch["data"])[0])
            n_tokens += int(entries["n_tokens"].sum())
    yield pa.record_batch({"name": [name], "n_tokens": [n_tokens]})
