"""Arrow batches inside a task."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows as tables of ``rows`` each, and a last one of the rest. That bounds a task's memory."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        while count >= rows:
            table = pa.Table.from_batches(held)
            yield table.slice(0, rows)
            held = table.slice(rows).to_batches()
            count = count - rows
    if count:
        yield pa.Table.from_batches(held)


def to_record_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    max_rows: int = 2048,
    max_bytes: int = 4 << 20,
) -> Iterator[pa.RecordBatch]:
    """Tuples as batches that end at ``max_rows``, or once their texts and binaries exceed ``max_bytes``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if len(held) >= max_rows or size >= max_bytes:
            yield pa.record_batch(list(zip(*held)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(zip(*held)), schema=schema)
