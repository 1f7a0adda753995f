"""Split blocks of texts into words and word shingles within a task, using flat NumPy arrays."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
WINDOW_BYTES = 2 * BLOCK_BYTES

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. The segments must cover ``values``, and empty ones sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def value_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of an Arrow string, binary or list array."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of an Arrow string or binary array, and the offsets into it."""
    offsets = value_offsets(values)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32, copy=False), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(
    rows: pa.Array | pa.ChunkedArray, num_columns: int
) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix. The inverse of ``matrix_to_list_array``."""
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), num_columns)


def iter_blocks(values: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes or list elements. Oversized values are never split."""
    if len(values):
        starts = np.unique(value_offsets(values)[:-1] // size, return_index=True)[1]
        for start, end in zip(starts, [*starts[1:], len(values)]):
            yield values[start:end]
        release_memory()


def windows(texts: pa.Array, overlap: int = 0) -> Iterator[pa.Array]:
    """Yield ``texts`` clipped to successive windows of about ``WINDOW_BYTES``. Texts outside a window are empty.

    A typical block fits in one window. A text is split only between a visible ASCII character and whitespace. Each
    window extends ``overlap`` words past its split point, which must be followed by more than ``overlap`` words.
    """
    data, offsets = flatten_bytes(texts)
    boundary_pattern = re.compile(rb"[!-~](?=((?:\s++\S++){%d})\s++\S)" % overlap)
    start = 0
    while start + WINDOW_BYTES < len(data):
        text_end = offsets[np.searchsorted(offsets, start + WINDOW_BYTES, "right")]
        match = boundary_pattern.search(data.data, start + WINDOW_BYTES, text_end)
        next_start, end = (match.end(), match.end(1)) if match else (text_end, text_end)
        yield to_binary_array(data, offsets.clip(start, end))
        start = next_start
    yield to_binary_array(data, offsets.clip(start))


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    # Only glibc provides (or needs) malloc_trim.
    with suppress(OSError, AttributeError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def row_blocks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice record batches at the boundaries that ``iter_blocks`` chooses for ``column``."""
    for batch in batches:
        start = 0
        for block in iter_blocks(batch[column]):
            yield batch.slice(start, len(block))
            start += len(block)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_spans(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Reads are 8 bytes wide, so ``padded`` needs 8 trailing padding bytes."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = (positions_within_segments(extra_chunk_counts) + 1) << 3
    chunks = (
        uint64_view[starts[span_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        splitmix64(splitmix64(chunks) + chunk_offsets.view(np.uint64) * _GOLDEN_GAMMA),
    )
    return splitmix64(hashes + lengths.view(np.uint64) * _GOLDEN_GAMMA)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_lookup_table(b" \t\n\v\f\r")


class Words:
    """The words in a batch of texts: maximal runs of the bytes in ``alphabet``, with A-Z lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray = ~WHITE_SPACE):
        self.raw, self.byte_offsets = flatten_bytes(texts)
        padded = self.raw.tobytes() + bytes(8)
        self.data = np.frombuffer(padded.lower(), np.uint8)
        in_word = np.frombuffer(
            padded.translate(alphabet.tobytes()), bool, len(self.raw)
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def byte_counts(self) -> np.ndarray:
        """A 256-bin byte histogram for each text, before lowercasing."""
        bin_indices = np.repeat(
            np.arange(len(self.counts)) << 8, np.diff(self.byte_offsets)
        )
        bin_indices += self.raw
        return np.bincount(bin_indices, minlength=len(self.counts) << 8).reshape(
            -1, 256
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return segment_sums(values, self.offsets)


class Shingles:
    """Shingles of ``width`` consecutive words as 64-bit hashes, including duplicates.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """

    def __init__(self, words: Words, width: int):
        self._words, self._width = words, width
        self.counts = np.maximum(words.counts - width + 1, words.counts > 0)
        self.offsets = lengths_to_offsets(self.counts)
        # Zero-pad short texts so that no shingle crosses a text boundary.
        self._filling = np.where(
            words.counts > 0, np.maximum(width - words.counts, 0), 0
        )
        offset_shifts = lengths_to_offsets(words.counts + self._filling) - self.offsets
        self._firsts = np.arange(self.offsets[-1]) + np.repeat(
            offset_shifts[:-1], self.counts
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return splitmix64(self._rolled(self._words.hashes, _GOLDEN_GAMMA))

    @cached_property
    def byte_lengths(self) -> np.ndarray:
        return self._rolled(self._words.lengths, 1)

    def _rolled(self, word_values: np.ndarray, multiplier: int) -> np.ndarray:
        padded = np.insert(
            word_values, np.repeat(self._words.offsets[1:], self._filling), 0
        )
        acc = padded[: max(len(padded) - self._width + 1, 0)].copy()
        for shift in range(1, self._width):
            acc *= multiplier
            acc += padded[shift : shift + len(acc)]
        return acc[self._firsts]


def compute_shingle_sets(
    texts: pa.Array,
    width: int,
    key: Callable[[Shingles], np.ndarray] = lambda shingles: shingles.hashes,
    smallest: int | None = None,
) -> list[np.ndarray]:
    """Compute each text's sorted distinct shingle keys window by window, keeping the lowest ``smallest`` if set."""
    chunks_by_text = [[] for _ in range(len(texts))]
    for window in windows(texts, width - 1):
        shingles = Shingles(Words(window), width)
        for chunks, keys in zip(
            chunks_by_text, np.split(key(shingles), shingles.offsets[1:-1])
        ):
            chunks.append(distinct(keys)[:smallest].copy())
    return [
        chunks[0] if len(chunks) == 1 else distinct(np.concatenate(chunks))[:smallest]
        for chunks in chunks_by_text
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return sorted_values[is_first(sorted_values)]


def is_first(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask
