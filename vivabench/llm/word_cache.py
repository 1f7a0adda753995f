"""A per-task cache of token IDs that avoids re-tokenizing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vivabench.llm.words import (
    WHITE_SPACE,
    to_binary_array,
    byte_lookup_table,
    flatten_bytes,
    hash_spans,
    to_list_array,
    value_offsets,
)

MAX_CACHE_BYTES = 96 << 20

_BYTES_PER_SLOT = 24
_WINDOW_BYTES = 512 << 10

# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_MAY_START_SPACE = WHITE_SPACE | byte_lookup_table(b"\xc2\xe1\xe2\xe3")

# Given the bytes before, at and after each position, returns whether the tokenizer always splits there.
SplitRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def split_pattern_cuts(
    before: np.ndarray, at: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Mark ``SPLIT_PATTERN`` splits: between an ASCII letter and an ASCII non-letter, and before a run's last space."""
    follows_letter, is_letter = (
        (byte_values | 0x20) - np.uint8(ord("a")) < 26 for byte_values in (before, at)
    )
    return follows_letter & ~is_letter & (at < 0x80) | (
        at == ord(" ")
    ) & ~_MAY_START_SPACE.take(after)


class WordCache:
    """Cache token IDs per word. Texts are split only at the guaranteed boundaries in ``cuts``, so IDs are unchanged.

    The cache is cleared when it exceeds ``max_bytes``. Long texts are processed in windows, so only their output IDs
    add to memory use.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
        cuts: SplitRule = split_pattern_cuts,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._cuts = cuts
        self._clear()

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes + self._places.nbytes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        data, offsets = flatten_bytes(texts)
        id_chunks = [np.empty(0, np.int32)]
        id_offsets = np.zeros(len(offsets), np.int64)
        last_split = 0
        num_tokens = 0
        for start in range(0, len(data), _WINDOW_BYTES):
            end = min(start + _WINDOW_BYTES, len(data))
            splits = np.append(last_split, self._cuts_after(start, end, data, offsets))
            words = to_binary_array(data, splits).dictionary_encode()
            ids = self._look_up(words.dictionary).take(words.indices)
            completed_texts = slice(*np.searchsorted(offsets, [start, end], "right"))
            id_offsets[completed_texts] = (
                num_tokens
                + value_offsets(ids)[np.searchsorted(splits, offsets[completed_texts])]
            )
            id_chunks.append(ids.values.to_numpy())
            last_split = splits[-1]
            num_tokens = num_tokens + len(id_chunks[-1])
        return to_list_array(np.concatenate(id_chunks), id_offsets)

    def _cuts_after(
        self, start: int, end: int, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return split offsets in ``(start, end]``. Never split before a text's last byte, which has no lookahead."""
        window = data[start : end + 2]
        window = np.pad(window, (0, end + 2 - start - len(window)))
        is_split = np.pad(self._cuts(window[:-2], window[1:-1], window[2:]), 1)
        text_ends = (
            offsets[slice(*np.searchsorted(offsets, [start, end + 1], "right"))] - start
        )
        is_split[text_ends - 1] = False
        is_split[text_ends] = True
        return start + 1 + np.flatnonzero(is_split[1:-1])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, encoding and caching any misses.

        Each hash slot holds the index of the last word stored in it. Words are compared to detect collisions.
        """
        if self.nbytes > self._max_bytes:
            self._clear()
        data, offsets = flatten_bytes(words)
        slots = hash_spans(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets)) % len(
            self._places
        )
        indices = self._places[slots]
        is_miss = pc.not_equal(
            to_binary_array(*self._words.runs).take(indices), words
        ).to_numpy(False)
        misses = words.filter(is_miss)
        self._places[slots[is_miss]] = indices[is_miss] = self._words.count + np.arange(
            len(misses)
        )
        self._words.extend(*flatten_bytes(misses))
        ids = self._encode_words(misses.view(pa.string()))
        self._ids.extend(ids.flatten().to_numpy(), value_offsets(ids))
        return to_list_array(*self._ids.runs).take(indices)

    def _clear(self) -> None:
        self._words, self._ids = _RaggedBuffer(np.uint8), _RaggedBuffer(np.int32)
        self._places = np.zeros(1 + self._max_bytes // _BYTES_PER_SLOT, np.int32)


class _RaggedBuffer:
    """A growable ragged array stored as flat values and offsets. The first segment is empty."""

    def __init__(self, dtype: type):
        self._values = np.zeros(0, dtype)
        self._offsets = np.zeros(2, np.int32)
        self.count = 1

    @property
    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._values[: self._offsets[self.count]],
            self._offsets[: self.count + 1],
        )

    @property
    def nbytes(self) -> int:
        return self._values.nbytes + self._offsets.nbytes

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        base_offset = self._offsets[self.count]
        self._values = _write_to_buffer(self._values, base_offset, values)
        self._offsets = _write_to_buffer(
            self._offsets, self.count, base_offset + offsets
        )
        self.count += len(offsets) - 1


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    end = start + len(values)
    if end > len(buffer):
        existing = buffer[:start]
        buffer = np.empty(end + end // 4, buffer.dtype)
        buffer[:start] = existing
    buffer[start:end] = values
    return buffer
