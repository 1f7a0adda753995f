"""Variable-byte encoding of 32-bit integer lists: one to four bytes per value, with lengths in separate control bytes.

A control byte holds the lengths of four values, two bits each, starting at the low bits (Lemire, Kurz and Rupp,
"Stream VByte", 2018). Each list is zero-padded to a multiple of four values, so it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from vivabench.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    positions_within_segments,
)

# Lookup tables by control byte: the lengths of its four values, and which of their 16 little-endian bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> [0, 2, 4, 6] & 3) + 1
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_STORED_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode concatenated lists of lengths ``counts``, returning the control bytes and data bytes of each list."""
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(np.cumsum(counts), -counts % 4), 0
    )
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    data = padded.view(np.uint8).compress(_IS_STORED.take(control, axis=0).ravel())
    control_offsets = lengths_to_offsets(count_control_bytes(counts))
    return to_binary_array(control, control_offsets), to_binary_array(
        data, lengths_to_offsets(_STORED_BYTES.take(control))[control_offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode concatenated lists into a flat array. One table lookup per control byte positions all its data bytes."""
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[np.flatnonzero(_IS_STORED.take(control, axis=0))] = data
    padding = -counts % 4
    ends = 4 * lengths_to_offsets(count_control_bytes(counts))[1:]
    return np.delete(
        unpacked.view("<u4"),
        np.repeat(ends - padding, padding) + positions_within_segments(padding),
    )


def count_control_bytes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each list length in ``counts``."""
    return (counts + 3) // 4
