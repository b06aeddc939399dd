"""Bit packing for fixed-width integers, least significant bit first.

Eight values fill a whole number of bytes, so packing and unpacking are vectorized over eight strided lanes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack values into ``width`` bits each (at most 32). The last byte is zero-padded."""
    if len(values) and int(values.max()) >> width:
        raise ValueError(f"{values.max()} doesn't fit in {width} bits")
    lanes = np.pad(values.astype(np.uint32), (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), width), dtype=np.uint8)
    for lane, byte, shift in _iter_byte_overlaps(width):
        part = lanes[:, lane] >> shift if shift >= 0 else lanes[:, lane] << -shift
        packed[:, byte] |= part.astype(np.uint8)
    return packed.tobytes()[: (len(values) * width + 7) // 8]


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values as unsigned 32-bit integers."""
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % width)).reshape(
        -1, width
    )
    lanes = np.zeros((len(packed), 8), dtype=np.uint32)
    for lane, byte, shift in _iter_byte_overlaps(width):
        part = packed[:, byte].astype(np.uint32)
        lanes[:, lane] |= part << shift if shift >= 0 else part >> -shift
    return lanes.ravel()[:count] & np.uint32(2**width - 1)


def _iter_byte_overlaps(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (lane, byte, shift) for each byte a lane overlaps; shift is the byte's bit offset from the lane start."""
    for lane in range(8):
        for byte in range(lane * width // 8, ((lane + 1) * width + 7) // 8):
            yield lane, byte, 8 * byte - lane * width
