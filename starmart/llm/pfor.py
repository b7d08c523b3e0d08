"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128 as deltas from the block minimum. Deltas are bit-packed at the width needed for
a chosen percentile, with one 16-byte plane per bit. The few deltas that need more bits are exceptions: their
positions and high bits are stored separately and patched in after unpacking. An index records where each block's
planes and exceptions start, allowing random access to any block.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, offsets_to_row_indices

BLOCK_SIZE = 128
PLANE = np.dtype((np.uint8, BLOCK_SIZE // 8))
INDEX_ENTRY = np.dtype(
    [("minimum", "<u4"), ("first_plane", "<u4"), ("first_exception", "<u4")]
)


@dataclass(frozen=True)
class EncodedBlocks:
    """A sequence of consecutive encoded blocks.

    `index` has one entry per block plus an end sentinel. Differences between adjacent offsets give each block's
    bit width and exception count.
    """

    index: np.ndarray
    planes: np.ndarray
    exception_positions: np.ndarray
    exception_bits: np.ndarray


def encode_blocks(values: np.ndarray, percentile: float = 90.0) -> EncodedBlocks:
    """Encode the values, padding the final block by repeating the last value."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    deltas = np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_SIZE)
    minimums = deltas.min(axis=1)
    deltas -= minimums[:, None]
    deltas = _downcast(deltas)
    rank = ceil(percentile * BLOCK_SIZE / 100) - 1
    widths = np.frexp(np.sort(deltas, axis=1)[:, rank].astype(float))[1].astype(
        np.uint8
    )

    planes = np.empty((len(deltas), int(widths.max(initial=0))), PLANE)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & (1 << bit) != 0, bitorder="little"
        ).reshape(-1, *PLANE.shape)
    high_bits = (deltas >> widths[:, None]).ravel()
    exceptions = np.flatnonzero(high_bits != 0)

    index = np.zeros(len(deltas) + 1, INDEX_ENTRY)
    index["minimum"][:-1] = minimums
    index["first_plane"] = lengths_to_offsets(widths)
    index["first_exception"] = np.searchsorted(
        exceptions, np.arange(len(index)) * BLOCK_SIZE
    )
    in_use = np.arange(planes.shape[1]) < widths[:, None]
    return EncodedBlocks(
        index,
        planes[in_use],
        (exceptions % BLOCK_SIZE).astype(np.uint8),
        _downcast(high_bits[exceptions]),
    )


def decode_blocks(blocks: EncodedBlocks) -> np.ndarray:
    """Decode all values in the blocks, including padding."""
    widths = np.diff(blocks.index["first_plane"])
    planes = np.zeros((len(widths), int(widths.max(initial=0))), PLANE)
    planes[np.arange(planes.shape[1]) < widths[:, None]] = blocks.planes
    low_bits = np.zeros(
        len(widths) * BLOCK_SIZE, np.uint16 if planes.shape[1] <= 16 else np.uint32
    )
    for bit in reversed(range(planes.shape[1])):
        low_bits += low_bits
        low_bits |= np.unpackbits(planes[:, bit], bitorder="little")

    values = low_bits.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    block_ids = offsets_to_row_indices(blocks.index["first_exception"].astype(np.int64))
    values[block_ids, blocks.exception_positions] |= (
        blocks.exception_bits.astype(np.uint32) << widths[block_ids]
    )
    values += blocks.index["minimum"][:-1, None]
    return values.ravel()


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(
        np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
    )
