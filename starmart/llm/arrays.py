"""NumPy views of Arrow data. Variable-length rows are represented as a flat array plus row offsets."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of bytes or list items a task processes at a time. Bounds the size of temporary arrays.
CHUNK_SIZE = 2 << 20


def release_memory() -> None:
    """Return freed memory to the OS. Python workers outlive their tasks, and Arrow and libc would retain it."""
    pa.default_memory_pool().release_unused()
    if hasattr(ctypes.pythonapi, "malloc_trim"):
        ctypes.pythonapi.malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_offsets(rows: pa.Array) -> np.ndarray:
    """Return row offsets, in bytes for strings or items for lists. Nulls are treated as empty."""
    lengths = (
        pc.list_value_length(rows)
        if pa.types.is_nested(rows.type)
        else pc.binary_length(rows)
    )
    return lengths_to_offsets(lengths.fill_null(0).to_numpy())


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of `texts`, which must not contain nulls."""
    _, offset_buffer, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[texts.offset] : offsets[-1]]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_slices(offsets: np.ndarray, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of whole rows totalling at most `chunk_size` items. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunks(
    arrays: Iterable[pa.Array], chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.Array]:
    """Split string or list arrays at row boundaries into chunks of about `chunk_size` bytes or items."""
    for rows in arrays:
        for row_slice in chunk_slices(get_offsets(rows), chunk_size):
            yield rows[row_slice]


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def iter_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of equal values."""
    starts = find_run_starts(sorted_values).tolist()
    for start, stop in zip(starts, [*starts[1:], len(sorted_values)]):
        yield int(sorted_values[start]), slice(start, stop)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as varints: seven data bits per byte plus a high continuation bit."""
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[1:] - 1
    continuation_bit = 0
    while len(positions):
        data[positions] = values.astype(np.uint8) & 0x7F | continuation_bit
        pending = np.flatnonzero(values > 0x7F)
        positions = positions[pending] - 1
        values = values[pending] >> 7
        continuation_bit = 0x80
    return to_binary_array(data, byte_offsets[offsets]).cast(pa.binary())


def unpacked(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows produced by `encode_varints` into a flat integer array and row offsets."""
    data = utf8_bytes(rows)
    end_positions = np.flatnonzero(data < 0x80)
    values = data[end_positions].astype(np.int64)
    pending = np.flatnonzero(data[end_positions - 1] >= 0x80)
    bytes_read = 1
    while len(pending):
        positions = end_positions[pending] - bytes_read
        values[pending] |= (data[positions] & 0x7F).astype(np.int64) << 7 * bytes_read
        pending = pending[data[positions - 1] >= 0x80]
        bytes_read = bytes_read + 1
    return values, np.searchsorted(end_positions, get_offsets(rows))
