"""Counts of integer keys, packed into blocks to avoid shuffling one row per key.

All blocks in a task are encoded and decoded together, so cost scales with the number of keys even for tiny blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    lengths_to_offsets,
    encode_varints,
    find_run_starts,
    unpacked,
)

BLOCK_SCHEMA = "shard bigint, keys binary, counts binary"


@dataclass(frozen=True)
class KeyCounts:
    """Distinct non-negative `keys` in ascending order, with their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(keys: np.ndarray) -> KeyCounts:
        sorted_keys = np.sort(keys)
        starts = find_run_starts(sorted_keys)
        return KeyCounts(sorted_keys[starts], np.diff(starts, append=len(sorted_keys)))

    @staticmethod
    def of_counted(keys: np.ndarray, counts: np.ndarray) -> KeyCounts:
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        return KeyCounts(keys[order[starts]], np.add.reduceat(counts[order], starts))

    @staticmethod
    def total(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
        """Sum partial counts by key, using memory proportional to the number of distinct keys."""
        buffer = [KeyCounts(np.empty(0, np.int64), np.empty(0, np.int64))]
        num_pending_keys = 0
        for key_counts in partial_counts:
            buffer.append(key_counts)
            num_pending_keys += len(key_counts.keys)
            if num_pending_keys > max(len(buffer[0].keys), 1 << 20):
                buffer, num_pending_keys = [_merged(buffer)], 0
        return _merged(buffer)

    def counts_of(self, keys: np.ndarray, default: int) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.counts[indices], default)

    def __getitem__(self, selection: slice | np.ndarray) -> KeyCounts:
        return KeyCounts(self.keys[selection], self.counts[selection])

    def blocks(self, keys_per_shard: int) -> pa.RecordBatch:
        """Range-partition the keys into equal-width shards and encode one block per non-empty shard."""
        shards = self.keys // keys_per_shard
        starts = find_run_starts(shards)
        return encode_blocks(
            shards[starts], self.keys, self.counts, np.append(starts, len(shards))
        )


def encode_blocks(
    shards: Sequence[int], keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Build one `BLOCK_SCHEMA` row per offset range, delta-encoding its keys, which must be in ascending order."""
    deltas = np.diff(keys, prepend=0)
    block_starts = offsets[offsets < len(keys)]
    deltas[block_starts] = keys[block_starts]
    return pa.record_batch(
        {
            "shard": shards,
            "keys": encode_varints(deltas, offsets),
            "counts": encode_varints(counts, offsets),
        }
    )


def decode_blocks(
    blocks: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode blocks into the keys, counts and offsets that were passed to `encode_blocks`."""
    columns = (pa.table(blocks)[name].combine_chunks() for name in ("keys", "counts"))
    (deltas, offsets), (counts, _) = map(unpacked, columns)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        counts,
        offsets,
    )


def iter_decoded_blocks(blocks: pa.RecordBatch) -> Iterator[KeyCounts]:
    """Decode blocks one at a time to limit memory use when they are large."""
    return (
        KeyCounts(*decode_blocks(blocks[row : row + 1])[:2])
        for row in range(len(blocks))
    )


def _merged(partial_counts: list[KeyCounts]) -> KeyCounts:
    keys, counts = zip(
        *((key_counts.keys, key_counts.counts) for key_counts in partial_counts)
    )
    return KeyCounts.of_counted(np.concatenate(keys), np.concatenate(counts))
