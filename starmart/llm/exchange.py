"""Distributed exchange clustering for class bigram models (Kneser and Ney, 1993).

The likelihood of a class bigram model depends only on the class bigram counts. The exchange algorithm moves one
unit at a time to the class with the largest likelihood gain. Each task holds a shard of the units with all
their bigrams and reassigns them while other assignments stay fixed. Concurrent moves can conflict, so each
sweep updates only a subset of the units (Uszkoreit and Brants, 2008), the counts are recomputed after each
sweep, and the best assignment seen is returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from starmart.llm.arrays import iter_runs
from starmart.llm.tallies import BLOCK_SCHEMA, KeyCounts, iter_decoded_blocks
from starmart.scratch import stage
from starmart.session import get_shuffle_partitions

# Id of the unit that separates texts, and of the class reserved for it.
BOUNDARY = 0
UNITS_PER_SHARD = 256
SWEEPS_PER_CYCLE = 2
# A task flushes its buffered bigram counts once they exceed this many entries.
MAX_HELD_BIGRAMS = 1 << 20


class BigramTable:
    """Sharded layout of the bigram counts for a fixed number of units.

    Each bigram is indexed under both of its units. Units are assigned to shards round-robin, so frequent units
    are evenly distributed, and shard size is bounded by the number of units regardless of corpus size.
    """

    def __init__(self, n_units: int) -> None:
        self.units = n_units
        self.shards = -(-n_units // UNITS_PER_SHARD)
        self.keys_per_shard = UNITS_PER_SHARD * 2 * n_units

    def blocks(self, sequences: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield blocks of bigram counts for sequences of concatenated texts, each text ending in `BOUNDARY`."""
        buffer = []
        for sequence in sequences:
            buffer.append(KeyCounts.of(np.roll(sequence, 1) * self.units + sequence))
            if sum(len(counts.keys) for counts in buffer) > MAX_HELD_BIGRAMS:
                yield from self._both_ways(KeyCounts.total(buffer))
                buffer = []
        yield from self._both_ways(KeyCounts.total(buffer))

    def neighbourhoods(
        self, shard: KeyCounts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each unit with its neighbours and their counts. Predecessor ids are offset by `self.units`."""
        slots, neighbours = np.divmod(shard.keys, 2 * self.units)
        for slot, run_slice in iter_runs(slots):
            shard_id, local_index = divmod(slot, UNITS_PER_SHARD)
            yield local_index * self.shards + shard_id, neighbours[
                run_slice
            ], shard.counts[run_slice]

    def _both_ways(self, bigrams: KeyCounts) -> Iterator[pa.RecordBatch]:
        first, second = np.divmod(bigrams.keys, self.units)
        local_indices, shard_ids = np.divmod(np.arange(self.units), self.shards)
        key_offsets = (shard_ids * UNITS_PER_SHARD + local_indices) * 2 * self.units
        for unit, neighbour in ((first, second), (second, first + self.units)):
            entries = KeyCounts(key_offsets[unit] + neighbour, bigrams.counts)
            yield entries[np.argsort(entries.keys)].blocks(self.keys_per_shard)


def build_bigram_shards(blocks: DataFrame, table: BigramTable) -> DataFrame:
    """Merge the `BigramTable.blocks` output of all tasks into one staged row per shard.

    If the session has many more shuffle partitions than shards, each shard is first salted and pre-aggregated.
    """

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield KeyCounts.total(_iter_shards(batches)).blocks(table.keys_per_shard)

    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    if (n_salts := n_partitions // table.shards) > 1:
        salted_groups = blocks.withColumn(
            "part", spark_partition_id() % n_salts
        ).groupBy("shard", "part")
        blocks = salted_groups.applyInArrow(merge_counts, BLOCK_SCHEMA)
    repartitioned = blocks.repartition(min(n_partitions, table.shards), "shard")
    return stage(
        repartitioned.groupBy("shard").applyInArrow(merge_counts, BLOCK_SCHEMA)
    )


def exchange_clustering(
    shards: DataFrame, table: BigramTable, n_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class bigram count matrix. Classes are initialised round-robin."""
    classes = (1 + (np.arange(table.units) - 1) % (n_classes - 1)).astype(np.int16)
    classes[BOUNDARY] = BOUNDARY
    pairs = _count_class_bigrams(shards, table, classes, n_classes)
    best = classes, pairs
    for sweep in range(sweeps):
        find_moves = partial(
            _propose_moves,
            table=table,
            classes=classes,
            pairs=pairs,
            turn=sweep % SWEEPS_PER_CYCLE,
        )
        moves = shards.mapInArrow(find_moves, "unit bigint, target bigint").toArrow()
        if len(moves):
            classes = classes.copy()
            classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
            pairs = _count_class_bigrams(shards, table, classes, n_classes)
            best = max(
                best,
                (classes, pairs),
                key=lambda candidate: log_likelihood(candidate[1]),
            )
    return best


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent part of the training log likelihood."""
    return float(_x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum())


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1.0))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
    return (shard for batch in batches for shard in iter_decoded_blocks(batch))


def _count_class_bigrams(
    shards: DataFrame, table: BigramTable, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((n_classes, n_classes))
        for shard in _iter_shards(batches):
            for unit, neighbours, counts in table.neighbourhoods(shard):
                n_successors = np.searchsorted(neighbours, table.units)
                pairs[classes[unit]] += np.bincount(
                    classes[neighbours[:n_successors]], counts[:n_successors], n_classes
                )
        cells = np.flatnonzero(pairs)
        yield pa.record_batch(
            {"cell": cells, "count": pairs.flat[cells].astype(np.int64)}
        )

    cell_counts = (
        shards.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    pairs = np.zeros((n_classes, n_classes))
    pairs.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return pairs


def _propose_moves(
    batches: Iterator[pa.RecordBatch],
    table: BigramTable,
    classes: np.ndarray,
    pairs: np.ndarray,
    turn: int,
) -> Iterator[pa.RecordBatch]:
    """Yield class reassignments. Each shard starts from the same state, so results do not depend on partitioning."""
    for shard in _iter_shards(batches):
        state, moves = _ExchangeState(classes, pairs), {}
        for unit, neighbours, counts in table.neighbourhoods(shard):
            if unit != BOUNDARY and unit % SWEEPS_PER_CYCLE == turn:
                if (target := state.move(unit, neighbours, counts)) != classes[unit]:
                    moves[unit] = target
        yield pa.record_batch(
            {
                "unit": pa.array(moves, pa.int64()),
                "target": pa.array(moves.values(), pa.int64()),
            }
        )


class _ExchangeState:
    def __init__(self, classes: np.ndarray, pairs: np.ndarray) -> None:
        self.units = len(classes)
        self.pairs = pairs.copy()
        self.class_of = np.concatenate([classes, classes + len(pairs)])

    def move(self, unit: int, neighbours: np.ndarray, counts: np.ndarray) -> int:
        """Move a unit to the class that maximises the likelihood and return that class. Ties keep the current one."""
        pairs = self.pairs
        n_classes = len(self.pairs)
        source = self.class_of[unit]
        outgoing, incoming = np.bincount(
            self.class_of[neighbours], counts, 2 * n_classes
        ).reshape(2, n_classes)
        frequency = outgoing.sum()
        self_loops = counts[neighbours == unit].sum()
        outgoing[source] -= self_loops
        incoming[source] -= self_loops
        self._add(source, -outgoing, -incoming, -self_loops)

        successors = np.flatnonzero(outgoing)
        predecessors = np.flatnonzero(incoming)
        affected_counts = np.concatenate([pairs.T[successors], pairs[predecessors]])
        deltas = np.concatenate([outgoing[successors], incoming[predecessors]])[:, None]
        diag = pairs.diagonal()
        class_counts = pairs.sum(axis=1) + incoming
        gains = (_x_log_x(affected_counts + deltas) - _x_log_x(affected_counts)).sum(
            axis=0
        )
        # Outgoing, incoming and self-loop counts all contribute to the same diagonal cell.
        gains += (
            _x_log_x(diag + outgoing + incoming + self_loops)
            - _x_log_x(diag + outgoing)
            - _x_log_x(diag + incoming)
            + _x_log_x(diag)
        )
        gains -= 2 * (_x_log_x(class_counts + frequency) - _x_log_x(class_counts))
        gains[BOUNDARY] = -np.inf

        target = int(gains.argmax() if gains.max() > gains[source] else source)
        self._add(target, outgoing, incoming, self_loops)
        self.class_of[unit], self.class_of[unit + self.units] = (
            target,
            target + n_classes,
        )
        return target

    def _add(
        self, target: int, outgoing: np.ndarray, incoming: np.ndarray, self_loops: int
    ) -> None:
        self.pairs[target] += outgoing
        self.pairs[:, target] += incoming
        self.pairs[target, target] += self_loops
