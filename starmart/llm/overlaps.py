"""Compute exact intersection sizes for many pairs of shingle sets.

Among near duplicates, a set can appear in thousands of pairs, and a plain join would shuffle its shingles once per
pair. Instead, the sets on each side are hash-partitioned into blocks, and the pairs between two blocks form a tile.
Each set is shuffled once per tile, so a tile receives at most two blocks regardless of its pair count.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from starmart.llm.arrays import (
    lengths_to_offsets,
    get_offsets,
    release_memory,
    iter_runs,
)

BLOCK_SHINGLES = 1 << 19
PAIRS_PER_TILE = 1 << 18


def with_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add a `common` column with the intersection size of each pair.

    `pairs` has the columns `node`, `size`, `other_node` and `other_size`, and is evaluated several times.
    `sets` must contain every `node` with a non-empty array of `shared` shingles.
    """
    tiled = pairs.withColumn("tile", _tile_id(pairs))
    tile_nodes = tiled.select(
        col("tile").alias("needed_in"),
        explode(array("node", "other_node")).alias("node"),
    )
    tiled_sets = sets.select("node", "shared").join(tile_nodes.distinct(), "node")
    schema = pairs.withColumn("common", lit(0).cast("bigint")).schema.toNullable()
    cogrouped = tiled.groupBy("tile").cogroup(tiled_sets.groupBy("needed_in"))
    return cogrouped.applyInArrow(
        lambda pairs_table, sets_table: _counted(pairs_table, sets_table), schema
    )


def _tile_id(pairs: DataFrame) -> Column:
    """Compute each pair's tile id. When sets appear in few pairs, tiles are sparse and several share an id."""
    endpoints = pairs.selectExpr(
        "stack(2, 0, node, size, 1, other_node, other_size) AS (side, node, size)"
    )
    degrees = endpoints.groupBy("side", "node", "size").count()
    aggs = (
        "sum(size * (1 - side))",
        "sum(size * side)",
        "sum(count * side)",
        "sum(count * size)",
    )
    left_size, right_size, num_pairs, compared_size = (
        total or 1 for total in degrees.selectExpr(*aggs).first()
    )
    num_right_blocks = ceil(right_size / BLOCK_SHINGLES)
    num_left_blocks = ceil(
        max(left_size / BLOCK_SHINGLES, num_pairs / (num_right_blocks * PAIRS_PER_TILE))
    )
    num_tile_ids = ceil(compared_size / BLOCK_SHINGLES + num_pairs / PAIRS_PER_TILE)
    left_block = pmod(xxhash64("node"), lit(num_left_blocks))
    right_block = pmod(xxhash64("other_node"), lit(num_right_blocks))
    return (right_block * num_left_blocks + left_block) % num_tile_ids


def _counted(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    shingle_lists = sets["shared"].combine_chunks()
    nodes = sets["node"].combine_chunks()
    shingles = shingle_lists.flatten().dictionary_encode()
    offsets = get_offsets(shingle_lists)
    codes = np.split(shingles.indices.to_numpy().astype(np.intp), offsets[1:-1])
    sizes = np.diff(offsets)
    pairs = pairs.drop_columns("tile").sort_by("other_node")
    left_indices, right_indices = (
        pc.index_in(pairs[name], nodes).to_numpy() for name in ("node", "other_node")
    )
    overlaps = np.empty(len(pairs), np.int64)
    in_right = np.zeros(len(shingles.dictionary), bool)
    for right_idx, run in iter_runs(right_indices):
        in_right[codes[right_idx]] = True
        is_match = in_right[
            np.concatenate([codes[left_idx] for left_idx in left_indices[run].tolist()])
        ]
        overlaps[run] = np.add.reduceat(
            is_match, lengths_to_offsets(sizes[left_indices[run]])[:-1], dtype=np.int32
        )
        in_right[codes[right_idx]] = False
    release_memory()
    return pairs.append_column("common", pa.array(overlaps))
