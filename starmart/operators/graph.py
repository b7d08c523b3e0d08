"""Graph algorithms that handle paths of any length in a logarithmic number of iterations.

Each iteration is staged to shared storage, which truncates the lineage and allows recovery from executor loss.
High-degree nodes are only aggregated or joined; their neighbours are never collected.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from starmart.operators.hot_keys import salted_join
from starmart.operators.skew import prepare_for_skew_join
from starmart.scratch import stage

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each connected `node` with a `component`, the id of a representative node in its connected component.

    `edges` has two bigint columns. Each iteration merges every node into the lowest-hash node reachable within any
    one task's subset of the edges. The resulting self-loops are dropped, so the graph shrinks by at least a constant
    factor regardless of topology. This is randomised contraction (Bögeholz, Brand and Todor, 2020).
    """
    edges_df = stage(edges.toDF("node", "neighbour").where("node <> neighbour"))
    merge_mappings: list[DataFrame] = []
    while n_edges := edges_df.count():
        mapping_df = _compute_merge_targets(
            edges_df.coalesce(ceil(n_edges / edges_per_task)),
            len(merge_mappings),
            edges_per_task,
        )
        merge_mappings.append(mapping_df)
        merged_df = salted_join(edges_df, mapping_df, ["node"], "neighbour")
        merged_df = salted_join(
            merged_df,
            mapping_df.toDF("neighbour", "other"),
            ["neighbour"],
            "node",
            counted=edges_df,
        )
        endpoint_exprs = (
            "least(component, other) AS node",
            "greatest(component, other) AS neighbour",
        )
        edges_df = stage(
            merged_df.where("component <> other").selectExpr(*endpoint_exprs).distinct()
        )

    labels_df = (
        merge_mappings.pop() if merge_mappings else edges_df.toDF("node", "component")
    )
    for mapping_df in reversed(merge_mappings):
        joined_df = salted_join(
            mapping_df,
            labels_df.toDF("component", "later"),
            ["component"],
            "node",
            "left",
        )
        labels_df = stage(
            joined_df.selectExpr("node", "coalesce(later, component) AS component")
        )
    return labels_df


def _compute_merge_targets(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each `node` to the `component` it merges into. Node ids are hashed with a random odd multiplier."""
    multiplier = np.int64(random.Random(seed).getrandbits(63) | 1)

    def find_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in (0, 1) for batch in batches]
        )
        hashes, first_indices, inverse = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        roots = np.arange(len(hashes))
        pairs = inverse.reshape(2, -1)
        while pairs.size:
            np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            pairs = roots[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        return pa.record_batch(
            {
                "node": endpoints[first_indices],
                "lowest": endpoints[first_indices[roots]],
                "hash": hashes[roots],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield find_local_components(buffer)
                buffer = []
        if buffer:
            yield find_local_components(buffer)

    candidates_df = edges.mapInArrow(
        contract_partition, "node bigint, lowest bigint, hash bigint"
    )
    return stage(
        candidates_df.groupBy("node").agg(min_by("lowest", "hash").alias("component"))
    )


def compute_hierarchy_totals(nodes: DataFrame) -> DataFrame:
    """Add `depth`, `team_size` and `team_total` to a hierarchy with columns `node` (unique), `parent` and `value`.

    `parent` is null or references another row's node. A team is a node and all its descendants. Depth is null if
    the ancestor chain enters a cycle, and all nodes on a cycle share the same team.

    Uses pointer jumping: each iteration doubles both the distance to `ancestor` and the number of descendant
    levels summed, so there is never more than one row per node.
    """
    nodes = stage(nodes)
    initial_df = nodes.selectExpr(
        "node",
        "parent AS ancestor",
        "bigint(parent IS NOT NULL) AS depth",
        "1L AS team_size",
        "value AS team_total",
        "node AS lowest_above",
    )
    state_df = stage(_pointer_jump(initial_df))
    while not _has_converged(state_df):
        state_df = stage(_pointer_jump(state_df))

    # Sums on a cycle count nodes more than once, so replace them with the totals of the whole connected component.
    converged_df = nodes.join(state_df, "node")
    component_totals_df = (
        converged_df.where("loop IS NOT NULL")
        .groupBy("loop")
        .agg(count("*").alias("basin_size"), F.sum("value").alias("basin_total"))
    )
    cycle_nodes_df = state_df.where("is_ancestor").join(
        prepare_for_skew_join(component_totals_df, "loop"), "loop"
    )
    return converged_df.join(
        cycle_nodes_df.select("node", "basin_size", "basin_total"), "node", "left"
    ).selectExpr(
        *nodes.columns,
        "int(if(ancestor IS NULL, depth, NULL)) AS depth",
        "coalesce(basin_size, team_size) AS team_size",
        f"CAST(coalesce(basin_total, team_total) AS {dict(nodes.dtypes)['value']}) AS team_total",
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    ancestors_df = state.selectExpr(
        "node AS ancestor",
        "ancestor AS next",
        "depth AS more_depth",
        "lowest_above AS loop",
    )
    descendant_totals_df = (
        state.where("ancestor IS NOT NULL")
        .groupBy(col("ancestor").alias("node"))
        .agg(
            F.sum("team_size").alias("more_size"),
            F.sum("team_total").alias("more_total"),
        )
    )
    return (
        state.drop("loop")
        .join(ancestors_df, "ancestor", "left")
        .join(descendant_totals_df, "node", "left")
        .selectExpr(
            "node",
            "next AS ancestor",
            "depth + coalesce(more_depth, 0) AS depth",
            "team_size + coalesce(more_size, 0) AS team_size",
            "team_total + coalesce(more_total, 0) AS team_total",
            "least(lowest_above, loop) AS lowest_above",
            "loop",
            "lowest_above <=> loop AS loop_is_named",
            "more_size IS NOT NULL AS is_ancestor",
        )
    )


def _has_converged(state: DataFrame) -> bool:
    """Return whether every ancestor chain has reached a root or a cycle labelled with its minimum node id.

    The set of ancestors shrinks with each iteration until only cycle nodes remain.
    """
    n_previous_ancestors, n_ancestors, n_unlabelled = state.selectExpr(
        "count_if(is_ancestor)",
        "count(DISTINCT ancestor)",
        "count_if(is_ancestor AND NOT loop_is_named)",
    ).collect()[0]
    return n_previous_ancestors == n_ancestors and not n_unlabelled
