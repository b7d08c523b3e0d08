"""Helpers for data skew and low parallelism, where a single task would do most of the work."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.operators.conform import add_pushdown_barrier


def repartition_for_parallelism(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the scan has too few partitions to keep all cores busy.

    Intended for rows that cost much more to process than to shuffle. Large tables are returned unchanged.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism, key)
        if scan_df.rdd.getNumPartitions() <= parallelism
        else scan_df
    )


def prepare_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare a table aggregated on `key` for a join to a table that may be skewed on that key.

    Spark splits a skewed join only if both sides come directly from a shuffle, but an aggregate already has the
    required partitioning and is not reshuffled. Passing the key through a generator hides that partitioning.
    This costs one extra shuffle of the aggregated side, unless it is broadcast.
    """
    return add_pushdown_barrier(aggregated_df, key)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `key`, regardless of how far apart the duplicates arrive.

    Streaming `dropDuplicates` sends all rows for a key to the single task that holds its state. Each Arrow
    batch is therefore deduplicated locally first, so few copies of a heavily duplicated row are shuffled.
    """
    key_cols = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {
                    **{name: batch[name] for name in key_cols},
                    "_row": np.arange(len(batch)),
                }
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )
