"""Spark session creation and tuning."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# On-disk input bytes per shuffle partition. Once MAX_PARTITIONS is reached, partitions grow and spill instead.
BYTES_PER_PARTITION = 64 << 20
MAX_PARTITIONS = 200_000
ROWS_PER_TASK = 1_000_000
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Split skewed join partitions even at the cost of an extra shuffle. AQE detects skew by compressed size, and rows
# that share a key compress well, so the default thresholds of 5 times the median and 256 MB would miss it.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Settings that only take effect when the application starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for the jobs; `settings` overrides those defaults."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    enable_skew_join_optimization(spark)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Apply any `SKEW_SETTINGS` that are not already set on the session."""
    for name, value in SKEW_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale up the initial shuffle partition count for `input_bytes`, unless shuffle partitions are set explicitly.

    AQE coalesces the partitions of smaller shuffles.
    """
    if spark.conf.get(_PARTITIONS_SETTING, None) is None:
        num_partitions = min(input_bytes // BYTES_PER_PARTITION, MAX_PARTITIONS)
        if num_partitions > get_shuffle_partitions(spark):
            spark.conf.set(_INITIAL_PARTITIONS_SETTING, num_partitions)


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed to sort or group `row_count` rows, or None if default parallelism is enough.

    Spark sizes tasks by compressed bytes, but narrow rows take ten times as much space in memory.
    """
    num_tasks = min(ceil(row_count / ROWS_PER_TASK), MAX_PARTITIONS)
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(_PARTITIONS_SETTING)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
