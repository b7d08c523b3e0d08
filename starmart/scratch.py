"""Checkpoint, stage or cache intermediate results. All three tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import StarmartError
from starmart.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise StarmartError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="starmart-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/starmart/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory, so its partitioning and row order survive executor loss.

    Spark does not delete the checkpoint when the application ends, so it is marked for deletion on exit.
    """
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    Folder(frame.sparkSession, checkpoint_path).remove_on_exit()
    # Assign new attribute IDs to avoid ambiguous column references in joins with DataFrames upstream of `frame`.
    return checkpointed_df.toDF(*checkpointed_df.columns)


def stage(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `frame` as a scratch Parquet table that is deleted when the application ends.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    frame.write.parquet(path, partitionBy=partition_by)
    Folder(spark, path).remove_on_exit()
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for reuse within a `with` block and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
