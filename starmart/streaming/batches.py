"""Read incoming files as streams and apply each micro-batch to a table store exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.errors import StarmartError
from starmart.files import Folder
from starmart.operators.conform import select_renamed, union_all
from starmart.scratch import cached
from starmart.sources.exports import Sources
from starmart.sources.landing import LANDING_SCHEMAS
from starmart.sources.layouts import Export
from starmart.sources.store import TableStore, Transaction

# State that is never evicted must live on disk rather than on the executors' heaps.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A source folder of incoming Parquet files, with one subfolder per landing table.

    `every` is the trigger interval, such as `1 minute`. Without it, streams process the available data and stop.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    every: str | None = None

    def stream(self, table: str) -> DataFrame:
        """Read a landing table as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(LANDING_SCHEMAS[table])
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(f"{self.folder}/{table}")


def start_batch_stream(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` per micro-batch, in a transaction after which `table` must exist.

    The batch id and stream id are committed with the batch's changes, so a batch that Spark replays after a restart
    is detected and skipped. A stream that has lost its checkpoint gets a new id and restarts from batch 0, so it
    fails with an error. `trigger_interval`, such as `1 minute`, keeps the query running; without it, the query
    processes the available data and stops.
    """
    checkpoint_path = f"{store.location}/_streams/{table}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            Folder(store.spark, checkpoint_path).read_text("metadata")
        )["id"]
        with store.transaction() as transaction:
            metadata = transaction.marks(table) if transaction.has(table) else {}
            last_batch_id = metadata.get("last_batch", -1)
            if batch_id < last_batch_id or (
                last_batch_id >= 0 and metadata.get("stream_id") != stream_id
            ):
                raise StarmartError(
                    f"The progress in {checkpoint_path} is lost or is older than {table}; restore it."
                )
            if batch_id == last_batch_id:
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(transaction, batch_df)
            transaction.marks(table).update(last_batch=batch_id, stream_id=stream_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_once
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_default_settings(stream_df.sparkSession, STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint_path).start()


def start_export_stream(
    inbox: Inbox,
    exports: Iterable[Export],
    sources: Sources,
    store: TableStore,
    table: str,
    process_batch: Callable[[Transaction, Sources], object],
) -> StreamingQuery:
    """Stream several exports in a single query using `start_batch_stream`.

    `process_batch` receives `sources` with each streamed export replaced by its new rows, so it can use the
    same plans as a batch job. Those plans read their input several times, so the micro-batch is cached.
    """
    column_mappings = {
        export: {
            field.landed_name: f"{export.landing_table}_{field.landed_name}"
            for field in export.fields
        }
        for export in exports
    }

    def read_tagged_stream(export: Export) -> DataFrame:
        prefixed_df = select_renamed(
            inbox.stream(export.landing_table), column_mappings[export]
        )
        return prefixed_df.withColumn("origin", lit(export.landing_table))

    def extract_export(batch_df: DataFrame, export: Export) -> DataFrame:
        export_df = batch_df.where(col("origin") == export.landing_table)
        return export_df.select(*column_mappings[export].values()).toDF(
            *column_mappings[export]
        )

    def process_exports(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df):
            process_batch(
                transaction,
                sources.replacing(
                    {
                        export: extract_export(batch_df, export)
                        for export in column_mappings
                    }
                ),
            )

    return start_batch_stream(
        union_all(map(read_tagged_stream, column_mappings)),
        store,
        table,
        process_exports,
        inbox.every,
    )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that the session has not set. A streaming query copies them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
