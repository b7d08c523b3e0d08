"""Shared column expressions and helpers for applying vectorised Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
)

from starmart.llm.arrays import CHUNK_SIZE, chunks, release_memory
from starmart.operators.hot_keys import make_unique_column_name
from starmart.scratch import stage

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ChunkFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str = "text") -> Column:
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("bigint")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal `doc_id` modulo `n_folds` equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def apply_in_chunks(
    make_chunk_fn: Callable[[], ChunkFunction],
    column: Column,
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply a function to a string or list column in bounded chunks, without splitting individual values.

    `make_chunk_fn` creates the function once per task. Only this column is sent to Python.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = None
        for chunk in chunks(batches, chunk_size):
            chunk_fn = chunk_fn or make_chunk_fn()
            yield chunk_fn(chunk)
        del chunk_fn
        release_memory()

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the output.
    return arrow_udf(apply, schema).asNondeterministic()(column)


def stage_in_chunks(df: DataFrame, batch_bytes: int = CHUNK_SIZE) -> DataFrame:
    """`stage` a DataFrame using Arrow batches of about `batch_bytes`, unless the session already sets a limit.

    Each Python step in a task holds one batch in its worker and another in JVM off-heap memory, so memory usage
    grows when large values pass through several steps.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is not None:
        return stage(df)
    conf.set(_BATCH_BYTES_SETTING, batch_bytes)
    try:
        return stage(df)
    finally:
        conf.unset(_BATCH_BYTES_SETTING)


def as_struct(fields: dict) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, overwriting any columns of the same name."""
    struct_col = make_unique_column_name("_fields", df)
    return flatten_struct(df.withColumn(struct_col, struct), struct_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace `struct_col` with its fields, overwriting any columns of the same name."""
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column | str
) -> DataFrame:
    """Filter on an operator's results for `text`, preserving input columns even if their names collide with results."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return operator(wrapped).where(condition).select("row.*")
